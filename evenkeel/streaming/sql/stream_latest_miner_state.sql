SELECT netuid, uid, obs_id, block_number, make_timestamp(epoch_us(observed_at)) AS observed_at, hotkey,
    coldkey, stake, incentive, active
FROM miner_observations
WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY netuid, uid ORDER BY block_number DESC NULLS LAST, obs_id) = 1
