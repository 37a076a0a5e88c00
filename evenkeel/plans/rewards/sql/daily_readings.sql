-- Each slot's newest observation of each UTC date.
SELECT *, make_timestamp(epoch_us(observed_at))::DATE AS date
FROM miner_observations
QUALIFY row_number() OVER (
    PARTITION BY date, netuid, uid ORDER BY block_number DESC NULLS LAST, obs_id
) = 1
