SELECT
    date, block_number AS block, netuid, uid, hotkey,
    coalesce(stake, 0) / 1e9 * coalesce(price, 1) AS stake_tao_value,
    coalesce(emission, 0) * 7200 / 1e9 * coalesce(price, 1) AS emission_daily_tao,
    coalesce(incentive, 0) AS incentive,
    coalesce(consensus, 0) AS consensus,
    coalesce(trust, 0) AS trust,
    coalesce(price, 1) AS alpha_price,
    active
FROM (${miner_records})
LEFT JOIN (${daily_price_lookup}) USING (date, netuid)
WHERE is_latest AND bad_field IS NULL
    AND date IN (${sampled_dates})
    AND netuid IN (SELECT netuid FROM tracked_subnets)
