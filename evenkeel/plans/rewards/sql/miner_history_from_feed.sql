SELECT
    date, block_number AS block, netuid, uid, hotkey,
    stake::DOUBLE / 1e9 * coalesce(price, 1) AS stake_tao_value,
    emission::DOUBLE * 7200 / 1e9 * coalesce(price, 1) AS emission_daily_tao,
    incentive, consensus, coalesce(trust, 0) AS trust, coalesce(price, 1) AS alpha_price, active
FROM (${daily_readings})
LEFT JOIN (${daily_tick_prices}) USING (date, netuid)
WHERE date IN (${sampled_dates})
    AND emission IS NOT NULL AND stake IS NOT NULL
    AND incentive IS NOT NULL AND consensus IS NOT NULL
