SELECT date, netuid, count(*) AS slot_count, coalesce(price, 1) AS alpha_price,
    price IS NOT NULL AS priced,
    sum(coalesce(stake, 0)::DOUBLE / 1e9 * coalesce(price, 1)) AS stake_tao_value,
    sum(coalesce(emission, 0)::DOUBLE * 7200 / 1e9 * coalesce(price, 1)) AS emission_daily_tao
FROM (${daily_readings}) LEFT JOIN (${daily_tick_prices}) USING (date, netuid)
GROUP BY date, netuid, price
