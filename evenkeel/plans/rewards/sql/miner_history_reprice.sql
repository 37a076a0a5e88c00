SELECT
    stored.* REPLACE (
        stake_tao_value * coalesce(price, 1) AS stake_tao_value,
        emission_daily_tao * coalesce(price, 1) AS emission_daily_tao,
        coalesce(price, alpha_price) AS alpha_price
    ),
    price IS NOT NULL AS repriced
FROM miner_history AS stored
LEFT JOIN (${daily_price_lookup}) AS prices
    ON prices.date = stored.date AND prices.netuid = stored.netuid
    AND alpha_price = 1 AND price > 0 AND price <> 1
