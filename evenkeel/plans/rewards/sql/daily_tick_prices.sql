SELECT make_timestamp(epoch_us(observed_at))::DATE AS date, netuid, arg_max(price, tick_id) AS price
FROM price_ticks
WHERE isfinite(price)
GROUP BY ALL
