WITH ticks AS (
    SELECT DISTINCT tick_id, netuid, epoch_us(observed_at) AS micros,
        make_timestamp(micros)::DATE AS date, price
    FROM price_ticks
    WHERE netuid IS NOT NULL AND isfinite(price)
),
weighted AS (
    SELECT *,
        coalesce(
            lead(micros) OVER (PARTITION BY date, netuid ORDER BY micros, tick_id), epoch_us(date + 1)
        ) - micros AS weight
    FROM ticks
)
SELECT date, netuid, count(*) AS tick_count, arg_max(price, tick_id) AS arrived_price,
    last(price ORDER BY micros, tick_id) AS closing_price,
    last(tick_id ORDER BY micros, tick_id) <> max(tick_id) AS out_of_order,
    sum(price * weight) / sum(weight) AS time_weighted_price
FROM weighted
GROUP BY date, netuid
