WITH standing AS (
    SELECT netuid, epoch_us(observed_at) AS tick_micros, max(tick_id) AS id,
        arg_max(price, tick_id) AS price
    FROM price_ticks
    WHERE isfinite(price)
    GROUP BY ALL
),
readings AS (
    SELECT DISTINCT obs_id, netuid, epoch_us(observed_at) AS micros, stake, emission
    FROM miner_observations
)
SELECT obs_id, readings.netuid, make_timestamp(micros) AS observed_at,
    if(micros - tick_micros < 86400000000, id, NULL) AS tick_id,
    if(tick_id IS NULL, 1, price) AS alpha_price,
    stake::DOUBLE / 1e9 * alpha_price AS stake_tao_value,
    emission::DOUBLE * 7200 / 1e9 * alpha_price AS emission_daily_tao
FROM readings
ASOF LEFT JOIN standing ON readings.netuid = standing.netuid AND micros >= tick_micros
