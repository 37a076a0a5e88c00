WITH deliveries AS (
    SELECT *, floor((epoch_us(received_at) - epoch_us(observed_at)) / 1e6)::BIGINT AS delay
    FROM miner_observations
)
SELECT date_trunc('hour', make_timestamp(epoch_us(observed_at))) AS hour_start,
    count(*) AS deliveries,
    count(DISTINCT obs_id) AS readings,
    count(DISTINCT obs_id) FILTER (delay > 3600) AS late_readings,
    max(delay) AS max_delay_seconds,
    count(DISTINCT obs_id)
        FILTER (emission IS NULL OR stake IS NULL OR incentive IS NULL OR consensus IS NULL)
        AS incomplete_readings
FROM deliveries
GROUP BY hour_start
