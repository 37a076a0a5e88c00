WITH readings AS (
    SELECT DISTINCT obs_id, netuid, hotkey, epoch_us(observed_at) AS micros, incentive
    FROM miner_observations
    WHERE hotkey IS NOT NULL AND isfinite(incentive) AND incentive > 0
),
starts AS (
    SELECT netuid, hotkey, micros
    FROM readings
    QUALIFY coalesce(
        micros - lag(micros) OVER (PARTITION BY netuid, hotkey ORDER BY micros) > 48 * 3600000000, true)
)
SELECT netuid, hotkey, make_timestamp(starts.micros) AS first_seen,
    make_timestamp(max(readings.micros)) AS last_seen, count(*) AS reading_count,
    max(incentive) AS peak_incentive
FROM readings ASOF JOIN starts USING (netuid, hotkey, micros)
GROUP BY netuid, hotkey, starts.micros
