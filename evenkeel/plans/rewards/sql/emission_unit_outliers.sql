WITH rates AS (
    SELECT date, netuid, uid, block, emission_daily_tao / incentive AS emission_rate,
        median(emission_daily_tao / incentive) OVER (PARTITION BY date, netuid) AS median_rate
    FROM (${rewarded_rows})
    WHERE isfinite(emission_daily_tao) AND emission_daily_tao > 0
)
SELECT *, if(emission_rate > median_rate, 'high', 'low') AS direction
FROM rates
WHERE emission_rate > 100 * median_rate OR emission_rate < median_rate / 100
