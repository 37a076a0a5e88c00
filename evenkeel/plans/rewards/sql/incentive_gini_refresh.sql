WITH observed AS (
    SELECT date, netuid, incentive FROM (${daily_readings}) WHERE date IN (${sampled_dates})
),
merged AS (
    SELECT date, netuid, incentive FROM miner_history ANTI JOIN observed USING (date, netuid)
    UNION ALL
    FROM observed
),
amounts AS (
    SELECT date AS grp, incentive AS x FROM merged WHERE isfinite(incentive) AND incentive > 0
)
SELECT grp AS date, share_gini AS gini, n AS miner_count,
    grp IN (SELECT observed.date FROM observed) AS refreshed
FROM (${concentration_of_amounts})
