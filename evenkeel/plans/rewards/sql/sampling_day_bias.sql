WITH week_days AS (
    SELECT sampled.date AS week_start, sampled.date + unnest(range(7))::INT AS date
    FROM (${sampled_dates}) AS sampled
)
SELECT week_start, netuid, count(*) AS day_count,
    max(gini) FILTER (date = week_start) AS sampled_gini,
    avg(gini) AS mean_gini, min(gini) AS min_gini, max(gini) AS max_gini
FROM (${daily_subnet_gini}) LEFT JOIN week_days USING (date)
GROUP BY week_start, netuid
HAVING count(week_start) > 0
