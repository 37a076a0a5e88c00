WITH ranked AS (
    SELECT date, incentive,
        2 * row_number() OVER (PARTITION BY date ORDER BY incentive)
            - count(*) OVER (PARTITION BY date) - 1 AS weight
    FROM (${rewarded_rows})
)
SELECT date, sum(weight * incentive) / (count(*) * sum(incentive)) AS gini, count(*) AS miner_count
FROM ranked
GROUP BY date
