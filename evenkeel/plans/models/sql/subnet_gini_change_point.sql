WITH splits AS (
    SELECT netuid, count(*) OVER (PARTITION BY netuid) AS date_count, date AS change_date,
        avg(gini) OVER earlier AS gini_before, avg(gini) OVER later AS gini_after,
        var_pop(gini) OVER earlier * count(*) OVER earlier
            + var_pop(gini) OVER later * count(*) OVER later AS deviation
    FROM (${subnet_concentration})
    WINDOW
        earlier AS (PARTITION BY netuid ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY netuid ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 3 AND count(*) OVER later >= 3
),
best AS (
    SELECT * EXCLUDE (deviation) FROM splits
    QUALIFY deviation <= min(deviation) OVER (PARTITION BY netuid) + 1e-12
)
SELECT * FROM best QUALIFY change_date = min(change_date) OVER (PARTITION BY netuid)
