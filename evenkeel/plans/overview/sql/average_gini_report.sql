WITH means AS (
    SELECT 'reward' AS side, count(*) AS period_count, avg(gini) AS mean_gini FROM (${incentive_gini})
    UNION ALL
    SELECT 'stake', count(*), avg(gini) FROM (${stake_concentration_daily})
)
SELECT *, printf('%.4f', mean_gini) AS mean_text FROM means
