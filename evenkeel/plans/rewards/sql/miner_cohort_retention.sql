WITH seen AS (
    SELECT *, min(date) OVER (PARTITION BY netuid, hotkey) AS cohort_date
    FROM (SELECT DISTINCT date, netuid, hotkey FROM (${rewarded_rows}) WHERE hotkey IS NOT NULL)
),
counts AS (SELECT cohort_date, date, count(*) AS members FROM seen GROUP BY ALL),
cohorts AS (SELECT cohort_date, members AS cohort_size FROM counts WHERE date = cohort_date)
SELECT cohort_date, date, date - cohort_date AS age_days, cohort_size,
    coalesce(members, 0) AS retained, retained / cohort_size AS retention
FROM cohorts
JOIN (SELECT DISTINCT date FROM seen) ON date >= cohort_date
LEFT JOIN counts USING (cohort_date, date)
