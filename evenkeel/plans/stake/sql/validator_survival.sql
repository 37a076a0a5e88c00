WITH ages AS (
    SELECT year(make_timestamp((1606824023 + 384 * activation_epoch::BIGINT) * 1000000)) AS cohort_year,
        (least(exit_epoch, 369562) - activation_epoch)::BIGINT // 1575 AS age_weeks,
        count(*) FILTER (exit_epoch <= 369562) AS exited,
        count(*) FILTER (exit_epoch > 369562) AS censored
    FROM validators
    WHERE activation_epoch <= 369562 AND exit_epoch > activation_epoch
    GROUP BY ALL
),
risks AS (
    SELECT cohort_year, age_weeks,
        (
            SELECT sum(older.exited + older.censored) FROM ages AS older
            WHERE older.cohort_year = ages.cohort_year AND older.age_weeks >= ages.age_weeks
        )::BIGINT AS at_risk,
        exited, censored
    FROM ages
)
SELECT *, product(1 - exited / at_risk) OVER (PARTITION BY cohort_year ORDER BY age_weeks) AS survival
FROM risks
