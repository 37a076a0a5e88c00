-- The measures of each group of a relation amounts(grp, x), by ranking every single row.
SELECT
    grp,
    count(*) AS n,
    sum(x) AS total,
    min(x) AS smallest,
    sum(weight * (x - lift + 1e-7)) / (count(*) * sum(x - lift + 1e-7)) AS gini,
    sum(weight * (x / whole + 1e-7)) / (count(*) * sum(x / whole + 1e-7)) AS share_gini,
    CASE WHEN sum(x) > 0 AND min(x) >= 0
        THEN 1 + count(*) FILTER (running / whole < 0.33 - 1e-15)
    END AS nakamoto_33,
    max(x / whole) AS top_share,
    sum((x / whole) ** 2) AS hhi
FROM (
    SELECT
        grp,
        x,
        2 * row_number() OVER (PARTITION BY grp ORDER BY x) - count(*) OVER in_group - 1 AS weight,
        least(min(x) OVER in_group, 0) AS lift,
        sum(x) OVER in_group AS whole,
        sum(x) OVER (PARTITION BY grp ORDER BY x DESC ROWS UNBOUNDED PRECEDING) AS running
    FROM amounts
    WINDOW in_group AS (PARTITION BY grp)
)
GROUP BY grp
