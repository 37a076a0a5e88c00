WITH held AS (SELECT * FROM entity_history WHERE validator_count > 0),
weeks AS (
    SELECT week, lag(week) OVER (ORDER BY week) AS previous_week
    FROM (SELECT DISTINCT week FROM held)
    QUALIFY previous_week IS NOT NULL
), sides AS (
    SELECT weeks.*, held.week = weeks.week AS is_now, validator_count + 1e-7 AS y,
        count(*) OVER (PARTITION BY weeks.week, entity_id) = 2 AS stays
    FROM weeks JOIN held ON held.week IN (weeks.week, previous_week)
), ginis AS (
    SELECT week, previous_week, is_now, whole, count(*) AS n,
        (2 * sum(i * y) - (count(*) + 1) * sum(y)) / (count(*) * sum(y)) AS g
    FROM (
        SELECT *, row_number() OVER (PARTITION BY week, is_now, whole ORDER BY y) AS i
        FROM sides JOIN (VALUES (true), (false)) AS scopes(whole) ON whole OR stays
    )
    GROUP BY ALL
), figures AS (
    SELECT week, previous_week, coalesce(max(n) FILTER (NOT whole), 0) AS continuing,
        max(n) FILTER (whole AND is_now) AS present, max(n) FILTER (whole AND NOT is_now) AS past,
        max(g) FILTER (whole AND NOT is_now) AS previous_gini, max(g) FILTER (whole AND is_now) AS gini,
        max(g) FILTER (NOT whole AND NOT is_now) AS a, max(g) FILTER (NOT whole AND is_now) AS b
    FROM ginis
    GROUP BY ALL
)
SELECT week, previous_week, continuing, present - continuing AS entered, past - continuing AS exited,
    previous_gini, gini, a - previous_gini AS exit_effect, b - a AS growth_effect,
    gini - b AS entry_effect
FROM figures
