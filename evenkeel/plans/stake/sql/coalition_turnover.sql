WITH coalitions AS (
    SELECT week, list(entity_id) AS now FROM (${entity_ranking}) WHERE in_coalition GROUP BY week
),
pairs AS (
    SELECT *, lag(week) OVER in_order AS previous_week, lag(now) OVER in_order AS earlier
    FROM coalitions
    WINDOW in_order AS (ORDER BY week)
)
SELECT week, previous_week, len(now) AS members, len(list_intersect(now, earlier)) AS stayed,
    members - stayed AS joined, len(earlier) - stayed AS departed
FROM pairs
WHERE previous_week IS NOT NULL
