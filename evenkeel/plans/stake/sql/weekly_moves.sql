WITH held AS (${stored_holdings}),
pairs AS (
    SELECT week, lag(week) OVER (ORDER BY week) AS previous_week
    FROM (SELECT DISTINCT week FROM held)
    QUALIFY previous_week IS NOT NULL
)
SELECT pairs.week, previous_week, entity_id,
    sum(if(held.week = previous_week, validator_count, 0))::BIGINT AS earlier,
    sum(if(held.week = pairs.week, validator_count, 0))::BIGINT AS now
FROM pairs JOIN held ON held.week BETWEEN previous_week AND pairs.week
GROUP BY ALL
