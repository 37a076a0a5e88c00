WITH weeks AS (SELECT * FROM (${stake_weeks}) WHERE week > TIMESTAMP '2024-08-24'),
states AS (
    SELECT week, entity_id,
        activation_epoch <= epoch - 1575 AS earlier,
        exit_epoch > epoch AS now
    FROM weeks
    LEFT JOIN (FROM validators WHERE activation_epoch < exit_epoch)
        ON activation_epoch <= epoch AND exit_epoch > epoch - 1575
),
entities AS (
    SELECT week, entity_id, bool_or(earlier) AS held_earlier, bool_or(now) AS holds_now
    FROM states
    GROUP BY ALL
)
SELECT week,
    count(*) FILTER (now) AS active_validators,
    count(*) FILTER (now AND NOT earlier) AS entered,
    count(*) FILTER (earlier AND NOT now) AS exited,
    count(*) FILTER (NOT earlier AND NOT now) AS unseen,
    count(DISTINCT entity_id) FILTER (holds_now AND NOT held_earlier) AS entities_entered,
    count(DISTINCT entity_id) FILTER (held_earlier AND NOT holds_now) AS entities_exited
FROM states LEFT JOIN entities USING (week, entity_id)
GROUP BY week
