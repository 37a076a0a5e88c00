WITH amounts AS (
    SELECT struct_pack(instant, day) AS grp, count(*) AS x
    FROM validators JOIN (${stake_days}) ON activation_epoch <= epoch AND epoch < exit_epoch
    WHERE entity_id IS NOT NULL AND day <= 182
    GROUP BY instant, day, entity_id
),
days AS (SELECT unnest(grp), * EXCLUDE (grp) FROM (${concentration_of_amounts}))
SELECT days.instant AS date, days.gini, days.n AS entity_count, days.total::BIGINT AS total_validators,
    days.nakamoto_33, weeks.gini AS filled_gini, weeks.nakamoto_33 AS filled_nakamoto_33
FROM days ASOF LEFT JOIN (FROM days WHERE day % 7 = 0) AS weeks ON days.day >= weeks.day
