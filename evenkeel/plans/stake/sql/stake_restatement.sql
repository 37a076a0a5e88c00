WITH sides AS (
    SELECT 'old' AS side, entity_id, activation_epoch, exit_epoch FROM validators
    UNION ALL
    SELECT 'new', entity_id, activation_epoch, exit_epoch FROM (${snapshot_validators})
),
amounts AS (
    SELECT struct_pack(week, side) AS grp, count(*) AS x
    FROM sides JOIN (${stake_weeks}) ON activation_epoch <= epoch AND epoch < exit_epoch
    WHERE entity_id IS NOT NULL
    GROUP BY week, side, entity_id
)
SELECT week,
    max(gini) FILTER (side = 'old') AS old_gini,
    max(gini) FILTER (side = 'new') AS new_gini,
    max(n) FILTER (side = 'old') AS old_entity_count,
    max(n) FILTER (side = 'new') AS new_entity_count,
    max(total::BIGINT) FILTER (side = 'old') AS old_total_validators,
    max(total::BIGINT) FILTER (side = 'new') AS new_total_validators,
    max(nakamoto_33) FILTER (side = 'old') AS old_nakamoto_33,
    max(nakamoto_33) FILTER (side = 'new') AS new_nakamoto_33,
    new_gini - old_gini AS gini_change
FROM (SELECT unnest(grp), * EXCLUDE (grp) FROM (${concentration_of_amounts}))
GROUP BY week
