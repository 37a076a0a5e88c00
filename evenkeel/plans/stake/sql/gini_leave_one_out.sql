-- Ranks a whole week afresh for each distinct count that is left out; count 0 leaves nobody out.
WITH ranked AS (${ranked_entities}),
omissions AS (
    SELECT week, validator_count AS omitted, min(holder_rank) AS omitted_rank FROM ranked GROUP BY ALL
    UNION
    SELECT week, 0, 0 FROM ranked
),
amounts AS (
    SELECT struct_pack(week, omitted) AS grp, validator_count AS x
    FROM ranked JOIN omissions USING (week)
    WHERE holder_rank <> omitted_rank
),
ginis AS (SELECT unnest(grp), gini FROM (${concentration_of_amounts}))
SELECT ranked.week, entity_id, validator_count, everyone.gini, rest.gini AS gini_without
FROM ranked
JOIN ginis AS everyone ON everyone.week = ranked.week AND everyone.omitted = 0
LEFT JOIN ginis AS rest ON rest.week = ranked.week AND rest.omitted = validator_count
