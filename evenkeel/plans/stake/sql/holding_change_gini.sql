WITH amounts AS (
    SELECT struct_pack(week, previous_week) AS grp, now - earlier AS x FROM (${weekly_moves})
)
SELECT unnest(grp), count(*) AS entity_count, count(*) FILTER (x > 0) AS gainers,
    count(*) FILTER (x < 0) AS losers, sum(x)::BIGINT AS net_change, min(x) AS min_change, gini
FROM amounts JOIN (${concentration_of_amounts}) USING (grp)
GROUP BY grp, gini
