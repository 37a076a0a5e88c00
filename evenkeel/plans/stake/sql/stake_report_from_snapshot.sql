WITH amounts AS (SELECT week AS grp, validator_count AS x FROM (${entity_history_build}))
SELECT *, avg(gini) OVER () AS average_gini FROM (${daily_concentration_of_amounts})
