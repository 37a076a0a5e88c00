WITH amounts AS (SELECT week AS grp, validator_count AS x FROM (${stored_holdings}))
${daily_concentration_of_amounts}
