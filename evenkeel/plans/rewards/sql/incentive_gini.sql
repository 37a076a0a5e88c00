WITH amounts AS (SELECT date AS grp, incentive AS x FROM (${rewarded_rows}))
SELECT grp AS date, share_gini AS gini, n AS miner_count FROM (${concentration_of_amounts})
