WITH amounts AS (SELECT struct_pack(date, netuid) AS grp, incentive AS x FROM (${rewarded_readings}))
SELECT unnest(grp), share_gini AS gini, n AS miner_count FROM (${concentration_of_amounts})
