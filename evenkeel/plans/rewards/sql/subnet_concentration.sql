WITH amounts AS (SELECT struct_pack(date, netuid) AS grp, incentive AS x FROM (${rewarded_rows}))
SELECT unnest(grp), n AS miner_count, total AS total_incentive, share_gini AS gini, top_share, hhi,
    nakamoto_33
FROM (${concentration_of_amounts})
