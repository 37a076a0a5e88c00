WITH used AS (SELECT * FROM (${rewarded_readings}) WHERE coldkey IS NOT NULL),
miners AS (
    WITH amounts AS (SELECT date AS grp, incentive AS x FROM used)
    ${concentration_of_amounts}
),
owners AS (
    WITH amounts AS (SELECT date AS grp, sum(incentive) AS x FROM used GROUP BY date, coldkey)
    ${concentration_of_amounts}
)
SELECT grp AS date, miners.n AS miner_count, owners.n AS owner_count, miners.share_gini AS miner_gini,
    owners.share_gini AS owner_gini, owners.top_share AS top_owner_share,
    owners.nakamoto_33 AS owner_nakamoto_33
FROM miners JOIN owners USING (grp)
