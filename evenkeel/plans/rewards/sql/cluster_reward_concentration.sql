WITH used AS (SELECT * FROM (${rewarded_readings}) JOIN (${owner_clusters}) USING (coldkey)),
amounts AS (SELECT date AS grp, sum(incentive) AS x FROM used GROUP BY date, cluster_id),
owners AS (SELECT date, count(DISTINCT coldkey) AS owner_count FROM used GROUP BY date)
SELECT date, owner_count, n AS cluster_count, top_share, share_gini AS gini, nakamoto_33
FROM owners JOIN (${concentration_of_amounts}) ON grp = date
