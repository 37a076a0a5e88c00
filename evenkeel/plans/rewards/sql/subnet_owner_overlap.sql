WITH owners AS (
    SELECT *, count(*) OVER (PARTITION BY netuid) AS size
    FROM (SELECT DISTINCT netuid, coldkey FROM miner_observations WHERE coldkey IS NOT NULL)
)
SELECT a.netuid AS netuid_a, b.netuid AS netuid_b, a.size AS owners_a, b.size AS owners_b,
    count(*) AS shared_owners, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM owners AS a JOIN owners AS b ON a.coldkey = b.coldkey AND a.netuid < b.netuid
GROUP BY a.netuid, b.netuid, a.size, b.size
HAVING shared_owners >= 3 AND jaccard >= 0.25
