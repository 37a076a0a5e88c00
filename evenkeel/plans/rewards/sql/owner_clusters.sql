WITH RECURSIVE held AS (
    SELECT DISTINCT hotkey, coldkey FROM miner_observations WHERE coldkey IS NOT NULL
),
links AS (
    SELECT DISTINCT a.coldkey AS source, b.coldkey AS target FROM held AS a JOIN held AS b USING (hotkey)
),
reachable(coldkey, other) AS (
    SELECT coldkey, coldkey FROM held
    UNION
    SELECT coldkey, target FROM reachable JOIN links ON source = other
),
clusters AS (SELECT coldkey, min(other) AS cluster_id FROM reachable GROUP BY coldkey)
SELECT DISTINCT coldkey, cluster_id,
    count(DISTINCT coldkey) OVER (PARTITION BY cluster_id) AS cluster_owners,
    count(DISTINCT hotkey) OVER (PARTITION BY cluster_id) AS cluster_hotkeys
FROM clusters JOIN held USING (coldkey)
