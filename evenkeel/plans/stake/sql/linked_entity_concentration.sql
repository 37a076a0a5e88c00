WITH RECURSIVE sightings AS (
    SELECT *,
        if(regexp_matches(lower(entity_id), '^0x0[12]'), right(lower(entity_id), 40), lower(entity_id))
            AS who
    FROM (FROM validators UNION ALL BY NAME FROM validator_updates)
    WHERE entity_id <> 'unknown'
),
held AS (SELECT DISTINCT validator_index, who FROM sightings),
links AS (
    SELECT DISTINCT a.who AS source, b.who AS target
    FROM held AS a JOIN held AS b USING (validator_index)
),
reachable(who, other) AS (
    SELECT who, who FROM held
    UNION
    SELECT who, target FROM reachable JOIN links ON source = other
),
amounts AS (
    SELECT week AS grp, count(*) AS x
    FROM sightings
    JOIN (SELECT who, min(other) AS holder FROM reachable GROUP BY who) USING (who)
    JOIN (${stake_weeks}) ON activation_epoch <= epoch AND epoch < exit_epoch
    WHERE update_id IS NULL
    GROUP BY week, holder
)
SELECT grp AS week, n AS holder_count, total::BIGINT AS total_validators, gini, nakamoto_33
FROM (${concentration_of_amounts})
