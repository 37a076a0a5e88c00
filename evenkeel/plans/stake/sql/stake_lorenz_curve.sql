WITH weeks AS (
    SELECT week, list_sort(list(validator_count)) AS counts, unnest(range(101)) AS entity_percent
    FROM (${ranked_entities})
    GROUP BY week
)
SELECT week, entity_percent, len(counts) * entity_percent // 100 AS entity_count,
    coalesce(list_sum(counts[1:entity_count]), 0)::BIGINT AS validator_count,
    validator_count / list_sum(counts) AS stake_share
FROM weeks
