SELECT week, threshold_percent, min(holder_rank) AS nakamoto, min(running) AS coalition_validators,
    max(validator_count) AS smallest_member, total AS total_validators
FROM (SELECT *, unnest([33, 51])::BIGINT AS threshold_percent FROM (${ranked_entities}))
WHERE 100 * running >= threshold_percent * total
GROUP BY week, threshold_percent, total
