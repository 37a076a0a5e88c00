SELECT week, entity_id, validator_count, holder_rank, validator_count / total AS share,
    running / total AS cumulative_share, 100 * (running - validator_count) < 33 * total AS in_coalition
FROM (${ranked_entities})
