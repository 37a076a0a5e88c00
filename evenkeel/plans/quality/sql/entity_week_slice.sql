SELECT entity_id, validator_count, strftime(week, '%Y-%m-%d') AS week_label,
    floor((epoch(week) - 1606824023) / 384)::BIGINT AS epoch
FROM (${stored_holdings})
QUALIFY week = max(week) OVER ()
