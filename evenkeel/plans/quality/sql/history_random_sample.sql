SELECT week, entity_id, validator_count,
    md5(entity_id || '|' || strftime(week, '%Y-%m-%d') || '|42') AS draw
FROM (${stored_holdings})
ORDER BY draw, week, entity_id
LIMIT 20
