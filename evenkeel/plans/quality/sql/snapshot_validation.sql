SELECT shard_id, shape, count(pos) AS record_count, count(fault) AS invalid_count,
    arg_min(fault, pos) AS first_fault,
    count(pos) FILTER (fault IS NULL AND NOT json_exists(record, 'validator')) AS flat_count,
    count(pos) FILTER (fault IS NULL AND NOT json_exists(fields, 'withdrawal_credentials'))
        AS unknown_entity_count,
    count(pos) FILTER (fault IS NULL AND json_type(fields, 'withdrawal_credentials') = 'NULL')
        AS null_entity_count,
    count(pos) FILTER (
        fault IS NULL
        AND NOT (json_exists(fields, 'activation_epoch') AND json_exists(fields, 'exit_epoch'))
    ) AS defaulted_epoch_count
FROM (SELECT shard_id, shape FROM (${snapshot_documents}))
LEFT JOIN (${snapshot_records}) USING (shard_id)
GROUP BY shard_id, shape
