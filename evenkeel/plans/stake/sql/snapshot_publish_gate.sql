WITH found AS (
    SELECT count(*) AS document_count, count(*) FILTER (shape = 'broken') AS broken_documents,
        coalesce(sum(record_count - invalid_count), 0)::BIGINT AS valid_records,
        coalesce(sum(invalid_count), 0)::BIGINT AS invalid_records
    FROM (${snapshot_validation})
), runs AS (
    SELECT policy, found.*, valid_records > 0 AND (policy = 'skip' OR broken_documents = 0) AS published
    FROM found, (VALUES ('stop'), ('skip')) AS policies(policy)
), editions AS (
    SELECT false AS published, entity_id, validator_count FROM entity_history
    UNION ALL
    SELECT true, entity_id, validator_count FROM (${entity_history_build})
)
SELECT runs.*, count(validator_count) AS stored_rows, count(DISTINCT entity_id) AS stored_entities,
    coalesce(sum(validator_count), 0)::BIGINT AS stored_validator_weeks
FROM runs LEFT JOIN editions ON runs.published = editions.published
GROUP BY ALL
