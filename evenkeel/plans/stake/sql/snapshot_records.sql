-- Every element of the snapshot's documents, typed, with its first fault.
WITH elements AS (
    SELECT shard_id, generate_subscripts(elements, 1) - 1 AS pos, unnest(elements) AS record
    FROM (${snapshot_documents})
),
unwrapped AS (
    SELECT *, if(json_exists(record, 'validator'), json_extract(record, 'validator'), record) AS fields
    FROM elements
),
listed AS (
    SELECT *,
        [
            CASE
                WHEN NOT json_exists(fields, name) THEN 18446744073709551615
                WHEN regexp_full_match(json_extract_string(fields, name), '\d+')
                    THEN try_cast(json_extract_string(fields, name) AS UBIGINT)
            END::DECIMAL(20, 0)
            FOR name IN ['activation_epoch', 'exit_epoch']
        ] AS epochs
    FROM unwrapped
)
SELECT shard_id, pos, record, fields,
    CASE WHEN regexp_full_match(record ->> 'index', '[+-]?\d+(\.0*)?')
        THEN try_cast(record ->> 'index' AS BIGINT)
    END AS validator_index,
    if(json_exists(fields, 'withdrawal_credentials'), fields ->> 'withdrawal_credentials', 'unknown')
        AS entity_id,
    epochs[1] AS activation_epoch,
    epochs[2] AS exit_epoch,
    CASE
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'record'
        WHEN json_type(fields) IS DISTINCT FROM 'OBJECT' THEN 'validator'
        WHEN activation_epoch IS NULL THEN 'activation_epoch'
        WHEN exit_epoch IS NULL THEN 'exit_epoch'
    END AS fault
FROM listed
