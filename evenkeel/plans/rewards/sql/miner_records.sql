-- Every record of the readable miner responses, typed, with the first field that is malformed.
WITH readable AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS elements
    FROM miner_pages
    WHERE http_status = 200
),
elements AS (
    SELECT response_id, generate_subscripts(elements, 1) - 1 AS pos, request_date AS date, netuid,
        page, unnest(elements) AS record
    FROM readable
),
listed AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(trim(t), '[+-]?\d+(\.0*)?') THEN try_cast(t AS BIGINT) END
            FOR t IN json_extract_string(record, ['uid', 'block_number'])
        ] AS ids,
        [
            CASE WHEN regexp_full_match(trim(t), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(t AS DOUBLE) END
            FOR t IN json_extract_string(
                record, ['emission', 'stake', 'incentive', 'consensus', 'trust'])
        ] AS amounts
    FROM elements
    WHERE json_type(record) = 'OBJECT'
)
SELECT
    response_id, pos, date, netuid, page,
    ids[1] AS uid,
    ids[2] AS block_number,
    if(json_type(record, '$.hotkey.ss58') = 'VARCHAR', record ->> '$.hotkey.ss58', NULL) AS hotkey,
    if(json_type(record, '$.coldkey.ss58') = 'VARCHAR', record ->> '$.coldkey.ss58', NULL) AS coldkey,
    amounts[1] AS emission,
    amounts[2] AS stake,
    amounts[3] AS incentive,
    amounts[4] AS consensus,
    amounts[5] AS trust,
    CASE WHEN json_type(record, 'active') = 'BOOLEAN' THEN (record ->> 'active') = 'true' END AS active,
    CASE
        WHEN emission IS NULL AND json_exists(record, 'emission') THEN 'emission'
        WHEN stake IS NULL AND json_exists(record, 'stake') THEN 'stake'
        WHEN incentive IS NULL AND json_exists(record, 'incentive') THEN 'incentive'
        WHEN consensus IS NULL AND json_exists(record, 'consensus') THEN 'consensus'
        WHEN trust IS NULL AND (record -> 'trust')::VARCHAR NOT IN ('null', 'false', '""', '[]', '{}')
            THEN 'trust'
        WHEN json_type(record, 'hotkey') <> 'OBJECT' THEN 'hotkey'
    END AS bad_field,
    row_number() OVER (
        PARTITION BY date, netuid, ids[1] ORDER BY ids[2] DESC NULLS LAST, response_id, pos
    ) = 1 AS is_latest
FROM listed
