WITH records AS (
    SELECT *, NULL::BIGINT AS seen_epoch FROM validators
    UNION ALL BY NAME
    SELECT * FROM validator_updates
    QUALIFY row_number() OVER (PARTITION BY validator_index, seen_epoch ORDER BY update_id) = 1
), changes AS (
    SELECT *, to_json(row(entity_id, status, effective_balance, slashed,
        activation_epoch::VARCHAR, exit_epoch::VARCHAR))::VARCHAR AS content
    FROM records
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY validator_index ORDER BY seen_epoch NULLS FIRST)
)
SELECT validator_index, row_number() OVER own AS version, seen_epoch AS from_epoch,
    lead(seen_epoch) OVER own AS to_epoch,
    entity_id, status, effective_balance, slashed, activation_epoch, exit_epoch,
    row_number() OVER own > 1 AND entity_id IS DISTINCT FROM lag(entity_id) OVER own AS entity_changed
FROM changes
WINDOW own AS (PARTITION BY validator_index ORDER BY seen_epoch NULLS FIRST)
