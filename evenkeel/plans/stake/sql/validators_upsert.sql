WITH winners AS (
    SELECT * EXCLUDE (update_id, received_at)
    FROM validator_updates
    QUALIFY row_number() OVER (PARTITION BY validator_index ORDER BY seen_epoch DESC, update_id) = 1
),
same AS (
    SELECT validator_index, entity_id, status, effective_balance, slashed, activation_epoch, exit_epoch
    FROM winners
    INTERSECT
    FROM validators
)
SELECT *, NULL::BIGINT AS seen_epoch, 'unchanged' AS outcome
FROM validators ANTI JOIN winners USING (validator_index)
UNION ALL BY NAME
SELECT *,
    CASE
        WHEN validator_index IN (SELECT validator_index FROM same) THEN 'unchanged'
        WHEN validator_index IN (SELECT validator_index FROM validators) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM winners
