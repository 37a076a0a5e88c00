SELECT *,
    row_number() OVER largest_first AS holder_rank,
    (sum(validator_count) OVER largest_first)::BIGINT AS running,
    (sum(validator_count) OVER (PARTITION BY week))::BIGINT AS total,
    count(*) OVER (PARTITION BY week) AS n
FROM (${stored_holdings})
WHERE validator_count > 0
WINDOW largest_first AS (PARTITION BY week ORDER BY validator_count DESC, entity_id)
