WITH numbered AS (
    SELECT row_number() OVER (ORDER BY week, entity_id) AS row_position, week, entity_id, validator_count
    FROM (${stored_holdings})
)
SELECT 'head' AS side, * FROM numbered WHERE row_position <= 5
UNION ALL
SELECT 'tail', * FROM numbered WHERE row_position > (SELECT count(*) - 20 FROM numbered)
