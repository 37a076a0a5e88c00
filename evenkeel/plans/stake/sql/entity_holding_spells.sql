WITH bounds AS (
    SELECT DISTINCT entity_id, unnest([activation_epoch, exit_epoch]) AS epoch FROM validators
),
counted AS (
    SELECT entity_id, epoch,
        count(*) FILTER (activation_epoch <= epoch AND epoch < exit_epoch) AS validator_count
    FROM bounds JOIN validators USING (entity_id)
    GROUP BY entity_id, epoch
),
changes AS (
    SELECT * FROM counted
    QUALIFY validator_count <> lag(validator_count, 1, 0) OVER (PARTITION BY entity_id ORDER BY epoch)
)
SELECT entity_id, epoch AS from_epoch,
    lead(epoch) OVER (PARTITION BY entity_id ORDER BY epoch) AS to_epoch, validator_count
FROM changes
QUALIFY validator_count > 0
