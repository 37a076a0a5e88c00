WITH fresh AS (${snapshot_validators})
SELECT validator_index,
    CASE WHEN old.exit_epoch IS NULL THEN 'added' WHEN fresh.exit_epoch IS NULL THEN 'missing'
        ELSE 'changed' END AS difference,
    old.entity_id AS old_entity_id, fresh.entity_id AS new_entity_id,
    old.activation_epoch AS old_activation_epoch, fresh.activation_epoch AS new_activation_epoch,
    old.exit_epoch AS old_exit_epoch, fresh.exit_epoch AS new_exit_epoch
FROM validators AS old FULL JOIN fresh USING (validator_index)
WHERE old.entity_id IS DISTINCT FROM fresh.entity_id
    OR old.activation_epoch IS DISTINCT FROM fresh.activation_epoch
    OR old.exit_epoch IS DISTINCT FROM fresh.exit_epoch
