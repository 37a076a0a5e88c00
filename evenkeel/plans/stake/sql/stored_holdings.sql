SELECT entity_id, validator_count, make_timestamp(epoch_us(week)) AS week FROM entity_history
