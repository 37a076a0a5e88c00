SELECT * EXCLUDE (bad_field, is_latest) FROM (${miner_records})
