SELECT response_id, pos, date, netuid, uid, bad_field, is_latest,
    bool_or(bad_field IS NULL) OVER (PARTITION BY date, netuid, uid) AS has_valid_record
FROM (${miner_records})
QUALIFY bad_field IS NOT NULL
