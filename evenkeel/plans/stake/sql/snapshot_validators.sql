SELECT * FROM (${snapshot_records})
WHERE fault IS NULL AND validator_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY validator_index ORDER BY shard_id, pos) = 1
