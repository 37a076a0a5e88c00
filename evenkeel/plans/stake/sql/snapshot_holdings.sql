-- A year of weekly holdings, by comparing every valid record with every week.
SELECT entity_id, count(*) AS validator_count, instant AS week
FROM (${snapshot_records})
JOIN (${stake_days}) ON activation_epoch <= epoch AND epoch < exit_epoch
WHERE fault IS NULL AND entity_id IS NOT NULL AND day % 7 = 0
GROUP BY entity_id, instant
