SELECT entity_id, count(*) AS validator_count, count(*) / sum(count(*)) OVER () AS share
FROM (${validators_upsert})
WHERE entity_id IS NOT NULL AND activation_epoch <= 383287 AND 383287 < exit_epoch
GROUP BY entity_id
