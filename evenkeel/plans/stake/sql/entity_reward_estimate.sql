SELECT entity_id, count(*) AS week_count, sum(validator_count)::BIGINT AS validator_weeks,
    validator_weeks * 0.02::DOUBLE AS estimated_reward,
    validator_weeks / sum(validator_weeks) OVER () AS reward_share
FROM entity_history
WHERE validator_count > 0
GROUP BY entity_id
