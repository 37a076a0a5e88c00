SELECT date, netuid, count(*) AS row_count, count(*) FILTER (incentive > 0) AS rewarded_count,
    max(block) AS max_block, sum(stake_tao_value) AS total_stake,
    sum(emission_daily_tao) AS total_emission
FROM (${miner_history_build})
GROUP BY date, netuid
