SELECT date, netuid, coldkey,
    sum(incentive) / sum(sum(incentive)) OVER (PARTITION BY date, netuid) AS share,
    count(*) AS miner_count, if(share >= 0.51, 'majority', 'blocking') AS severity
FROM (${rewarded_readings})
GROUP BY date, netuid, coldkey
QUALIFY share >= 0.33 AND coldkey IS NOT NULL
