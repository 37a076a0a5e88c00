SELECT *, incentive / total_daily_incentive AS network_share,
    incentive / total_daily_incentive * 1296 AS normalized_emission
FROM (
    SELECT *, sum(incentive) OVER (PARTITION BY date, netuid) AS total_daily_incentive
    FROM miner_history
    WHERE isfinite(incentive) AND incentive > 0 AND netuid IN (SELECT netuid FROM tracked_subnets)
)
