SELECT *,
    sum(incentive) OVER (PARTITION BY date) AS total_daily_incentive,
    incentive / total_daily_incentive AS network_share,
    network_share * 1296 AS normalized_emission
FROM (${rewarded_rows})
