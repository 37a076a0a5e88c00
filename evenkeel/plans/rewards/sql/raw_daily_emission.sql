SELECT date, coalesce(sum(emission_daily_tao) FILTER (NOT isnan(emission_daily_tao)), 0) AS raw_emission
FROM miner_history
GROUP BY date
