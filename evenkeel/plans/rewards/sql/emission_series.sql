SELECT date, sum(normalized_emission) AS normalized_emission,
    max(normalized_emission) AS largest_emission, 7200::DOUBLE AS network_max, raw_emission,
    raw_emission > 7200 AS raw_over_max
FROM (${normalized_emission}) JOIN (${raw_daily_emission}) USING (date)
GROUP BY date, raw_emission
