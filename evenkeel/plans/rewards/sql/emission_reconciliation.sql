SELECT
    count(*) AS raw_dates,
    avg(raw.raw_emission) AS raw_mean,
    if(isnan(raw_mean), 'NaN', printf('%.2f', raw_mean)) AS raw_text,
    count(normalized_emission) AS normalized_dates,
    avg(normalized_emission) AS normalized_mean,
    printf('%.2f', normalized_mean) AS normalized_text
FROM (${raw_daily_emission}) AS raw LEFT JOIN (${emission_series}) USING (date)
