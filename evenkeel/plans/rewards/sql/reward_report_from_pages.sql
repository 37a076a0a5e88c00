WITH built AS (${miner_history_build}),
amounts AS (SELECT date AS grp, incentive AS x FROM built WHERE incentive > 0),
dates AS (
    SELECT date, count(*) AS row_count, sum(emission_daily_tao) AS raw_emission FROM built GROUP BY date
)
SELECT date, row_count, raw_emission, coalesce(n, 0) AS miner_count,
    if(n IS NULL, 0, 1296)::DOUBLE AS normalized_emission, share_gini AS gini
FROM dates LEFT JOIN (${concentration_of_amounts}) ON grp = date
