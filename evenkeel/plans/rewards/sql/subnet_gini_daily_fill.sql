WITH series AS (${subnet_concentration}),
days AS (
    SELECT netuid, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM series
    GROUP BY netuid
)
SELECT days.*, series.date AS measured_on, gini, miner_count
FROM days ASOF JOIN series ON days.netuid = series.netuid AND days.date >= series.date
