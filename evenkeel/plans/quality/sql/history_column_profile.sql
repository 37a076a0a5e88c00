WITH measures(table_name, column_name) AS (
    SELECT 'miner_history', unnest(
        ['stake_tao_value', 'emission_daily_tao', 'incentive', 'consensus', 'trust', 'alpha_price'])
    UNION ALL
    SELECT 'entity_history', 'validator_count'
),
cells AS (
    SELECT name, x
    FROM miner_history UNPIVOT INCLUDE NULLS (
        x FOR name IN (stake_tao_value, emission_daily_tao, incentive, consensus, trust, alpha_price))
    UNION ALL
    SELECT 'validator_count', validator_count FROM entity_history
)
SELECT table_name, column_name,
    count(*) FILTER (NOT isnan(x)) AS value_count,
    count(name) - count(x) AS null_count,
    count(*) FILTER (isnan(x)) AS nan_count,
    count(*) FILTER (x = 0) AS zero_count,
    count(*) FILTER (x < 0) AS negative_count,
    min(x) FILTER (NOT isnan(x)) AS min_value,
    max(x) FILTER (NOT isnan(x)) AS max_value
FROM measures LEFT JOIN cells ON name = column_name
GROUP BY table_name, column_name
