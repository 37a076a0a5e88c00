WITH valued AS (
    SELECT date, netuid, alpha_price = 1 AS at_fallback,
        if(isfinite(stake_tao_value), stake_tao_value, 0) AS stake,
        if(isfinite(emission_daily_tao), emission_daily_tao, 0) AS emission
    FROM miner_history
)
SELECT date, count(*) AS row_count, count(*) FILTER (at_fallback) AS fallback_rows,
    count(DISTINCT netuid) FILTER (at_fallback) AS fallback_subnets,
    coalesce(sum(stake) FILTER (at_fallback), 0) / nullif(sum(stake), 0) AS stake_share,
    coalesce(sum(emission) FILTER (at_fallback), 0) / nullif(sum(emission), 0) AS emission_share
FROM valued
GROUP BY date
