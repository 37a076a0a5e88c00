WITH ranked AS (
    SELECT date, incentive, stake_tao_value AS stake,
        (rank() OVER by_stake + count(*) OVER by_stake) / 2 AS mean_rank
    FROM (${rewarded_rows})
    WHERE isfinite(stake_tao_value) AND stake_tao_value >= 0
    WINDOW by_stake AS (PARTITION BY date ORDER BY stake_tao_value)
)
SELECT date, count(*) AS miner_count,
    2 * covar_pop(stake, mean_rank) / nullif(sum(stake), 0) AS stake_gini,
    2 * covar_pop(incentive, mean_rank) / sum(incentive) AS reward_concentration,
    reward_concentration - stake_gini AS kakwani_index
FROM ranked
GROUP BY date
