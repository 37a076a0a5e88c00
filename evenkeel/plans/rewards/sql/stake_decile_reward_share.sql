WITH placed AS (
    SELECT date, stake_tao_value AS stake, incentive,
        1 + 10 * (rank() OVER (PARTITION BY date ORDER BY stake_tao_value) - 1) // count(*) OVER day
            AS decile,
        sum(stake_tao_value) OVER day AS all_stake,
        sum(incentive) OVER day AS all_incentive
    FROM (${rewarded_rows})
    WHERE isfinite(stake_tao_value) AND stake_tao_value >= 0
    WINDOW day AS (PARTITION BY date)
)
SELECT date, decile, count(*) AS miner_count, min(stake) AS min_stake, max(stake) AS max_stake,
    sum(stake / nullif(all_stake, 0)) AS stake_share, sum(incentive / all_incentive) AS incentive_share
FROM placed
GROUP BY date, decile
