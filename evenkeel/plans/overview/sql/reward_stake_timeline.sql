WITH rewards AS (${incentive_gini}),
reward_days AS (
    SELECT date, gini AS reward_gini, miner_count
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM rewards)
    ASOF JOIN rewards USING (date)
),
stake_days AS (
    WITH amounts AS (
        SELECT week AS grp, count(*) AS x
        FROM validators JOIN (${stake_weeks}) ON activation_epoch <= epoch AND epoch < exit_epoch
        WHERE entity_id IS NOT NULL
        GROUP BY week, entity_id
    )
    SELECT date::DATE AS date, gini AS stake_gini, entity_count
    FROM (${daily_concentration_of_amounts})
)
SELECT * FROM reward_days FULL JOIN stake_days USING (date)
