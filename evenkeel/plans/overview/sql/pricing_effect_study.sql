WITH days AS (
    SELECT DISTINCT date, floor((epoch(date) - 1606824023) / 384)::BIGINT AS epoch FROM miner_history
),
controls AS (
    WITH amounts AS (
        SELECT date AS grp, count(*) AS x
        FROM validators JOIN days ON activation_epoch <= epoch AND epoch < exit_epoch
        WHERE entity_id IS NOT NULL
        GROUP BY date, entity_id
    )
    SELECT grp AS date, gini AS control FROM (${concentration_of_amounts})
),
points AS (
    SELECT date, netuid, gini, control, if(date < DATE '2025-02-13', 'pre', 'post') AS period
    FROM (${subnet_concentration}) JOIN controls USING (date)
),
levels AS (
    SELECT netuid,
        avg(gini) FILTER (period = 'pre') AS pre_gini,
        avg(control) FILTER (period = 'pre') AS pre_control
    FROM points GROUP BY netuid HAVING count(DISTINCT period) = 2
)
SELECT date, period, count(*) AS subnet_count, avg(r) AS reward_change, avg(s) AS stake_change,
    avg(r - s) AS effect, stddev_samp(r - s) / sqrt(count(*)) AS standard_error
FROM (SELECT *, gini - pre_gini AS r, control - pre_control AS s FROM points JOIN levels USING (netuid))
GROUP BY date, period
