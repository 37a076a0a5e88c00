WITH winners AS (
    SELECT * FROM (${miner_history_build}) AS fresh
    WHERE NOT EXISTS (
        FROM miner_history AS old
        WHERE old.date = fresh.date AND old.netuid = fresh.netuid
            AND old.uid IS NOT DISTINCT FROM fresh.uid
            AND (fresh.block IS NULL OR old.block >= fresh.block)
    )
),
both_sides AS (
    SELECT *, false AS is_new FROM miner_history
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM winners
)
SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'stored' WHEN count(*) OVER slot > 1 THEN 'updated' ELSE 'inserted' END
        AS origin
FROM both_sides
WINDOW slot AS (PARTITION BY date, netuid, uid)
QUALIFY is_new = bool_or(is_new) OVER slot
