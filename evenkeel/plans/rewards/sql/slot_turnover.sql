WITH subnets AS (
    SELECT date, netuid, list(uid) AS slots, list(struct_pack(uid, hotkey)) AS holdings
    FROM (
        SELECT date, netuid, uid, first(hotkey ORDER BY block DESC NULLS LAST, hotkey) AS hotkey
        FROM miner_history
        WHERE uid IS NOT NULL AND hotkey IS NOT NULL
        GROUP BY date, netuid, uid
    )
    GROUP BY date, netuid
)
SELECT now.date, now.netuid,
    len(list_intersect(now.holdings, earlier.holdings)) AS kept,
    len(list_intersect(now.slots, earlier.slots)) - kept AS replaced,
    len(now.slots) - kept - replaced AS appeared,
    len(earlier.slots) - kept - replaced AS vanished,
    replaced / nullif(kept + replaced, 0) AS turnover
FROM subnets AS now
JOIN subnets AS earlier ON earlier.netuid = now.netuid AND earlier.date = now.date - 7
