WITH kept AS (
    SELECT * FROM (${rewarded_rows})
    WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, netuid, uid ORDER BY block DESC NULLS LAST, incentive DESC, hotkey NULLS LAST
    ) = 1
)
SELECT date, netuid,
    row_number() OVER (PARTITION BY date, netuid ORDER BY incentive DESC, uid) AS miner_rank,
    uid, hotkey, incentive, incentive / sum(incentive) OVER (PARTITION BY date, netuid) AS share
FROM kept
QUALIFY miner_rank <= 5
