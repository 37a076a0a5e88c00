WITH scores AS (
    SELECT date, netuid, hotkey, max(incentive) AS score FROM (${rewarded_rows}) GROUP BY ALL
),
pairs AS (
    SELECT now.date, now.netuid, now.score AS a, earlier.score AS b
    FROM scores AS now
    JOIN scores AS earlier
        ON earlier.netuid = now.netuid AND earlier.hotkey = now.hotkey AND earlier.date = now.date - 7
),
ranked AS (
    SELECT date, netuid,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
        (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM pairs
    WINDOW by_a AS (PARTITION BY date, netuid ORDER BY a), by_b AS (PARTITION BY date, netuid ORDER BY b)
)
SELECT date, netuid, count(*) AS pair_count,
    if(count(*) >= 3, nullif(corr(rank_a, rank_b), 'NaN'), NULL) AS rank_correlation
FROM ranked
GROUP BY date, netuid
