SELECT * FROM (${stored_holdings})
WHERE week NOT IN (SELECT instant FROM (${stake_days}) WHERE day % 7 = 0)
UNION ALL
SELECT * FROM (${snapshot_holdings})
