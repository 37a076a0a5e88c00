SELECT * FROM (${snapshot_holdings}) WHERE week <= TIMESTAMP '2025-02-22'
