WITH grid AS (
    SELECT date, unnest((SELECT list(DISTINCT netuid) FROM tracked_subnets)) AS netuid
    FROM (${sampled_dates})
),
records AS (${miner_records}),
counted AS (
    SELECT date, netuid, epoch(date)::BIGINT AS window_start, window_start + 86400 AS window_end,
        (SELECT count(*) FROM miner_pages AS t WHERE request_date = grid.date AND t.netuid = grid.netuid)
            AS response_count,
        (SELECT count(*) FROM records AS t WHERE t.date = grid.date AND t.netuid = grid.netuid)
            AS record_count,
        (SELECT count(*) FROM miner_history AS t WHERE t.date = grid.date AND t.netuid = grid.netuid)
            AS stored_count
    FROM grid
)
SELECT *,
    CASE
        WHEN stored_count > 0 THEN 'stored'
        WHEN record_count > 0 THEN 'downloaded'
        WHEN response_count > 0 THEN 'empty'
        ELSE 'missing'
    END AS coverage
FROM counted
