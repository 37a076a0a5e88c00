WITH summaries AS (
    SELECT 'miner_history' AS table_name, count(*) AS row_count, count(DISTINCT hotkey) AS holder_count,
        coalesce(list_sort(list(DISTINCT date)), []) AS periods
    FROM miner_history
    UNION ALL
    SELECT 'entity_history', count(*), count(DISTINCT entity_id),
        coalesce(list_sort(list(DISTINCT week::DATE)), [])
    FROM (${stored_holdings})
)
SELECT table_name, row_count, holder_count, len(periods) AS period_count, periods,
    coalesce([
        day::DATE FOR day IN generate_series(periods[1], periods[-1], INTERVAL 7 DAY)
        IF NOT list_contains(periods, day::DATE)
    ], []) AS missing_periods
FROM summaries
