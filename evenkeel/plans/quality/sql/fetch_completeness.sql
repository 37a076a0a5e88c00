WITH responses AS (
    SELECT *, coalesce(http_status = 200 AND json_valid(body), false) AS readable,
        CASE WHEN readable THEN (body ->> '$.pagination.next_page') IS NULL END AS is_final
    FROM (
        SELECT 'miners' AS endpoint, * FROM miner_pages
        UNION ALL BY NAME
        SELECT 'prices' AS endpoint, * FROM price_pages
    )
)
SELECT endpoint, fetch_id, min(request_date) AS date, count(*) AS response_count,
    count(*) FILTER (http_status = 429) AS throttled_count,
    count(*) FILTER (NOT readable AND http_status <> 429) AS failed_count,
    count(DISTINCT page) FILTER (readable) AS pages_read,
    max(page) FILTER (readable) AS last_page,
    coalesce(last_page, 0) - pages_read AS missing_pages,
    coalesce(missing_pages = 0 AND last(is_final ORDER BY page, response_id) FILTER (readable), false)
        AS complete
FROM responses
GROUP BY endpoint, fetch_id
