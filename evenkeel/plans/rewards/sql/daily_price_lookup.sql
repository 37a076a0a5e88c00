WITH readable AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS elements
    FROM price_pages
    WHERE http_status = 200
),
elements AS (
    SELECT request_date AS date, response_id, generate_subscripts(elements, 1) AS pos,
        unnest(elements) AS record
    FROM readable
),
prices AS (
    SELECT date, response_id, pos,
        CASE WHEN regexp_full_match(trim(record ->> 'netuid'), '[+-]?\d+(\.0*)?')
            THEN try_cast(record ->> 'netuid' AS BIGINT)
        END AS netuid,
        CASE
            WHEN NOT json_exists(record, 'price') THEN 0
            WHEN regexp_full_match(trim(record ->> 'price'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(record ->> 'price' AS DOUBLE)
        END AS price
    FROM elements
)
SELECT date, netuid, last(price ORDER BY response_id, pos) AS price, count(*) AS record_count
FROM prices
WHERE netuid IS NOT NULL AND price IS NOT NULL
GROUP BY date, netuid
