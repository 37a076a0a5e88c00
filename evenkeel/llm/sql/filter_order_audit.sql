WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
tested AS (
    SELECT part,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
played AS (
    SELECT *, filter_order[step] AS own, contains(fails, own) AS fails_here,
        translate(fails, left(filter_order, step - 1), '') <> fails AS gone
    FROM tested, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    count(*) FILTER (NOT fails_here AND NOT gone) AS kept,
    count(*) FILTER (fails_here AND NOT gone) AS removed,
    count(*) FILTER (fails_here AND gone) AS redundant,
    count(*) FILTER (fails = own) AS unique_fails,
    count(*) FILTER (fails_here AND NOT gone AND good) AS good_lost,
    count(*) FILTER (fails_here AND NOT gone AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley,
    own AS filter
FROM played GROUP BY part, filter_order, step, own
