WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL SELECT false, item_id, text FROM benchmark
),
counted AS (
    SELECT is_document, id, term, count(*) AS tf
    FROM (
        SELECT is_document, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts WHERE id IS NOT NULL
    )
    GROUP BY ALL
),
postings AS (SELECT id AS doc_id, term, tf FROM counted WHERE is_document),
corpus AS (SELECT count(DISTINCT doc_id) AS size, sum(tf) AS total FROM postings),
norms AS (
    SELECT doc_id, 10 + 90 * sum(tf) * size // total AS m FROM postings, corpus
    GROUP BY doc_id, size, total
),
weights AS (
    SELECT term, floor(1000 * ln((2 * size + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, size
),
scores AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT id, term FROM counted WHERE NOT is_document)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
