SELECT week, count(*) AS entity_count, sum(s * s) AS hhi, 1 / hhi AS effective_entities,
    sum(-s * log2(s)) AS entropy_bits, sum(s * ln(s * n)) AS theil,
    sum(s) FILTER (holder_rank <= 1) AS top_1_share,
    sum(s) FILTER (holder_rank <= 10) AS top_10_share,
    sum(s) FILTER (holder_rank <= 100) AS top_100_share
FROM (SELECT *, validator_count / total AS s FROM (${ranked_entities}))
GROUP BY week
