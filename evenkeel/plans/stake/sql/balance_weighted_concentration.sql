WITH amounts AS (
    SELECT unnest(['count', 'balance']) AS grp, unnest([count(*), sum(effective_balance) / 1e9]) AS x
    FROM validators
    WHERE entity_id IS NOT NULL AND effective_balance > 0
        AND activation_epoch <= 369562 AND 369562 < exit_epoch
    GROUP BY entity_id
)
SELECT grp AS weighting, n AS entity_count, total AS total_holding, top_share, gini, nakamoto_33
FROM (${concentration_of_amounts})
