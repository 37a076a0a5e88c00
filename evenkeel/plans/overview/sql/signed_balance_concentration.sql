WITH amounts AS (
    SELECT c_mktsegment AS grp, c_acctbal AS x
    FROM customer
    WHERE c_mktsegment IS NOT NULL AND isfinite(c_acctbal)
)
SELECT grp AS segment, n AS holder_count, total AS total_balance, smallest AS min_balance, gini,
    nakamoto_33
FROM (${concentration_of_amounts})
