SELECT netuid, count(*) AS date_count,
    CASE WHEN count(*) >= 3 AND count(DISTINCT miner_count) > 1 AND max(gini) - min(gini) > 1e-12
        THEN corr(gini, miner_count)
    END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(gini, miner_count) END AS slope
FROM (${subnet_concentration})
GROUP BY netuid
