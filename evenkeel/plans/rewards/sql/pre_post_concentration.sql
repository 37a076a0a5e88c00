SELECT netuid,
    count(*) FILTER (pre) AS pre_dates,
    count(*) FILTER (NOT pre) AS post_dates,
    avg(gini) FILTER (pre) AS pre_gini,
    avg(gini) FILTER (NOT pre) AS post_gini,
    avg(miner_count) FILTER (pre) AS pre_miners,
    avg(miner_count) FILTER (NOT pre) AS post_miners,
    post_gini - pre_gini AS gini_change
FROM (SELECT *, date < DATE '2025-02-13' AS pre FROM (${subnet_concentration}))
GROUP BY netuid
