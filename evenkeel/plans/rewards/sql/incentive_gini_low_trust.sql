WITH classified AS (SELECT *, coalesce(trust < 0.05, false) AS kept FROM (${rewarded_rows})),
amounts AS (SELECT date AS grp, incentive AS x FROM classified WHERE kept)
SELECT date, share_gini AS gini, count(*) FILTER (kept) AS miner_count,
    count(*) FILTER (NOT kept) AS excluded_count,
    sum(if(kept, 0, incentive)) / sum(incentive) AS excluded_share
FROM classified LEFT JOIN (${concentration_of_amounts}) ON grp = date
GROUP BY date, share_gini
