WITH shares AS (
    SELECT date, netuid,
        incentive / sum(incentive) OVER day AS s,
        sum(incentive) OVER subnet / sum(incentive) OVER day AS subnet_share,
        incentive / sum(incentive) OVER subnet AS inner_share,
        count(*) OVER day AS n,
        count(*) OVER subnet AS m
    FROM (${rewarded_rows})
    WINDOW day AS (PARTITION BY date), subnet AS (PARTITION BY date, netuid)
)
SELECT date, count(*) AS miner_count, count(DISTINCT netuid) AS subnet_count,
    sum(s * ln(s * n)) AS theil_total,
    sum(s * ln(subnet_share * n / m)) AS theil_between,
    sum(subnet_share * inner_share * ln(inner_share * m)) AS theil_within
FROM shares
GROUP BY date
