WITH tail AS (
    SELECT week, validator_count,
        count(*) OVER (PARTITION BY week) AS tail_count,
        1 + tail_count / sum(ln(validator_count / 9.5)) OVER (PARTITION BY week) AS exponent,
        cume_dist() OVER (PARTITION BY week ORDER BY validator_count DESC) AS at_least
    FROM (${stored_holdings})
    WHERE validator_count >= 10
)
SELECT week, tail_count, max(exponent) AS alpha, (alpha - 1) / sqrt(tail_count) AS alpha_error,
    max(abs(at_least - ((validator_count - 0.5) / 9.5) ** (1 - exponent))) AS fit_distance
FROM tail
WHERE tail_count >= 2
GROUP BY week, tail_count
