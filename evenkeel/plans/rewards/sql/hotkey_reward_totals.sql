WITH paid AS (
    SELECT *, 1296 * incentive / sum(incentive) OVER (PARTITION BY date, netuid) AS amount
    FROM (${rewarded_rows})
),
runs AS (
    SELECT hotkey,
        day - 7 * row_number() OVER (PARTITION BY hotkey, day % 7 ORDER BY day) AS run
    FROM (SELECT DISTINCT hotkey, date - DATE '1970-01-01' AS day FROM paid)
),
streaks AS (
    SELECT hotkey, max(weeks) AS longest_streak
    FROM (SELECT hotkey, run, count(*) AS weeks FROM runs GROUP BY ALL)
    GROUP BY hotkey
)
SELECT hotkey, sum(amount) AS total_emission, count(DISTINCT netuid) AS subnet_count,
    count(DISTINCT date) AS date_count, min(date) AS first_date, max(date) AS last_date, longest_streak
FROM paid JOIN streaks USING (hotkey)
GROUP BY hotkey, longest_streak
