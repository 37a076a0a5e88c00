WITH shares AS (
    SELECT date, hotkey, incentive / sum(incentive) OVER (PARTITION BY date) AS s
    FROM (${rewarded_rows})
    WHERE hotkey IS NOT NULL
),
windowed AS (
    SELECT ends.date, hotkey, s,
        count(DISTINCT shares.date) OVER (PARTITION BY ends.date) AS window_dates
    FROM (SELECT DISTINCT date FROM shares) AS ends
    JOIN shares ON shares.date BETWEEN ends.date - 27 AND ends.date
),
rolling AS (
    WITH amounts AS (
        SELECT struct_pack(date, window_dates) AS grp, sum(s) / window_dates AS x
        FROM windowed
        GROUP BY date, window_dates, hotkey
    )
    ${concentration_of_amounts}
),
single AS (
    WITH amounts AS (SELECT date AS grp, sum(s) AS x FROM shares GROUP BY date, hotkey)
    ${concentration_of_amounts}
)
SELECT unnest(rolling.grp), rolling.n AS hotkey_count, rolling.gini AS rolling_gini,
    single.gini AS day_gini
FROM rolling JOIN single ON single.grp = rolling.grp.date
