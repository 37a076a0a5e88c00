WITH sightings AS (
    SELECT hotkey, coldkey, block_number, date FROM (${miner_records})
    UNION ALL
    SELECT hotkey, coldkey, block_number, make_timestamp(epoch_us(observed_at))::DATE
    FROM miner_observations
),
owners AS (
    SELECT hotkey, coldkey, date AS owner_date FROM sightings
    WHERE hotkey IS NOT NULL AND coldkey IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hotkey, date ORDER BY block_number DESC NULLS LAST, coldkey
    ) = 1
),
chosen AS (
    SELECT * FROM (SELECT DISTINCT hotkey, date FROM miner_history) JOIN owners USING (hotkey)
    QUALIFY row_number() OVER (
        PARTITION BY hotkey, date ORDER BY owner_date > date, abs(owner_date - date)
    ) = 1
)
SELECT miner_history.*, coldkey, owner_date,
    CASE sign(owner_date - date)
        WHEN 0 THEN 'same_day' WHEN -1 THEN 'earlier' WHEN 1 THEN 'later' ELSE 'none'
    END AS owner_basis
FROM miner_history LEFT JOIN chosen USING (hotkey, date)
