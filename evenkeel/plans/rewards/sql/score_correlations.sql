WITH used AS (
    SELECT netuid, if(date < DATE '2025-02-13', 'pre', 'post') AS period, incentive, consensus, trust,
        stake_tao_value AS stake, emission_daily_tao AS emission
    FROM (${rewarded_rows})
    WHERE isfinite(consensus) AND isfinite(trust) AND isfinite(stake) AND isfinite(emission)
),
correlated AS (
    SELECT netuid, period, count(*) AS row_count,
        corr(incentive, emission) AS incentive_emission,
        corr(stake, emission) AS stake_emission,
        corr(incentive, stake) AS incentive_stake,
        corr(incentive, consensus) AS incentive_consensus,
        corr(incentive, trust) AS incentive_trust
    FROM used
    GROUP BY netuid, period
)
SELECT netuid, period, row_count,
    if(row_count >= 3, nullif(COLUMNS('^(incentive|stake)_.*'), 'NaN'), NULL) AS '\0'
FROM correlated
