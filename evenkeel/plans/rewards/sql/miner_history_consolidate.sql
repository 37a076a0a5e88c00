SELECT *, count(*) OVER (PARTITION BY date, netuid, uid) AS source_rows
FROM miner_history
QUALIFY row_number() OVER (
    PARTITION BY date, netuid, uid
    ORDER BY block DESC, hotkey DESC, stake_tao_value DESC, emission_daily_tao DESC,
        incentive DESC, consensus DESC, trust DESC, alpha_price DESC, active DESC
) = 1
