SELECT * FROM miner_history WHERE isfinite(incentive) AND incentive > 0
