SELECT * FROM (${daily_readings}) WHERE isfinite(incentive) AND incentive > 0
