SELECT instant AS week, epoch FROM (${stake_days}) WHERE day % 7 = 0 AND day <= 182
