-- Every midnight of the year from 2024-08-24, with its epoch.
SELECT day, TIMESTAMP '2024-08-24' + to_days(day::INT) AS instant,
    floor((epoch(instant) - 1606824023) / 384)::BIGINT AS epoch
FROM range(366) AS days(day)
