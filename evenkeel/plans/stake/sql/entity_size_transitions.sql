SELECT
    if(earlier <= 1, earlier, least(len(earlier::VARCHAR) + 1, 5)) AS from_class,
    if(now <= 1, now, least(len(now::VARCHAR) + 1, 5)) AS to_class,
    count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS probability
FROM (${weekly_moves})
GROUP BY from_class, to_class
