-- The measures of amounts(grp, x), whose groups are weeks, filled forward to every day.
SELECT date, gini, n AS entity_count, total::BIGINT AS total_validators, nakamoto_33
FROM (SELECT unnest(generate_series(min(grp), max(grp), INTERVAL 1 DAY)) AS date FROM amounts)
ASOF JOIN (${concentration_of_amounts}) ON date >= grp
