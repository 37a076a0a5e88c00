SELECT DATE '2025-02-13' + 7 * step::INT AS date FROM range(26) AS steps(step)
