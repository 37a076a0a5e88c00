-- The stream ends up with the Gini of each date's newest readings.
${daily_subnet_gini}
