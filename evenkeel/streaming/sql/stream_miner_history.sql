-- The stream ends up with the table that the batch job builds.
${miner_history_build}
