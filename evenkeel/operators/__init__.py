"""Generic DataFrame operators with no miner or validator logic; keys and columns are parameters.

Each is designed for skewed data, where a single key may account for a large share of the rows.
"""
