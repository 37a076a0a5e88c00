"""Estimates with stated error bounds, from summaries whose size does not grow with the data."""
