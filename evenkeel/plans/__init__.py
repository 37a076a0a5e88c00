"""Analyses, grouped by subject area.

Within each package, most modules contain DataFrame transformations. ``jobs`` and ``upkeep`` also
write tables, ``queries`` runs the analyses on a data directory, and ``sql`` provides equivalent
DuckDB queries for the tests.
"""
