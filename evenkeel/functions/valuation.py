"""Convert amounts from a subnet's base units to network tokens."""

from pyspark.sql import Column

from evenkeel.constants import BASE_UNITS_PER_TOKEN, BLOCKS_PER_DAY


def stake_value(
    stake: Column, price: Column, base_units: float = BASE_UNITS_PER_TOKEN
) -> Column:
    """Return the value of a stake in network tokens at the given price."""
    return stake.cast("double") / base_units * price


def daily_emission(
    emission_per_block: Column,
    price: Column,
    blocks_per_day: int = BLOCKS_PER_DAY,
    base_units: float = BASE_UNITS_PER_TOKEN,
) -> Column:
    """Convert a per-block emission to its daily value in network tokens."""
    return emission_per_block.cast("double") * blocks_per_day / base_units * price
