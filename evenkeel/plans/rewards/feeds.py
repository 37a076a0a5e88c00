"""Build daily facts from the miner and price feeds, which have duplicate and out-of-order rows."""

from pyspark.sql import DataFrame

from evenkeel.functions.dates import utc_date
from evenkeel.functions.numbers import is_finite
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.latest import latest_by_arrival, latest_by_version
from evenkeel.plans.rewards.records import SLOT_DAY_KEYS, SUBNET_DAY_KEYS

SLOT_KEYS = ("netuid", "uid")
# Columns needed to identify a reading's slot and determine whether it is the latest.
READING_ID_COLUMNS = (*SLOT_KEYS, "obs_id", "block_number", "observed_at")


def with_observation_date(feed: DataFrame) -> DataFrame:
    """Add the UTC ``date`` on which each row was observed."""
    return feed.withColumn("date", utc_date("observed_at"))


def filter_to_batch_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter stored rows to the batch's dates, using literals to enable partition pruning."""
    dates = [row.date for row in batch.select("date").distinct().collect()]
    return stored.where(stored["date"].isin(dates))


def latest_daily_readings(dated_observations: DataFrame, *fields: str) -> DataFrame:
    """Return the latest reading per slot and date, including ``fields``."""
    return _newest(dated_observations, SLOT_DAY_KEYS, fields)


def latest_readings(observations: DataFrame, *fields: str) -> DataFrame:
    """Return the latest reading per slot, including ``fields``. Rows without a uid are dropped."""
    return _newest(filter_not_null(observations, "uid"), SLOT_KEYS, fields)


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    return filter_not_null(ticks, "netuid").where(is_finite("price"))


def daily_tick_prices(dated_ticks: DataFrame) -> DataFrame:
    """Return the last valid ``price`` to arrive per date and subnet, with its ``tick_id``."""
    ticks = filter_valid_ticks(dated_ticks).select(*SUBNET_DAY_KEYS, "tick_id", "price")
    return latest_by_arrival(ticks, SUBNET_DAY_KEYS, ["tick_id"])


def _newest(
    observations: DataFrame, keys: tuple[str, ...], fields: tuple[str, ...]
) -> DataFrame:
    readings = observations.select(*keys, "obs_id", "block_number", *fields)
    return latest_by_version(readings, keys, "block_number", ["obs_id"])
