"""Resolve the owner of each miner history row by hotkey, using the saved responses and the feed.

The miner history has no coldkey. Without one, an owner of many miners counts as many participants,
and concentration is understated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when

from evenkeel import schemas
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.latest import first_per_key, desc_nulls_last_key
from evenkeel.operators.timeline import calendar_window
from evenkeel.operators.unions import union_all
from evenkeel.plans.rewards.feeds import with_observation_date
from evenkeel.plans.rewards.records import flatten_miner_records
from evenkeel.sources.partitioned import PartitionedTable

OWNER_COLUMNS = {
    "coldkey": schemas.STRING,
    "owner_date": schemas.DATE,
    "owner_basis": schemas.STRING,
}

_HOTKEY_DAY_KEYS = ("hotkey", "date")


def daily_owners(miner_pages: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each hotkey's ``coldkey`` for every date on which one was observed.

    Keeps the record with the highest block, breaking ties by the smallest coldkey.
    """
    sources = flatten_miner_records(miner_pages), with_observation_date(observations)
    combined = union_all(
        *(df.select(*_HOTKEY_DAY_KEYS, "block_number", "coldkey") for df in sources)
    )
    order_by = [desc_nulls_last_key("block_number"), "coldkey"]
    return first_per_key(
        filter_not_null(combined, "hotkey", "coldkey"), _HOTKEY_DAY_KEYS, order_by
    ).drop("block_number")


def with_owners(history: DataFrame, owners: DataFrame) -> DataFrame:
    """Add or replace the ``coldkey``, ``owner_date`` and ``owner_basis`` columns.

    Uses the hotkey's latest owner record as of the row's date, falling back to its earliest one.
    ``owner_basis`` describes ``owner_date`` relative to the row's date: ``same_day``, ``earlier``
    or ``later``. It is ``none`` if the hotkey is null or has no owner record.
    """
    # Deduplicate by hotkey and date first, so each window partition has at most one row per date.
    lookup_keys = history.select(*_HOTKEY_DAY_KEYS, lit(True).alias("asked"))
    grouped = union_all(lookup_keys, owners).groupBy(*_HOTKEY_DAY_KEYS)
    timeline = grouped.agg(
        F.max("coldkey").alias("coldkey"), F.max("asked").alias("asked")
    )

    owner_record = when(col("coldkey").isNotNull(), struct("date", "coldkey"))
    running_window = calendar_window("date", ["hotkey"])
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved_owner = coalesce(
        F.max(owner_record).over(running_window), F.min(owner_record).over(full_window)
    )
    owner_lookup = (
        timeline.withColumn("nearest", resolved_owner)
        .where("asked")
        .select(
            *_HOTKEY_DAY_KEYS,
            "nearest.coldkey",
            col("nearest.date").alias("owner_date")
        )
    )

    day_offset = datediff("owner_date", "date")
    basis = (
        when(day_offset == 0, "same_day")
        .when(day_offset < 0, "earlier")
        .when(day_offset > 0, "later")
    )
    enriched = join_lookup(
        history.drop(*OWNER_COLUMNS), owner_lookup, _HOTKEY_DAY_KEYS, "left"
    )
    return enriched.withColumn("owner_basis", basis.otherwise("none"))


def backfill_owners(table: PartitionedTable, owners: DataFrame) -> DataFrame:
    """Backfill the owner columns of a history table in place and return the updated rows.

    The job is idempotent. An interrupted run loses no rows and is completed by rerunning it.
    """
    widened_table = table.widened(**OWNER_COLUMNS)
    widened_table.recover()
    widened_table.rewrite(
        widened_table.partitions_of(widened_table.read()),
        lambda df: with_owners(df, owners),
    )
    return widened_table.read()
