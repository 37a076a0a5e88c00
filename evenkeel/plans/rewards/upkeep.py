"""Incremental maintenance jobs for the reward tables.

The tables are partitioned by date, and jobs rewrite only the affected partitions. Every job is
idempotent, so an interrupted run can be completed by rerunning it.
"""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import DataType

from evenkeel import schemas
from evenkeel.calendars import REWARD_CALENDAR, Calendar
from evenkeel.constants import FALLBACK_PRICE
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.timeline import sample_windows
from evenkeel.plans.rewards.feeds import latest_daily_readings
from evenkeel.plans.rewards.history import miner_history
from evenkeel.plans.rewards.inequality import incentive_gini
from evenkeel.plans.rewards.records import SLOT_DAY_KEYS, SUBNET_DAY_KEYS
from evenkeel.sources.files import HadoopPath
from evenkeel.sources.partitioned import PartitionedTable
from evenkeel.sources.workspace import materialize

GINI_SERIES_SCHEMA = schemas.columns(
    date=schemas.DATE,
    gini=schemas.DOUBLE,
    miner_count=schemas.BIGINT,
    refreshed=schemas.BOOLEAN,
)

# Subdirectory of a backfilled table, with an empty marker file named after each completed date.
_CHECKPOINT_DIR = "_finished"


def history_table(
    spark: SparkSession, path: str, **audit_columns: DataType
) -> PartitionedTable:
    """Return a miner history table partitioned by date.

    The jobs in this module maintain the optional audit columns ``origin`` and ``repriced``.
    """
    schema = schemas.columns(schemas.MINER_HISTORY, **audit_columns)
    return PartitionedTable(spark, path, schema, "date")


def upsert_history(table: PartitionedTable, incoming: DataFrame) -> None:
    """Upsert a collection run, with one row per date and slot, into a history table.

    An incoming row is inserted if its key is new, and replaces the existing rows for its key if its
    block is higher than all of theirs. Otherwise it is ignored.
    """
    incoming = materialize(incoming)
    # Wrap in a struct so a null block compares as the lowest value instead of yielding null.
    block = struct("block")

    def merge(existing: DataFrame) -> DataFrame:
        latest_blocks = existing.groupBy(*SLOT_DAY_KEYS).agg(
            F.max(block).alias("stored_block")
        )
        is_new = col("stored_block").isNull()
        upserts = (
            join_lookup(incoming, latest_blocks, SLOT_DAY_KEYS, "left")
            .where(is_new | (block > col("stored_block")))
            .withColumn("origin", when(is_new, "inserted").otherwise("updated"))
            .withColumn("repriced", lit(False))
        )
        unchanged = join_lookup(
            existing, upserts.select(*SLOT_DAY_KEYS), SLOT_DAY_KEYS, "anti"
        )
        return unchanged.unionByName(upserts.select(*existing.columns))

    table.rewrite(table.partitions_of(incoming), merge)


def reprice_history(table: PartitionedTable, prices: DataFrame) -> None:
    """Reprice rows that use the fallback price, where an actual price is now available.

    A repriced row no longer has the fallback price, so a correction is never applied twice.
    """
    price = col("price")
    actual_prices = prices.where((price > 0) & (price != FALLBACK_PRICE))
    corrections = materialize(
        actual_prices.select(
            *SUBNET_DAY_KEYS, lit(FALLBACK_PRICE).alias("alpha_price"), price
        )
    )
    join_keys = [*SUBNET_DAY_KEYS, "alpha_price"]

    def apply_corrections(existing: DataFrame) -> DataFrame:
        factor = price / FALLBACK_PRICE
        column_updates = {
            "stake_tao_value": col("stake_tao_value") * factor,
            "emission_daily_tao": col("emission_daily_tao") * factor,
            "alpha_price": price,
            "repriced": lit(True),
        }
        return join_lookup(existing, corrections, join_keys, "left").withColumns(
            {
                name: when(price.isNotNull(), value).otherwise(col(name))
                for name, value in column_updates.items()
                if name in existing.columns
            }
        )

    table.recover()
    table.rewrite(
        table.partitions_of(join_lookup(table.read(), corrections, join_keys, "semi")),
        apply_corrections,
    )


def backfill_history(
    miner_pages: DataFrame,
    price_pages: DataFrame,
    subnets: DataFrame,
    output_path: str,
    calendar: Calendar = REWARD_CALENDAR,
    dates_per_batch: int = 13,
    stop_after: date | None = None,
) -> list[date]:
    """Backfill the history for dates not completed by earlier runs, and return those dates.

    Dates are processed in batches and checkpointed after each write, even if they have no rows.
    A date left partially written by an interrupted run has no checkpoint, so it is overwritten.
    """
    spark = miner_pages.sparkSession
    table = history_table(spark, output_path)
    checkpoint_dir = HadoopPath(spark, output_path) / _CHECKPOINT_DIR
    completed_dates = checkpoint_dir.names()
    pending_dates = [
        day
        for day in calendar.dates
        if day.isoformat() not in completed_dates and day <= (stop_after or date.max)
    ]
    for batch_dates in batched(pending_dates, dates_per_batch):
        in_batch = col("request_date").isin(*batch_dates)
        miner_batch = miner_pages.where(in_batch)
        price_batch = price_pages.where(in_batch)
        table.replace(
            batch_dates, miner_history(miner_batch, price_batch, subnets, calendar)
        )
        for day in batch_dates:
            (checkpoint_dir / day.isoformat()).touch()
    return pending_dates


def gini_series_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, GINI_SERIES_SCHEMA, "date")


def store_gini_series(series_table: PartitionedTable, history: DataFrame) -> None:
    """Compute the full Gini series from the history and overwrite the table."""
    series_table.overwrite(incentive_gini(history).withColumn("refreshed", lit(False)))


def refresh_gini_series(
    series_table: PartitionedTable,
    history: DataFrame,
    observations: DataFrame,
    calendar: Calendar = REWARD_CALENDAR,
) -> None:
    """Recompute the Gini series for only the sampled dates that have observations.

    On those dates, an observed subnet's readings override its history rows. The readings are
    persisted in a companion table, so later refreshes of a date build on all earlier ones.
    """
    sampled = sample_windows(observations, calendar, "observed_at")
    dates = series_table.partitions_of(sampled)
    incoming = latest_daily_readings(sampled, "incentive")
    readings_table = series_table.companion("readings", incoming.schema)
    readings_table.rewrite(
        dates,
        lambda existing: latest_daily_readings(
            existing.unionByName(incoming), "incentive"
        ),
    )

    readings = readings_table.read(dates).select(*SUBNET_DAY_KEYS, "incentive")
    history_rows = history.where(col("date").isin(dates)).select(
        *SUBNET_DAY_KEYS, "incentive"
    )
    unobserved = join_lookup(
        history_rows,
        readings.select(*SUBNET_DAY_KEYS).distinct(),
        SUBNET_DAY_KEYS,
        "anti",
    )
    recomputed = incentive_gini(unobserved.unionByName(readings))
    series_table.replace(dates, recomputed.withColumn("refreshed", lit(True)))
