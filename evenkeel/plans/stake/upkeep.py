"""Incremental maintenance of the stake tables. Every job is safe to rerun after an interruption."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from evenkeel import schemas
from evenkeel.calendars import Calendar
from evenkeel.functions.dates import utc_date
from evenkeel.operators.latest import desc_nulls_last_key, latest_by_version
from evenkeel.plans.stake.history import entity_history
from evenkeel.sources.files import HadoopPath
from evenkeel.sources.partitioned import PartitionedTable, id_bucket
from evenkeel.sources.tables import empty_table

RECORD_COLUMNS = tuple(
    name for name in schemas.VALIDATORS.names if name != "validator_index"
)
VERSION_COLUMNS = ("seen_epoch", "update_id")

# Validators with adjacent indexes, such as those added on the same day, share a bucket.
INDEXES_PER_BUCKET = 1 << 16
# A new table gets buckets for this multiple of its initial row count. Empty buckets use no storage.
_BUCKET_HEADROOM = 16
# Table subdirectory with an empty marker file whose name encodes the bucket count and width.
_LAYOUT_MARKER = "_layout"
# The layout of legacy tables written without a layout marker.
_FALLBACK_LAYOUT = "256-of-65536"


class EntityHistoryTable:
    """An entity history table, partitioned by week date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = schemas.columns(schemas.ENTITY_HISTORY, week_date=schemas.DATE)
        self.weeks = PartitionedTable(spark, path, schema, "week_date")

    def start_from(self, history: DataFrame) -> None:
        self.weeks.overwrite(history.withColumn("week_date", utc_date("week")))

    def load_period(self, validators: DataFrame, calendar: Calendar) -> None:
        """Overwrite the calendar's weekly partitions with holdings rebuilt from ``validators``."""
        history = entity_history(validators, calendar).withColumn(
            "week_date", utc_date("week")
        )
        self.weeks.replace(calendar.dates, history)

    def read(self) -> DataFrame:
        return self.weeks.read().drop("week_date")


class ValidatorTable:
    """The current record of every validator, with the version of the update that produced it.

    The bucket count and width are fixed at the initial load and stored with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        indexes_per_bucket: int = INDEXES_PER_BUCKET,
    ) -> None:
        schema = schemas.columns(
            schemas.VALIDATORS,
            seen_epoch=schemas.BIGINT,
            outcome=schemas.STRING,
            update_id=schemas.BIGINT,
            bucket=schemas.INT,
        )
        self.buckets = PartitionedTable(spark, path, schema, "bucket")
        self._layout = HadoopPath(spark, path) / _LAYOUT_MARKER
        self._new_width = indexes_per_bucket

    def start_from(self, validators: DataFrame) -> None:
        null_versions = {name: lit(None).cast("long") for name in VERSION_COLUMNS}
        initial_records = validators.withColumns(
            {**null_versions, "outcome": lit("unchanged")}
        )
        self.buckets.overwrite(
            empty_table(validators.sparkSession, self.buckets.schema)
        )
        self.buckets.append(self._bucketing(validators)(initial_records))

    def upsert(self, updates: DataFrame) -> None:
        """Upsert the latest update for each validator.

        An update replaces a record only if its version is newer than the stored one, so duplicate
        and out-of-order deliveries are safe.
        """
        latest_updates = latest_by_version(
            updates.select("validator_index", *RECORD_COLUMNS, *VERSION_COLUMNS),
            ["validator_index"],
            "seen_epoch",
            ["update_id"],
        )
        with_bucket = self._bucketing(updates)
        affected_buckets = self.buckets.partitions_of(with_bucket(updates))
        self.buckets.rewrite(
            affected_buckets, lambda target: with_bucket(_merge(target, latest_updates))
        )

    def read(self) -> DataFrame:
        """Return the current records, each with the ``outcome`` of its last applied update."""
        return self.buckets.read().drop("update_id", "bucket")

    def _bucketing(self, records: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds ``bucket``. If the table is new, save a layout sized for ``records``."""
        if self.buckets.is_new() and not self._layout.names():
            min_buckets = max(1, math.ceil(records.count() / self._new_width))
            (
                self._layout / f"{_BUCKET_HEADROOM * min_buckets}-of-{self._new_width}"
            ).touch()
        (layout,) = self._layout.names() or [_FALLBACK_LAYOUT]
        num_buckets, width = map(int, layout.split("-of-"))
        return lambda df: df.withColumn(
            "bucket", id_bucket("validator_index", width, num_buckets)
        )


def _merge(target: DataFrame, latest_updates: DataFrame) -> DataFrame:
    def nest_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "validator_index",
            struct(*RECORD_COLUMNS, *VERSION_COLUMNS, "outcome").alias(side),
        )

    def record_struct(side: str) -> Column:
        return struct(*(f"{side}.{name}" for name in RECORD_COLUMNS))

    def latest_first_key(side: str) -> Column:
        return struct(
            desc_nulls_last_key(f"{side}.seen_epoch").alias("epoch"),
            f"{side}.update_id",
        )

    old, new = col("old"), col("new")
    outcome = when(record_struct("old") == record_struct("new"), "unchanged").otherwise(
        "updated"
    )
    merged = (
        when(old.isNull(), new)
        .when(new.isNull() | (latest_first_key("old") <= latest_first_key("new")), old)
        .otherwise(new.withField("outcome", outcome))
    )
    source = latest_updates.withColumn("outcome", lit("inserted"))
    joined = nest_columns(target, "old").join(
        nest_columns(source, "new"), "validator_index", "full"
    )
    return joined.withColumn("merged", merged).select("validator_index", "merged.*")
