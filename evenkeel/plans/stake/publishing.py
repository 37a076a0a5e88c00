"""Replace the published entity history only if the new snapshot passes validation."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from evenkeel import schemas
from evenkeel.calendars import STAKE_CALENDAR, Calendar
from evenkeel.plans.quality.downloads import snapshot_validation
from evenkeel.plans.stake.history import entity_history
from evenkeel.plans.stake.records import OWNERSHIP_COLUMNS, parse_validators
from evenkeel.sources.files import HadoopPath
from evenkeel.sources.sinks import write_parquet
from evenkeel.sources.snapshots import extract_snapshot_records
from evenkeel.sources.tables import empty_table, scan_parquet
from evenkeel.sources.workspace import materialize

# How to handle a malformed document: "stop" blocks publishing, "skip" ignores the document.
Policy = Literal["stop", "skip"]
POLICIES = ("stop", "skip")


class PublishedHistoryTable:
    """An entity history table that is replaced atomically.

    Writes alternate between two directories. A version is committed only once its marker file
    exists in ``editions``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = HadoopPath(spark, path)
        self._editions = self._root / "editions"
        self.report_path = (self._root / "broken_documents").uri

    def is_new(self) -> bool:
        return not self._latest()

    def publish(self, history: DataFrame) -> None:
        version = self._latest() + 1
        write_parquet(history, self._folder(version))
        (self._editions / str(version)).touch()

    def read(self) -> DataFrame:
        if self.is_new():
            return empty_table(self._spark, schemas.ENTITY_HISTORY)
        return scan_parquet(
            self._spark, self._folder(self._latest()), schemas.ENTITY_HISTORY
        )

    def _latest(self) -> int:
        return max(map(int, self._editions.names()), default=0)

    def _folder(self, version: int) -> str:
        return (self._root / f"rows{version % 2}").uri


def publish_snapshot(
    shards: DataFrame,
    table: PublishedHistoryTable,
    policy: Policy = "stop",
    calendar: Calendar = STAKE_CALENDAR,
) -> DataFrame:
    """Validate every document, publish if ``policy`` allows, and return a one-row summary.

    A snapshot with no valid records is never published. The IDs of malformed documents are always
    written to the table's ``report_path``.
    """

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    documents = materialize(snapshot_validation(shards))
    is_malformed = col("shape") == "broken"
    write_parquet(documents.where(is_malformed).select("shard_id"), table.report_path)
    stats = documents.agg(
        F.count("*").alias("document_count"),
        count_if(is_malformed).alias("broken_documents"),
        sum_or_zero(col("record_count") - col("invalid_count")).alias("valid_records"),
        sum_or_zero("invalid_count").alias("invalid_records"),
    ).first()

    should_publish = stats.valid_records > 0 and (
        policy == "skip" or not stats.broken_documents
    )
    if should_publish:
        validators = parse_validators(
            extract_snapshot_records(shards), strict=False
        ).select(*OWNERSHIP_COLUMNS)
        table.publish(entity_history(validators, calendar))
    return table.read().agg(
        lit(policy).alias("policy"),
        *(
            lit(count).cast("long").alias(name)
            for name, count in stats.asDict().items()
        ),
        lit(should_publish).alias("published"),
        F.count("*").alias("stored_rows"),
        count_distinct("entity_id").alias("stored_entities"),
        sum_or_zero("validator_count").alias("stored_validator_weeks"),
    )
