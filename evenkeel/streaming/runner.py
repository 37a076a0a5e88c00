"""Run streaming queries that update live tables from feeds."""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from evenkeel.operators.unions import union_all
from evenkeel.sources.files import HadoopPath


class LiveTable(Protocol):
    """A persisted result that is updated incrementally by each micro-batch.

    ``feed_schema`` lists only the required columns, since Spark cannot push column pruning from a
    ``foreachBatch`` function down to the streaming source.
    """

    feed_schema: StructType

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch. The latest batch may be retried, including after a partial failure."""

    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""


class StoredFeed(NamedTuple):
    """A feed's historical rows and the column that defines their arrival order."""

    rows: DataFrame
    arrival: str


def start_stream(
    spark: SparkSession,
    input_dirs: Sequence[str],
    table: LiveTable,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream the Parquet files under ``input_dirs`` into a table, resuming from the checkpoint.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available files and terminates. A table must always use the same checkpoint.
    """
    reader = spark.readStream.schema(table.feed_schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = union_all(*(reader.parquet(input_dir) for input_dir in input_dirs))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(table.apply).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def replay_feeds(
    table_factory: Callable[[SparkSession, str], LiveTable],
    work_dir: str,
    *feeds: StoredFeed,
    batches: int = 3,
) -> DataFrame:
    """Replay stored feeds through a streaming job in arrival order and return the result.

    Rows land in roughly equal batches in input directories under ``work_dir``, which must be new.
    The query terminates after each batch and resumes from its checkpoint, like a scheduled job.
    """
    spark = feeds[0].rows.sparkSession
    root = HadoopPath(spark, work_dir)
    table = table_factory(spark, (root / "table").uri)
    input_dirs = [root / "inbox" / feed.arrival for feed in feeds]
    staging_dirs = [root / "waiting" / feed.arrival for feed in feeds]
    for feed, staging_dir, input_dir in zip(
        feeds, staging_dirs, input_dirs, strict=True
    ):
        _write_replay_batches(feed, table.feed_schema, batches, staging_dir.uri)
        input_dir.make_folder()

    for index in range(batches):
        partition = f"delivery={index}"
        for staging_dir, input_dir in zip(staging_dirs, input_dirs, strict=True):
            if (staging_dir / partition).exists():
                (staging_dir / partition).move_to(input_dir / partition)
        query = start_stream(
            spark, [path.uri for path in input_dirs], table, (root / "checkpoint").uri
        )
        query.awaitTermination()
    return table.read()


def _write_replay_batches(
    feed: StoredFeed, schema: StructType, batches: int, path: str
) -> None:
    bounds = feed.rows.approxQuantile(
        feed.arrival, [i / batches for i in range(1, batches)], 0.01
    )
    batch_index = sum(
        ((col(feed.arrival) > bound).cast("int") for bound in bounds), lit(0)
    )
    columns = [name for name in schema.names if name in feed.rows.columns]
    df = feed.rows.select(*columns, batch_index.alias("delivery"))
    df.write.parquet(path, partitionBy="delivery")
