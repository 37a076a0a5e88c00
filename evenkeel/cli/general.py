"""General-purpose CLI commands: named queries, table inspection and streaming."""

from argparse import Namespace

from pyspark.sql import SparkSession

from evenkeel import schemas
from evenkeel.catalog import QUERIES
from evenkeel.cli.options import (
    RESULT_OPTIONS,
    CommandGroup,
    date_option,
    write_or_show,
    option,
    path,
)
from evenkeel.cli.rewards import (
    LAYOUT_OPTION,
    SAMPLING_OPTIONS,
    calendar_from_args,
    subnets_from_args,
)
from evenkeel.cli.stake import THRESHOLD_OPTION
from evenkeel.constants import UPDATES_END_DATE
from evenkeel.operators import distribution
from evenkeel.operators.inspection import last_rows
from evenkeel.plans.rewards.records import daily_prices
from evenkeel.sources.pages import read_price_pages
from evenkeel.sources.tables import scan_parquet
from evenkeel.sources.workspace import materialize
from evenkeel.streaming import current, daily, health
from evenkeel.streaming.runner import LiveTable, start_stream

commands = CommandGroup()

FEED_TABLES = {
    "latest-miner-state": current.LatestMinerState,
    "incentive-gini": daily.SubnetGini,
    "subnet-value": daily.SubnetValue,
    "dominance-alerts": daily.DominanceAlerts,
    "reward-sessions": daily.RewardSessions,
    "feed-health": health.FeedHealth,
}

STREAM_OPTIONS = (
    path("--inbox", "folders in which the feeds' Parquet files land", nargs="+"),
    path("--table", "folder of the table to keep current"),
    option("--interval", "keep running, with a batch this often, such as '5 minutes'"),
    option(
        "--files-per-batch", "the most files that a batch takes from an inbox", type=int
    ),
    *RESULT_OPTIONS,
)


@commands.command()
def queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:34}{query_fn.__doc__}")


@commands.command(
    option(
        "name",
        "one of those that 'queries' lists",
        choices=list(QUERIES),
        metavar="name",
    ),
    path("--data-dir", "folder that holds the tables"),
    *RESULT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    write_or_show(QUERIES[args.name](spark, args.data_dir), args)


@commands.command(
    path("--input", "any Parquet table"),
    option("--order", "columns that order the rows", nargs="+", required=True),
    option("--rows", "how many rows to print", type=int, default=20),
)
def inspect(spark: SparkSession, args: Namespace) -> None:
    """Print a table's last rows and its schema."""
    df = spark.read.parquet(args.input)
    last_rows(df, args.order, args.rows).show(args.rows, truncate=False)
    df.printSchema()


@commands.command(
    path("--input", "any Parquet table with one row per holder"),
    option("--amount", "the column with what each holder has", required=True),
    option("--by", "columns that form the groups", nargs="*", default=[]),
    THRESHOLD_OPTION,
    *RESULT_OPTIONS,
)
def concentration(spark: SparkSession, args: Namespace) -> None:
    """Compute concentration metrics for a numeric column of any table."""
    holders = spark.read.parquet(args.input)
    write_or_show(
        distribution.concentration(holders, args.amount, args.by, args.threshold), args
    )


@commands.command(
    option("name", "the table to keep", choices=list(FEED_TABLES)), *STREAM_OPTIONS
)
def follow_miner_feed(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the miner feed; subnet-value also takes the price inbox."""
    _run_stream(spark, FEED_TABLES[args.name](spark, args.table), args)


@commands.command(
    *STREAM_OPTIONS,
    path("--price-pages", "saved price responses"),
    LAYOUT_OPTION,
    *SAMPLING_OPTIONS,
)
def follow_miner_pages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the miner history as API responses arrive."""
    prices = materialize(
        daily_prices(read_price_pages(spark, args.price_pages, args.layout))
    )
    subnets = subnets_from_args(spark, args)
    _run_stream(
        spark,
        daily.MinerHistory(
            spark, args.table, prices, subnets, calendar_from_args(args)
        ),
        args,
    )


@commands.command(
    *STREAM_OPTIONS,
    path(
        "--start-from", "validators to begin with, if the table is new", required=False
    ),
    date_option(
        "--active-on", "the day on which validators are counted", UPDATES_END_DATE
    ),
)
def follow_validator_updates(spark: SparkSession, args: Namespace) -> None:
    """Keep each entity's validator count current from changed validator records."""
    table = current.EntityCounts(spark, args.table, args.active_on)
    if args.start_from and table.is_new():
        table.start_from(scan_parquet(spark, args.start_from, schemas.VALIDATORS))
    _run_stream(spark, table, args)


def _run_stream(spark: SparkSession, table: LiveTable, args: Namespace) -> None:
    # Keep the checkpoint in the table directory so they are always moved or deleted together.
    checkpoint = f"{args.table}/_checkpoint"
    stream = start_stream(
        spark, args.inbox, table, checkpoint, args.interval, args.files_per_batch
    )
    stream.awaitTermination()
    write_or_show(table.read(), args)
