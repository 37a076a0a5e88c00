"""CLI commands for the stake pipeline."""

from argparse import Namespace

from pyspark.sql import SparkSession

from evenkeel import schemas
from evenkeel.calendars import STAKE_CALENDAR, Calendar
from evenkeel.cli.options import CommandGroup, calendar_options, option, path
from evenkeel.constants import BLOCKING_SHARE
from evenkeel.plans.overview.reports import average_gini
from evenkeel.plans.stake import jobs, loading, publishing
from evenkeel.plans.stake.records import parse_validators
from evenkeel.plans.stake.upkeep import EntityHistoryTable, ValidatorTable
from evenkeel.sources.snapshots import (
    SNAPSHOT_READERS,
    CorruptSnapshotError,
    read_snapshot,
)
from evenkeel.sources.tables import read_entity_history, scan_parquet

commands = CommandGroup()

SNAPSHOT_OPTIONS = (
    path("--input", "validator snapshot"),
    option(
        "--layout", "how it is saved", choices=list(SNAPSHOT_READERS), default="table"
    ),
)
RECONSTRUCTION_OPTIONS = (
    *SNAPSHOT_OPTIONS,
    *calendar_options(
        STAKE_CALENDAR, STAKE_CALENDAR.dates[-1], "end of sampling, included"
    ),
    option(
        "--mode",
        "fail on an invalid record, or leave it out",
        choices=("strict", "lenient"),
        default="strict",
    ),
)
THRESHOLD_OPTION = option(
    "--threshold", "share of a coalition", type=float, default=BLOCKING_SHARE
)
TABLE_OPTIONS = (
    path("--table", "table to change in place"),
    path(
        "--start-from",
        "rows to fill the table with, if the table is new",
        required=False,
    ),
)


def _calendar(args: Namespace) -> Calendar:
    return Calendar.through(args.start, args.end, args.step_days)


@commands.command(
    *SNAPSHOT_OPTIONS, path("--output", "folder of JSON Lines files to overwrite")
)
def archive_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Convert a snapshot to a splittable JSON Lines archive, preserving all fields."""
    jobs.archive_snapshot(
        read_snapshot(spark, args.input, args.layout, as_text=True), args.output
    )


@commands.command(
    path("--input", "snapshot file of any size and layout, or a folder of them"),
    path("--output", "table to overwrite"),
)
def load_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Load all records from a snapshot file, or fail without writing if the file is corrupt."""
    try:
        loading.load_snapshot_files(spark, args.input, args.output)
    except CorruptSnapshotError as exc:
        raise SystemExit(f"nothing was stored: {exc}") from exc


@commands.command(*RECONSTRUCTION_OPTIONS, path("--output", "table to overwrite"))
def build_entity_history(spark: SparkSession, args: Namespace) -> None:
    """Reconstruct weekly validator counts per entity from a snapshot."""
    snapshot = read_snapshot(spark, args.input, args.layout)
    jobs.build_entity_history(
        snapshot, args.output, _calendar(args), args.mode == "strict"
    )


@commands.command(*RECONSTRUCTION_OPTIONS, *TABLE_OPTIONS)
def extend_entity_history(spark: SparkSession, args: Namespace) -> None:
    """Load a date range into the entity history table, leaving other weeks unchanged."""
    table = EntityHistoryTable(spark, args.table)
    if args.start_from and table.weeks.is_new():
        table.start_from(read_entity_history(spark, args.start_from))
    snapshot = read_snapshot(spark, args.input, args.layout)
    table.load_period(
        parse_validators(snapshot.records, args.mode == "strict"), _calendar(args)
    )


@commands.command(
    path("--input", "table of snapshot documents"),
    *TABLE_OPTIONS,
    option(
        "--policy",
        "what a broken document does",
        choices=publishing.POLICIES,
        default="stop",
    ),
)
def publish_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the entity history table from a snapshot, or fail if the snapshot is corrupt."""
    table = publishing.PublishedHistoryTable(spark, args.table)
    if args.start_from and table.is_new():
        table.publish(read_entity_history(spark, args.start_from))
    shards = scan_parquet(spark, args.input, schemas.SNAPSHOT_SHARDS)
    result = publishing.publish_snapshot(shards, table, args.policy).first()
    print(result.asDict())
    if not result.published:
        raise SystemExit(
            f"nothing was published; broken documents are in {table.report_path}"
        )


@commands.command(path("--input", "changed validator records"), *TABLE_OPTIONS)
def upsert_validators(spark: SparkSession, args: Namespace) -> None:
    """Upsert changed records into the validator table."""
    table = ValidatorTable(spark, args.table)
    if args.start_from and table.buckets.is_new():
        table.start_from(scan_parquet(spark, args.start_from, schemas.VALIDATORS))
    table.upsert(scan_parquet(spark, args.input, schemas.VALIDATOR_UPDATES))


@commands.command(
    path("--input", "entity history"),
    path("--output", "CSV folder to overwrite"),
    THRESHOLD_OPTION,
)
def stake_concentration(spark: SparkSession, args: Namespace) -> None:
    """Export the daily Gini and Nakamoto coefficients of stake and print the average Gini."""
    history = read_entity_history(spark, args.input)
    average_gini(
        jobs.export_stake_concentration(history, args.output, args.threshold)
    ).show()


@commands.command(
    *RECONSTRUCTION_OPTIONS,
    path("--output-dir", "folder for the tables"),
    THRESHOLD_OPTION,
)
def stake_report(spark: SparkSession, args: Namespace) -> None:
    """Run the full stake pipeline, from a snapshot to the daily metrics CSV."""
    snapshot = read_snapshot(spark, args.input, args.layout)
    strict = args.mode == "strict"
    daily_metrics = jobs.stake_report(
        snapshot, args.output_dir, _calendar(args), strict, args.threshold
    )
    average_gini(daily_metrics).show()
