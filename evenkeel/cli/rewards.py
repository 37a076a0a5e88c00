"""CLI commands for the reward pipeline."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from evenkeel import schemas
from evenkeel.calendars import REWARD_CALENDAR, REWARD_CALENDAR_END, Calendar
from evenkeel.cli.options import (
    RESULT_OPTIONS,
    ROWS_OPTION,
    CommandGroup,
    calendar_options,
    date_option,
    write_or_show,
    option,
    path,
)
from evenkeel.constants import (
    DAILY_BUDGET,
    DEFAULT_SUBNETS,
    GINI_EPSILON,
    PRICES_START_DATE,
)
from evenkeel.operators.unions import union_all
from evenkeel.plans.overview import effects
from evenkeel.plans.overview.reports import average_gini
from evenkeel.plans.quality import downloads
from evenkeel.plans.rewards import (
    emission,
    history,
    inequality,
    jobs,
    ownership,
    records,
    upkeep,
)
from evenkeel.sources.pages import PAGE_READERS, read_miner_pages, read_price_pages
from evenkeel.sources.partitioned import PartitionedTable
from evenkeel.sources.tables import (
    read_miner_history,
    scan_parquet,
    create_tracked_subnets,
)
from evenkeel.sources.workspace import materialize

commands = CommandGroup()

LAYOUT_OPTION = option(
    "--layout", "how responses are saved", choices=list(PAGE_READERS), default="table"
)
MINER_PAGES_OPTION = path("--miner-pages", "saved miner responses")
PRICE_PAGES_OPTION = path("--price-pages", "saved price responses")
CALENDAR_OPTIONS = calendar_options(
    REWARD_CALENDAR, REWARD_CALENDAR_END, "end of sampling, excluded"
)
SAMPLING_OPTIONS = (
    option(
        "--subnets",
        "subnets to keep",
        type=int,
        nargs="+",
        default=list(DEFAULT_SUBNETS),
    ),
    path(
        "--subnet-table",
        "table of subnets to keep, instead of --subnets",
        required=False,
    ),
    *CALENDAR_OPTIONS,
)
COLLECTION_OPTIONS = (
    MINER_PAGES_OPTION,
    PRICE_PAGES_OPTION,
    LAYOUT_OPTION,
    *SAMPLING_OPTIONS,
)
HISTORY_OPTION = path("--input", "miner history")
OUTPUT_OPTION = path("--output", "table to overwrite")
TABLE_OPTIONS = (
    path("--table", "miner history split by date, changed in place"),
    path(
        "--start-from",
        "history to fill the table with, if the table is new",
        required=False,
    ),
)
BUDGET_OPTION = option(
    "--budget", "tokens to split each day", type=float, default=DAILY_BUDGET
)
MAX_TRUST_OPTION = option(
    "--max-trust", "leave out slots with this trust or more", type=float
)


def subnets_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.subnet_table:
        return scan_parquet(spark, args.subnet_table, schemas.TRACKED_SUBNETS)
    return create_tracked_subnets(spark, args.subnets)


def calendar_from_args(args: Namespace) -> Calendar:
    return Calendar.before(args.start, args.end, args.step_days)


def _read_collection_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_miner_pages(spark, args.miner_pages, args.layout),
        read_price_pages(spark, args.price_pages, args.layout),
        subnets_from_args(spark, args),
    )


def _open_history_table(spark: SparkSession, args: Namespace) -> PartitionedTable:
    table = upkeep.history_table(spark, args.table)
    if args.start_from and table.is_new():
        table.overwrite(read_miner_history(spark, args.start_from))
    return table


@commands.command(*COLLECTION_OPTIONS, OUTPUT_OPTION)
def build_miner_history(spark: SparkSession, args: Namespace) -> None:
    """Build the miner history table, including valuations, from saved API responses."""
    jobs.build_miner_history(
        *_read_collection_inputs(spark, args), args.output, calendar_from_args(args)
    )


@commands.command(
    *COLLECTION_OPTIONS, path("--output", "table to complete, split by date")
)
def backfill_miner_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill the miner history date partitions that previous runs did not complete."""
    backfilled_dates = upkeep.backfill_history(
        *_read_collection_inputs(spark, args), args.output, calendar_from_args(args)
    )
    print(f"built {len(backfilled_dates)} dates")


@commands.command(*COLLECTION_OPTIONS, *TABLE_OPTIONS)
def upsert_miner_history(spark: SparkSession, args: Namespace) -> None:
    """Upsert records from saved API responses into the miner history table."""
    updates = history.miner_history(
        *_read_collection_inputs(spark, args), calendar_from_args(args)
    )
    upkeep.upsert_history(_open_history_table(spark, args), updates)


@commands.command(PRICE_PAGES_OPTION, LAYOUT_OPTION, *TABLE_OPTIONS)
def reprice_miner_history(spark: SparkSession, args: Namespace) -> None:
    """Replace fallback prices in the miner history table with observed prices."""
    prices = records.daily_prices(
        read_price_pages(spark, args.price_pages, args.layout)
    )
    upkeep.reprice_history(_open_history_table(spark, args), prices)


@commands.command(
    MINER_PAGES_OPTION,
    LAYOUT_OPTION,
    path("--observations", "stored miner feed"),
    *TABLE_OPTIONS,
)
def backfill_owners(spark: SparkSession, args: Namespace) -> None:
    """Backfill each miner history row with the observed owner of its hotkey."""
    pages = read_miner_pages(spark, args.miner_pages, args.layout)
    observations = scan_parquet(spark, args.observations, schemas.MINER_OBSERVATIONS)
    owners = ownership.daily_owners(pages, observations)
    ownership.backfill_owners(_open_history_table(spark, args), owners)


@commands.command(PRICE_PAGES_OPTION, LAYOUT_OPTION, OUTPUT_OPTION)
def build_prices(spark: SparkSession, args: Namespace) -> None:
    """Build the price table, with one row per date and subnet."""
    jobs.build_price_table(
        read_price_pages(spark, args.price_pages, args.layout), args.output
    )


@commands.command(MINER_PAGES_OPTION, LAYOUT_OPTION, OUTPUT_OPTION)
def ingest_miner_pages(spark: SparkSession, args: Namespace) -> None:
    """Flatten saved miner API responses into a table of typed records."""
    jobs.ingest_miner_pages(
        read_miner_pages(spark, args.miner_pages, args.layout), args.output
    )


@commands.command(MINER_PAGES_OPTION, LAYOUT_OPTION, OUTPUT_OPTION)
def quarantine_miner_records(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed miner records with their rejection reasons."""
    pages = read_miner_pages(spark, args.miner_pages, args.layout)
    downloads.quarantine_miner_records(pages, args.output)


@commands.command(
    HISTORY_OPTION,
    OUTPUT_OPTION,
    BUDGET_OPTION,
    MAX_TRUST_OPTION,
    option("--subnets", "subnets to keep; all if not given", type=int, nargs="+"),
    option(
        "--per-subnet", "give every subnet a budget of its own", action="store_true"
    ),
)
def normalize_emission(spark: SparkSession, args: Namespace) -> None:
    """Re-estimate emission from incentive shares and compare it with reported emission."""
    history_df = read_miner_history(spark, args.input)
    if args.subnets:
        history_df = history_df.where(history_df["netuid"].isin(args.subnets))
    if args.per_subnet:
        jobs.normalize_subnets(history_df, args.output, args.budget, args.max_trust)
        emission.subnet_emission_means(history_df, args.budget).orderBy("netuid").show()
    else:
        jobs.normalize_emission(history_df, args.output, args.budget, args.max_trust)
        emission.emission_reconciliation(history_df, args.budget).show()


@commands.command(
    path("--input", "miner histories", nargs="+"),
    path("--output", "folder for the tables miner_history and set_aside"),
)
def consolidate_miner_history(spark: SparkSession, args: Namespace) -> None:
    """Merge overlapping histories and deduplicate to one row per miner and date."""
    histories = (read_miner_history(spark, input_path) for input_path in args.input)
    jobs.consolidate_history(union_all(*histories), args.output)


@commands.command(
    HISTORY_OPTION,
    option("--per-subnet", "keep subnets apart", action="store_true"),
    option(
        "--epsilon", "what is added to every share", type=float, default=GINI_EPSILON
    ),
    MAX_TRUST_OPTION,
    *RESULT_OPTIONS,
)
def incentive_gini(spark: SparkSession, args: Namespace) -> None:
    """Compute the Gini coefficient of rewards for each date and print the average."""
    group_cols = records.SUBNET_DAY_KEYS if args.per_subnet else ["date"]
    history_df = read_miner_history(spark, args.input)
    gini_df = materialize(
        inequality.incentive_gini(history_df, group_cols, args.max_trust, args.epsilon)
    )
    write_or_show(gini_df.orderBy(*group_cols), args)
    average_gini(gini_df).show()


@commands.command(
    HISTORY_OPTION,
    path("--observations", "readings that take the place of the history's rows"),
    path("--table", "Gini series split by date, changed in place"),
    *CALENDAR_OPTIONS,
)
def refresh_gini_series(spark: SparkSession, args: Namespace) -> None:
    """Recompute the Gini series for dates with observations, initializing the table if new."""
    history_df = read_miner_history(spark, args.input)
    gini_table = upkeep.gini_series_table(spark, args.table)
    if gini_table.is_new():
        upkeep.store_gini_series(gini_table, history_df)
    observations = scan_parquet(spark, args.observations, schemas.MINER_OBSERVATIONS)
    upkeep.refresh_gini_series(
        gini_table, history_df, observations, calendar_from_args(args)
    )


@commands.command(
    *COLLECTION_OPTIONS,
    path("--output-dir", "folder for the tables"),
    BUDGET_OPTION,
    ROWS_OPTION,
)
def reward_report(spark: SparkSession, args: Namespace) -> None:
    """Run the full reward pipeline, from saved API responses to concentration metrics per date."""
    inputs = _read_collection_inputs(spark, args)
    report = jobs.reward_report(
        *inputs, args.output_dir, calendar_from_args(args), args.budget
    )
    report.orderBy("date").show(args.rows)


@commands.command(
    HISTORY_OPTION,
    path("--validators", "validator table, whose stake concentration is the control"),
    date_option(
        "--event", "first date on which the event has effect", PRICES_START_DATE
    ),
    *RESULT_OPTIONS,
)
def event_study(spark: SparkSession, args: Namespace) -> None:
    """Estimate an event's effect on subnet reward concentration for each date."""
    validators = scan_parquet(spark, args.validators, schemas.VALIDATORS)
    estimates = effects.event_study(
        read_miner_history(spark, args.input), validators, args.event
    )
    write_or_show(estimates.orderBy("date"), args)
