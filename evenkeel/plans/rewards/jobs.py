"""Batch jobs for the reward pipeline. Each overwrites its outputs and reads them back."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct

from evenkeel import schemas
from evenkeel.calendars import REWARD_CALENDAR, Calendar
from evenkeel.constants import DAILY_BUDGET
from evenkeel.functions.numbers import sum_or_zero
from evenkeel.operators.joins import join_lookup
from evenkeel.plans.rewards.emission import (
    normalized_emission,
    subnet_emission_means,
    verify_budget,
)
from evenkeel.plans.rewards.history import miner_history
from evenkeel.plans.rewards.inequality import incentive_gini
from evenkeel.plans.rewards.records import (
    SLOT_DAY_KEYS,
    SUBNET_DAY_KEYS,
    daily_prices,
    flatten_miner_records,
)
from evenkeel.sources.partitioned import PartitionedTable
from evenkeel.sources.sinks import write_parquet

log = logging.getLogger(__name__)


def build_price_table(price_pages: DataFrame, output_path: str) -> DataFrame:
    """Write one price per requested date and subnet."""
    return write_parquet(daily_prices(price_pages), output_path)


def ingest_miner_pages(miner_pages: DataFrame, output_path: str) -> DataFrame:
    """Write every record in the saved responses to a flat, typed table partitioned by date."""
    records = flatten_miner_records(miner_pages)
    table = PartitionedTable(records.sparkSession, output_path, records.schema, "date")
    table.overwrite(records)
    return table.read()


def build_miner_history(
    miner_pages: DataFrame,
    price_pages: DataFrame,
    subnets: DataFrame,
    output_path: str,
    calendar: Calendar = REWARD_CALENDAR,
) -> DataFrame:
    """Write the miner history for the listed subnets on the calendar's dates."""
    stored = write_parquet(
        miner_history(miner_pages, price_pages, subnets, calendar), output_path
    )
    if log.isEnabledFor(logging.INFO):
        log.info("stored %d miner rows in %s", stored.count(), output_path)
    return stored


def normalize_emission(
    history: DataFrame,
    output_path: str,
    budget: float = DAILY_BUDGET,
    max_trust: float | None = None,
    by: Sequence[str] = ("date",),
) -> DataFrame:
    """Write the normalized emission. The budget is verified first, so a failure writes nothing."""
    normalized = normalized_emission(history, by, budget, max_trust)
    verify_budget(normalized, by, budget)
    return write_parquet(normalized, output_path)


def normalize_subnets(
    history: DataFrame,
    output_path: str,
    budget: float = DAILY_BUDGET,
    max_trust: float | None = None,
) -> DataFrame:
    """Write the emission normalized per subnet, with each subnet's means in ``_subnet_means``."""
    stored = normalize_emission(
        history, output_path, budget, max_trust, SUBNET_DAY_KEYS
    )
    subnet_emission_means(history, budget).write.parquet(f"{output_path}/_subnet_means")
    log.info("each subnet's mean daily emission is in %s/_subnet_means", output_path)
    return stored


def consolidate_history(history: DataFrame, output_path: str) -> DataFrame:
    """Deduplicate by slot and date, keeping the highest block and breaking ties by greatest row.

    Writes the result to ``miner_history`` and duplicates to ``set_aside``, under ``output_path``.
    """
    columns = schemas.MINER_HISTORY.names
    max_row = F.max(struct(*(name for name in columns if name not in SLOT_DAY_KEYS)))
    slots = history.groupBy(*SLOT_DAY_KEYS).agg(
        max_row.alias("row"), count("*").alias("source_rows")
    )
    schema = schemas.columns(schemas.MINER_HISTORY, source_rows=schemas.BIGINT)
    table = PartitionedTable(
        history.sparkSession, f"{output_path}/miner_history", schema, "date"
    )
    table.overwrite(slots.select(*SLOT_DAY_KEYS, "row.*", "source_rows"))

    deduplicated = table.read()
    duplicates = write_parquet(
        history.select(columns).exceptAll(deduplicated.select(columns)),
        f"{output_path}/set_aside",
    )
    if deduplicated.count() + duplicates.count() != history.count():
        raise ValueError(
            f"the rows kept and set aside in {output_path} do not add up to the input"
        )
    return deduplicated


def reward_report(
    miner_pages: DataFrame,
    price_pages: DataFrame,
    subnets: DataFrame,
    output_path: str,
    calendar: Calendar = REWARD_CALENDAR,
    budget: float = DAILY_BUDGET,
) -> DataFrame:
    """Run the full reward pipeline and return emission and concentration per date.

    Also writes ``miner_history`` and ``normalized_emission`` under ``output_path``.
    """
    history = build_miner_history(
        miner_pages, price_pages, subnets, f"{output_path}/miner_history", calendar
    )
    normalized = normalize_emission(
        history, f"{output_path}/normalized_emission", budget
    )
    raw_totals = history.groupBy("date").agg(
        count("*").alias("row_count"),
        sum_or_zero("emission_daily_tao").alias("raw_emission"),
    )
    normalized_totals = normalized.groupBy("date").agg(
        F.sum("normalized_emission").alias("normalized_emission")
    )
    totals = join_lookup(raw_totals, normalized_totals, ["date"], "left")
    return join_lookup(totals, incentive_gini(normalized), ["date"], "left").select(
        "date",
        "row_count",
        "raw_emission",
        coalesce("miner_count", lit(0)).alias("miner_count"),
        coalesce("normalized_emission", lit(0.0)).alias("normalized_emission"),
        "gini",
    )
