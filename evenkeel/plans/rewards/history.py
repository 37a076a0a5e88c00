"""Build the miner history: one row with token values per sampled date, subnet and slot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from evenkeel.calendars import REWARD_CALENDAR, Calendar
from evenkeel.constants import FALLBACK_PRICE
from evenkeel.functions.numbers import is_positive
from evenkeel.functions.valuation import daily_emission, stake_value
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.timeline import sample_windows
from evenkeel.plans.rewards.feeds import latest_daily_readings, daily_tick_prices
from evenkeel.plans.rewards.records import (
    AMOUNT_FIELDS,
    SUBNET_DAY_KEYS,
    daily_prices,
    drop_malformed,
    latest_miner_records,
    parse_miners,
)
from evenkeel.schemas import MINER_HISTORY


def filter_rewarded(df: DataFrame, max_trust: float | None = None) -> DataFrame:
    """Keep rows with a finite, positive incentive and, if given, trust below ``max_trust``."""
    rewarded = df.where(is_positive("incentive"))
    return rewarded if max_trust is None else rewarded.where(col("trust") < max_trust)


def filter_subnets(df: DataFrame, subnets: DataFrame) -> DataFrame:
    """Keep rows for the listed subnets. ``subnets`` may contain duplicates."""
    return join_lookup(df, subnets.select("netuid"), ["netuid"], "semi")


def filter_sampled_pages(pages: DataFrame, calendar: Calendar) -> DataFrame:
    return pages.where(calendar.contains(col("request_date")))


def with_price(
    df: DataFrame, prices: DataFrame, default: float = FALLBACK_PRICE
) -> DataFrame:
    """Add the ``alpha_price`` for each row's date and subnet, and a ``priced`` flag.

    Rows with no price for that exact date use the default; prices are never forward-filled.
    """
    joined = join_lookup(
        df, prices.select(*SUBNET_DAY_KEYS, "price"), SUBNET_DAY_KEYS, "left"
    )
    return joined.withColumns(
        {
            "alpha_price": coalesce("price", lit(default)),
            "priced": col("price").isNotNull(),
        }
    ).drop("price")


def with_token_values(df: DataFrame) -> DataFrame:
    """Add the TAO values of ``stake`` and daily ``emission`` at ``alpha_price``."""
    price = col("alpha_price")
    return df.withColumns(
        {
            "stake_tao_value": stake_value(col("stake"), price),
            "emission_daily_tao": daily_emission(col("emission"), price),
        }
    )


def build_history_rows(miners: DataFrame, prices: DataFrame) -> DataFrame:
    """Build history rows from valid readings already deduplicated by date and slot."""
    priced = with_token_values(with_price(miners, prices))
    return priced.withColumnRenamed("block_number", "block").select(
        *MINER_HISTORY.names
    )


def miner_history(
    miner_pages: DataFrame,
    price_pages: DataFrame,
    subnets: DataFrame,
    calendar: Calendar = REWARD_CALENDAR,
) -> DataFrame:
    """Build the history from saved responses. Pages are filtered before parsing."""
    miners = parse_miners(
        filter_subnets(filter_sampled_pages(miner_pages, calendar), subnets)
    )
    prices = daily_prices(filter_sampled_pages(price_pages, calendar))
    return build_history_rows(drop_malformed(latest_miner_records(miners)), prices)


def miner_history_from_feed(
    observations: DataFrame, ticks: DataFrame, calendar: Calendar = REWARD_CALENDAR
) -> DataFrame:
    """Build the history from the feeds. A latest reading with a null amount produces no row."""
    sampled = sample_windows(observations, calendar, "observed_at")
    miners = latest_daily_readings(
        sampled, "hotkey", *AMOUNT_FIELDS, "active"
    ).withColumn("trust", coalesce("trust", lit(0.0)))
    prices = daily_tick_prices(sample_windows(ticks, calendar, "observed_at"))
    return build_history_rows(filter_not_null(miners, *AMOUNT_FIELDS), prices)


def subnet_totals(history: DataFrame) -> DataFrame:
    """Aggregate row counts, the highest block, stake and emission per date and subnet."""
    return history.groupBy(*SUBNET_DAY_KEYS).agg(
        count("*").alias("row_count"),
        count_if(is_positive("incentive")).alias("rewarded_count"),
        F.max("block").alias("max_block"),
        F.sum("stake_tao_value").alias("total_stake"),
        F.sum("emission_daily_tao").alias("total_emission"),
    )
