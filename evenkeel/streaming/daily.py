"""Live tables computed independently for each date and subnet."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, unix_micros
from pyspark.sql.types import StructType

from evenkeel import schemas
from evenkeel.calendars import REWARD_CALENDAR, Calendar
from evenkeel.functions.numbers import sum_or_zero
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.timeline import calendar_window
from evenkeel.operators.unions import union_all
from evenkeel.plans.rewards import history, records
from evenkeel.plans.rewards.feeds import (
    READING_ID_COLUMNS,
    latest_daily_readings,
    daily_tick_prices,
    with_observation_date,
    filter_to_batch_dates,
)
from evenkeel.plans.rewards.owners import dominance_alerts
from evenkeel.plans.rewards.records import SUBNET_DAY_KEYS
from evenkeel.plans.rewards.subnets import subnet_gini
from evenkeel.sources.batch_log import BatchLog
from evenkeel.sources.tables import empty_table


def _readings_schema(*fields: str) -> StructType:
    return schemas.select_fields(
        schemas.MINER_OBSERVATIONS, *READING_ID_COLUMNS, *fields
    )


def _filter_to_latest_batch(statements: DataFrame) -> DataFrame:
    latest = statements.groupBy(*SUBNET_DAY_KEYS).agg(F.max("batch").alias("batch"))
    return join_lookup(statements, latest, [*SUBNET_DAY_KEYS, "batch"], "semi")


class SubnetDayTable(ABC):
    """Base class for tables that recompute the (date, subnet) keys affected by each batch.

    Each batch is reduced and appended to the ``landed`` table. The affected keys are then
    recomputed from all their landed rows and appended to the ``results`` table, where the latest
    batch for each key supersedes earlier ones. This handles inserts, updates and deletes
    regardless of arrival order.
    """

    feed_schema: StructType

    def __init__(self, spark: SparkSession, path: str) -> None:
        reduced = self.reduce(self.prepare(empty_table(spark, self.feed_schema)))
        results_schema = schemas.columns(
            self.summarize(reduced).schema,
            batch=schemas.BIGINT,
            is_result=schemas.BOOLEAN,
        )
        self._landed = BatchLog(
            spark, f"{path}/landed", reduced.schema, SUBNET_DAY_KEYS, self.reduce
        )
        self._results = BatchLog(
            spark,
            f"{path}/results",
            results_schema,
            SUBNET_DAY_KEYS,
            _filter_to_latest_batch,
        )

    def prepare(self, batch: DataFrame) -> DataFrame:
        """Transform feed rows into rows with ``date`` and ``netuid`` columns."""
        return with_observation_date(batch)

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Drop data that cannot affect the results. Also applied to unions of its own output."""

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Compute the results for each date and subnet from its reduced rows."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self._landed.append(self.reduce(self.prepare(batch)), batch_id)
        affected_keys = incoming.select(*SUBNET_DAY_KEYS).distinct()
        landed = filter_to_batch_dates(self._landed.before(batch_id + 1), incoming)
        recomputed = self.summarize(
            self.reduce(join_lookup(landed, affected_keys, SUBNET_DAY_KEYS, "semi"))
        )
        # Also write a key-only row, which acts as a tombstone if the key no longer has results.
        updates = union_all(
            recomputed.withColumn("is_result", lit(True)), affected_keys
        )
        self._results.append(
            updates.withColumn("batch", lit(batch_id).cast("long")), batch_id
        )

    def read(self) -> DataFrame:
        return self._results.read().where("is_result").drop("batch", "is_result")


class MinerHistory(SubnetDayTable):
    """Miner history with token values, built from miner responses. Prices and subnets are static.

    Malformed records are also landed: a newer malformed record must suppress an older valid one.
    """

    feed_schema = schemas.MINER_PAGES

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prices: DataFrame,
        subnets: DataFrame,
        calendar: Calendar = REWARD_CALENDAR,
    ) -> None:
        self._prices = prices
        self._subnets = subnets
        self._calendar = calendar
        super().__init__(spark, path)

    def prepare(self, batch: DataFrame) -> DataFrame:
        pages = history.filter_subnets(
            history.filter_sampled_pages(batch, self._calendar), self._subnets
        )
        return records.parse_miners(pages)

    def reduce(self, df: DataFrame) -> DataFrame:
        return records.latest_miner_records(df)

    def summarize(self, df: DataFrame) -> DataFrame:
        return history.build_history_rows(records.drop_malformed(df), self._prices)


class SubnetGini(SubnetDayTable):
    """The daily Gini coefficient of rewards per subnet."""

    feed_schema = _readings_schema("incentive")

    def reduce(self, df: DataFrame) -> DataFrame:
        return latest_daily_readings(df, "incentive")

    def summarize(self, df: DataFrame) -> DataFrame:
        return subnet_gini(df)


class DominanceAlerts(SubnetDayTable):
    """Alerts for owners with a blocking share or a majority of a subnet's daily rewards."""

    feed_schema = _readings_schema("coldkey", "incentive")

    def reduce(self, df: DataFrame) -> DataFrame:
        return latest_daily_readings(df, "coldkey", "incentive")

    def summarize(self, df: DataFrame) -> DataFrame:
        return dominance_alerts(df)


class SubnetValue(SubnetDayTable):
    """Daily stake and emission per subnet, in tokens.

    The input is the union of the miner and price feeds, so the table has a single writer and a row
    from either feed triggers recomputation of its date and subnet.
    """

    feed_schema = schemas.columns(
        _readings_schema("stake", "emission"),
        tick_id=schemas.BIGINT,
        price=schemas.DOUBLE,
    )

    def reduce(self, df: DataFrame) -> DataFrame:
        readings, ticks = self._separate(df)
        return union_all(
            latest_daily_readings(readings, "stake", "emission"),
            daily_tick_prices(ticks),
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        readings, prices = self._separate(df)
        # Sum as doubles because totals in base units can overflow a bigint.
        subnet_totals = readings.groupBy(*SUBNET_DAY_KEYS).agg(
            count("*").alias("slot_count"),
            sum_or_zero(col("stake").cast("double")).alias("stake"),
            sum_or_zero(col("emission").cast("double")).alias("emission"),
        )
        subnet_values = history.with_token_values(
            history.with_price(subnet_totals, prices)
        )
        return subnet_values.drop("stake", "emission")

    @staticmethod
    def _separate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_tick = col("tick_id").isNotNull()
        return df.where(~is_tick), df.where(is_tick)


class RewardSessions(SubnetDayTable):
    """Sessions of continuous rewards per hotkey and subnet.

    A gap within a single day never ends a session, so each hotkey's day is pre-aggregated into one
    row. These rows are sessionized on read, and the number of days bounds the window size.
    """

    feed_schema = schemas.select_fields(
        schemas.MINER_OBSERVATIONS,
        "obs_id",
        "netuid",
        "hotkey",
        "observed_at",
        "incentive",
    )

    def __init__(
        self, spark: SparkSession, path: str, max_gap: timedelta = timedelta(hours=48)
    ) -> None:
        if max_gap < timedelta(days=1):
            raise ValueError(f"max_gap must be at least a day, not {max_gap}")
        self._max_gap_micros = max_gap // timedelta(microseconds=1)
        super().__init__(spark, path)

    def reduce(self, df: DataFrame) -> DataFrame:
        rewarded = filter_not_null(history.filter_rewarded(df), "hotkey")
        return rewarded.select("date", *self.feed_schema.names).distinct()

    def summarize(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*SUBNET_DAY_KEYS, "hotkey").agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
            count("*").alias("reading_count"),
            F.max("incentive").alias("peak_incentive"),
        )

    def read(self) -> DataFrame:
        window = calendar_window("date", by=["netuid", "hotkey"])
        gap = unix_micros("first_seen") - unix_micros(lag("last_seen").over(window))
        daily_activity = (
            super().read().withColumn("after_break", gap > self._max_gap_micros)
        )
        return (
            daily_activity.withColumn("session", count_if("after_break").over(window))
            .groupBy("netuid", "hotkey", "session")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("reading_count").alias("reading_count"),
                F.max("peak_incentive").alias("peak_incentive"),
            )
            .drop("session")
        )
