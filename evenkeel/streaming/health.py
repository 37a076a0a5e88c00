"""Deduplicate the miner feed and track hourly data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    lit,
    timestamp_seconds,
    unix_micros,
)

from evenkeel import schemas
from evenkeel.functions.dates import time_bucket
from evenkeel.operators.unions import union_all
from evenkeel.plans.rewards.feeds import with_observation_date, filter_to_batch_dates
from evenkeel.sources.batch_log import BatchLog
from evenkeel.sources.tables import empty_table

REQUIRED_FIELDS = ("emission", "stake", "incentive", "consensus")

_SECONDS_PER_HOUR = 3600


class FeedHealth:
    """Appends new readings to the ``readings`` table and each batch's metrics to ``hours``."""

    feed_schema = schemas.MINER_OBSERVATIONS

    def __init__(
        self, spark: SparkSession, path: str, late_after_seconds: int = 3600
    ) -> None:
        self._late_after_seconds = late_after_seconds
        empty_df = with_observation_date(empty_table(spark, self.feed_schema))
        metrics_schema = self._figures(empty_df, empty_df).schema
        self._readings = BatchLog(
            spark, f"{path}/readings", empty_df.schema, ["date", "obs_id"]
        )
        self._hours = BatchLog(
            spark, f"{path}/hours", metrics_schema, ["hour_start"], self._add_up
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = with_observation_date(batch)
        # Duplicates of a reading share its date, so only the batch's dates need to be checked.
        existing = filter_to_batch_dates(self._readings.before(batch_id), deliveries)
        new_readings = deliveries.distinct().join(existing, "obs_id", "anti")
        landed = self._readings.append(new_readings, batch_id)
        self._hours.append(self._figures(deliveries, landed), batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()

    def readings(self) -> DataFrame:
        """Return the deduplicated feed."""
        return self._readings.read().drop("date")

    @staticmethod
    def _add_up(metrics: DataFrame) -> DataFrame:
        return metrics.groupBy("hour_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("deliveries", "readings", "late_readings")
            ),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
            F.sum("incomplete_readings").alias("incomplete_readings"),
        )

    def _figures(self, deliveries: DataFrame, new_readings: DataFrame) -> DataFrame:
        delay_micros = unix_micros("received_at") - unix_micros("observed_at")
        events = union_all(
            deliveries.select("observed_at", lit(True).alias("delivered")),
            new_readings.select(
                "observed_at",
                floor(delay_micros / 1e6).alias("delay"),
                greatest(*map(isnull, REQUIRED_FIELDS)).alias("incomplete"),
            ),
        )
        hour = timestamp_seconds(
            time_bucket("observed_at", _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
        )
        return events.groupBy(hour.alias("hour_start")).agg(
            count("delivered").alias("deliveries"),
            count("delay").alias("readings"),
            count_if(col("delay") > self._late_after_seconds).alias("late_readings"),
            F.max("delay").alias("max_delay_seconds"),
            count_if("incomplete").alias("incomplete_readings"),
        )
