"""Current-state live tables: the miner in each slot and the validator count per entity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit

from evenkeel import schemas
from evenkeel.calendars import EPOCH_CONVERTER
from evenkeel.operators.latest import first_per_key, desc_nulls_last_key
from evenkeel.operators.shares import share_of_total
from evenkeel.operators.unions import union_all
from evenkeel.plans.rewards.feeds import READING_ID_COLUMNS, SLOT_KEYS, latest_readings
from evenkeel.plans.stake.history import is_active, filter_owned_validators
from evenkeel.plans.stake.records import OWNERSHIP_COLUMNS
from evenkeel.plans.stake.upkeep import VERSION_COLUMNS
from evenkeel.sources.batch_log import BatchLog
from evenkeel.sources.files import HadoopPath
from evenkeel.sources.keyed_files import (
    KeyedBatchLog,
    KeyedFileLayout,
    lookup_by_keys,
    write_keyed,
)
from evenkeel.sources.sinks import write_parquet
from evenkeel.sources.tables import scan_parquet

SLOT_FIELDS = ("hotkey", "coldkey", "stake", "incentive", "active")

_INDEX_COLUMN = "validator_index"
_COUNT_COLUMN = "validator_count"
_SIGN_COLUMN = "sign"
_COUNTS_SCHEMA = schemas.columns(
    entity_id=schemas.STRING, validator_count=schemas.BIGINT
)
_STARTED_MARKER = "_STARTED"


class LatestMinerState:
    """The latest reading per slot. Each batch writes only the slots it contains."""

    feed_schema = schemas.select_fields(
        schemas.MINER_OBSERVATIONS, *READING_ID_COLUMNS, *SLOT_FIELDS
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._slots = BatchLog(spark, path, self.feed_schema, SLOT_KEYS, self._newest)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._slots.append(self._newest(batch), batch_id)

    def read(self) -> DataFrame:
        return self._slots.read()

    @staticmethod
    def _newest(readings: DataFrame) -> DataFrame:
        return latest_readings(readings, "observed_at", *SLOT_FIELDS)


class EntityCounts:
    """Each entity's number of validators active on a given day, fed by changed validator records.

    The starting state is never rewritten. A batch stores its records, looks up what was known of
    just those validators, and stores by how much it changes the counts of the entities concerned.
    What it reads and writes therefore follows its own size, not the number of validators.
    """

    feed_schema = schemas.select_fields(
        schemas.VALIDATOR_UPDATES, _INDEX_COLUMN, *OWNERSHIP_COLUMNS, *VERSION_COLUMNS
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        active_on: date,
        layout: KeyedFileLayout = KeyedFileLayout(),
    ) -> None:
        self._spark = spark
        self._epoch = EPOCH_CONVERTER.epoch_on(active_on)
        self._layout = layout
        self._start = HadoopPath(spark, f"{path}/start")
        self._records = KeyedBatchLog(
            spark,
            f"{path}/records",
            self.feed_schema,
            _INDEX_COLUMN,
            _get_current_records,
            layout,
        )
        self._changes = BatchLog(
            spark, f"{path}/counts", _COUNTS_SCHEMA, ["entity_id"], _net_counts
        )

    def is_new(self) -> bool:
        return not self._starting("records") and not self._records.batch_count()

    def start_from(self, validators: DataFrame) -> None:
        """Write the initial state that the first batch is applied to."""
        records = validators.select(_INDEX_COLUMN, *OWNERSHIP_COLUMNS)
        initial = write_keyed(
            records, (self._start / "records").uri, _INDEX_COLUMN, self._layout
        )
        write_parquet(
            _net_counts(self._votes(initial, 1)), (self._start / "counts").uri
        )
        (self._start / _STARTED_MARKER).touch()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self._records.append(_get_current_records(batch), batch_id)
        state_paths = [
            *self._starting("records"),
            *self._records.folders_before(batch_id),
        ]
        existing = lookup_by_keys(
            incoming.select(_INDEX_COLUMN), state_paths, self.feed_schema
        )
        # Existing rows are candidates for the old (-1) and new (+1) state, incoming rows only for new.
        before_and_after = existing.withColumn(_SIGN_COLUMN, explode(lit([-1, 1])))
        candidates = before_and_after.unionByName(
            incoming.withColumn(_SIGN_COLUMN, lit(1))
        )
        deltas = _net_counts(
            self._votes(
                _get_current_records(candidates, _SIGN_COLUMN), col(_SIGN_COLUMN)
            )
        )
        self._changes.append(deltas, batch_id)

    def read(self) -> DataFrame:
        initial = (
            scan_parquet(self._spark, path, _COUNTS_SCHEMA)
            for path in self._starting("counts")
        )
        counts = _net_counts(union_all(*initial, self._changes.read()))
        return share_of_total(counts, _COUNT_COLUMN, []).drop("total")

    def _starting(self, name: str) -> list[str]:
        """Return an initial-state table's path in a list, or ``[]`` if not fully initialized."""
        return (
            [(self._start / name).uri]
            if (self._start / _STARTED_MARKER).exists()
            else []
        )

    def _votes(self, validators: DataFrame, sign: Column | int) -> DataFrame:
        active = filter_owned_validators(validators).where(is_active(self._epoch))
        return active.select("entity_id", lit(sign).alias(_COUNT_COLUMN))


def _get_current_records(records: DataFrame, *by: str) -> DataFrame:
    """Return the latest update for each validator, falling back to its initial record."""
    order_by = [isnull("update_id"), desc_nulls_last_key("seen_epoch"), "update_id"]
    return first_per_key(records, [_INDEX_COLUMN, *by], order_by)


def _net_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("entity_id")
        .agg(F.sum(_COUNT_COLUMN).alias(_COUNT_COLUMN))
        .where(col(_COUNT_COLUMN) != 0)
    )
