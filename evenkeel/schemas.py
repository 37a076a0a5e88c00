"""Explicit schemas for the stored tables. The library never infers a schema from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
# Epochs are unsigned 64-bit integers, and the upper half of that range overflows a bigint.
EPOCH = DecimalType(20, 0)


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns. ``types`` adds columns to ``base`` or overrides their types."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [StructField(name, dtype) for name, dtype in (base_types | types).items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


PRICE_PAGES = columns(
    response_id=BIGINT,
    fetch_id=BIGINT,
    request_date=DATE,
    page=BIGINT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

MINER_PAGES = columns(PRICE_PAGES, netuid=BIGINT)

TRACKED_SUBNETS = columns(netuid=BIGINT, remark=STRING)

MINER_OBSERVATIONS = columns(
    obs_id=BIGINT,
    netuid=BIGINT,
    uid=BIGINT,
    block_number=BIGINT,
    observed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    hotkey=STRING,
    coldkey=STRING,
    emission=BIGINT,
    stake=BIGINT,
    incentive=DOUBLE,
    consensus=DOUBLE,
    trust=DOUBLE,
    active=BOOLEAN,
    validator_permit=BOOLEAN,
)

PRICE_TICKS = columns(
    tick_id=BIGINT,
    netuid=BIGINT,
    observed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    price=DOUBLE,
)

MINER_HISTORY = columns(
    date=DATE,
    block=BIGINT,
    netuid=BIGINT,
    uid=BIGINT,
    hotkey=STRING,
    stake_tao_value=DOUBLE,
    emission_daily_tao=DOUBLE,
    incentive=DOUBLE,
    consensus=DOUBLE,
    trust=DOUBLE,
    alpha_price=DOUBLE,
    active=BOOLEAN,
)

SNAPSHOT_SHARDS = columns(shard_id=BIGINT, fetched_at=TIMESTAMP, body=STRING)

VALIDATORS = columns(
    validator_index=BIGINT,
    entity_id=STRING,
    status=STRING,
    effective_balance=BIGINT,
    slashed=BOOLEAN,
    activation_epoch=EPOCH,
    exit_epoch=EPOCH,
)

VALIDATOR_UPDATES = columns(
    VALIDATORS, update_id=BIGINT, seen_epoch=BIGINT, received_at=TIMESTAMP
)

ENTITY_HISTORY = columns(entity_id=STRING, validator_count=BIGINT, week=TIMESTAMP)

CUSTOMER = columns(c_custkey=BIGINT, c_acctbal=DOUBLE, c_mktsegment=STRING)

# The tables in a data directory, each stored as <name>.parquet.
TABLES = {
    "miner_pages": MINER_PAGES,
    "price_pages": PRICE_PAGES,
    "tracked_subnets": TRACKED_SUBNETS,
    "miner_observations": MINER_OBSERVATIONS,
    "price_ticks": PRICE_TICKS,
    "miner_history": MINER_HISTORY,
    "snapshot_shards": SNAPSHOT_SHARDS,
    "validators": VALIDATORS,
    "validator_updates": VALIDATOR_UPDATES,
    "entity_history": ENTITY_HISTORY,
    "customer": CUSTOMER,
}
