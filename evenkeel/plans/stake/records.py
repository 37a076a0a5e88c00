"""Parse and validate snapshot records into typed validator rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    parse_json,
    raise_error,
    when,
)

from evenkeel.constants import UNKNOWN_ENTITY
from evenkeel.functions import json_values as json
from evenkeel.operators.filters import with_pushdown_barrier, filter_not_null
from evenkeel.operators.latest import first_per_key

EPOCH_COLUMNS = ("activation_epoch", "exit_epoch")
OWNERSHIP_COLUMNS = ("entity_id", *EPOCH_COLUMNS)
SOURCE_POSITION_COLUMNS = ("shard_id", "pos")


def validate_records(records: DataFrame) -> DataFrame:
    """Add each record's entity, epochs and first validation error (``fault``, null if valid).

    Values are read from ``fields``, which holds the record's ``validator`` value, or the record
    itself if that key is missing.
    """
    record, fields = col("record"), col("fields")
    parsed = with_pushdown_barrier(
        records.withColumn("fields", coalesce(json.field(record, "validator"), record)),
        has_fields=json.is_object(fields),
        entity_id=json.text(fields, "withdrawal_credentials", default=UNKNOWN_ENTITY),
        **{name: json.epoch(fields, name) for name in EPOCH_COLUMNS},
    )
    non_object_error = when(json.is_object(record), "validator").otherwise("record")
    first_error = coalesce(
        when(~col("has_fields"), non_object_error),
        *(when(col(name).isNull(), name) for name in EPOCH_COLUMNS),
    )
    return parsed.withColumn("fault", first_error).drop("has_fields")


def parse_validators(records: DataFrame, strict: bool = True) -> DataFrame:
    """Parse snapshot records into validators without deduplicating.

    If ``strict``, an invalid record fails the job with an error naming the field. Otherwise,
    invalid records are dropped.
    """
    is_valid = col("fault").isNull()
    index = json.whole_number(col("record"), "index").alias("validator_index")
    if not strict:
        return (
            validate_records(records)
            .where(is_valid)
            .select(*SOURCE_POSITION_COLUMNS, index, *OWNERSHIP_COLUMNS)
        )

    # Attach the check to every ownership column so a downstream filter on one of them cannot hide
    # an invalid record.
    message = format_string(
        "invalid %s in shard %d at position %d", "fault", *SOURCE_POSITION_COLUMNS
    )
    error = raise_error(message)
    checked_columns = (
        when(is_valid, col(name)).otherwise(error).alias(name)
        for name in OWNERSHIP_COLUMNS
    )
    return validate_records(records).select(
        *SOURCE_POSITION_COLUMNS, index, *checked_columns
    )


def summarize_archive_records(raw_records: DataFrame) -> DataFrame:
    """Return each archived record's single-line JSON, validator index and field count."""
    parsed = col("parsed")
    return raw_records.withColumn("parsed", parse_json("record")).select(
        *SOURCE_POSITION_COLUMNS,
        json.whole_number(parsed, "index").alias("validator_index"),
        json.key_count(parsed).alias("field_count"),
        col("record").alias("record_json"),
    )


def deduplicate_validators(records: DataFrame) -> DataFrame:
    """Return the first valid record for each validator index in a snapshot."""
    parsed = filter_not_null(parse_validators(records, strict=False), "validator_index")
    return first_per_key(parsed, ["validator_index"], SOURCE_POSITION_COLUMNS).drop(
        *SOURCE_POSITION_COLUMNS
    )
