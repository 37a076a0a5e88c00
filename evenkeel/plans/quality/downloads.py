"""Validity and completeness checks for saved responses and snapshot documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)

from evenkeel.calendars import REWARD_CALENDAR, Calendar
from evenkeel.functions import json_values as json
from evenkeel.functions.dates import unix_bounds
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.latest import desc_nulls_last_key
from evenkeel.operators.timeline import sampling_grid
from evenkeel.operators.unions import union_with_label
from evenkeel.plans.rewards.history import filter_subnets, filter_sampled_pages
from evenkeel.plans.rewards.records import (
    ARRIVAL_ORDER,
    SLOT_DAY_KEYS,
    SUBNET_DAY_KEYS,
    parse_miners,
)
from evenkeel.plans.stake.records import EPOCH_COLUMNS, validate_records
from evenkeel.sources.documents import (
    explode_elements,
    is_bare_array,
    is_valid_json,
    with_document,
    with_elements,
)
from evenkeel.sources.pages import HTTP_TOO_MANY_REQUESTS, successful_response_body
from evenkeel.sources.sinks import write_parquet
from evenkeel.sources.snapshots import with_snapshot_elements
from evenkeel.sources.workspace import materialize


def malformed_miner_records(miner_pages: DataFrame) -> DataFrame:
    """Return every malformed miner record with its JSON and first invalid field.

    ``is_latest`` flags a slot's latest record for a date, which leaves it without a history row.
    ``has_valid_record`` flags records whose slot also has a valid record on that date.
    """
    is_malformed = col("bad_field").isNotNull()
    parsed = materialize(
        parse_miners(miner_pages).select(
            *ARRIVAL_ORDER,
            *SLOT_DAY_KEYS,
            "block_number",
            "bad_field",
            when(is_malformed, to_json("record")).alias("record_json"),
        )
    )
    sort_key = struct(
        desc_nulls_last_key("block_number").alias("block"), *ARRIVAL_ORDER
    )
    affected_slots = (
        parsed.groupBy(*SLOT_DAY_KEYS)
        .agg(
            F.min(sort_key).alias("latest"),
            bool_or(~is_malformed).alias("has_valid_record"),
            bool_or(is_malformed).alias("has_malformed_record"),
        )
        .where("has_malformed_record")
    )
    return join_lookup(
        parsed.where(is_malformed), affected_slots, SLOT_DAY_KEYS
    ).select(
        *ARRIVAL_ORDER,
        *SLOT_DAY_KEYS,
        "bad_field",
        (sort_key == col("latest")).alias("is_latest"),
        "has_valid_record",
        "record_json",
    )


def quarantine_miner_records(miner_pages: DataFrame, output_path: str) -> DataFrame:
    """Overwrite a Parquet table with the malformed records and return the stored table."""
    return write_parquet(malformed_miner_records(miner_pages), output_path)


def snapshot_validation(shards: DataFrame) -> DataFrame:
    """Classify each snapshot document's shape and count its invalid and defaulted records."""
    body = col("body")
    record = col("record")
    fields = col("fields")
    container_shape = when(is_bare_array(body), "array").otherwise("envelope")
    fallback_shape = when(is_valid_json(body), "no_data").otherwise("broken")
    shape = when(col("elements").isNotNull(), container_shape).otherwise(fallback_shape)
    documents = with_snapshot_elements(shards.select("shard_id", body)).withColumn(
        "shape", shape
    )
    records = validate_records(explode_elements(documents, keep_empty=True))

    has_record = col("pos").isNotNull()
    is_invalid = has_record & col("fault").isNotNull()

    def count_valid(condition: Column) -> Column:
        return count_if(has_record & col("fault").isNull() & condition)

    activation_absent, exit_absent = (
        json.is_absent(fields, name) for name in EPOCH_COLUMNS
    )
    return records.groupBy("shard_id", "shape").agg(
        count_if(has_record).alias("record_count"),
        count_if(is_invalid).alias("invalid_count"),
        min_by("fault", when(is_invalid, col("pos"))).alias("first_fault"),
        count_valid(json.is_absent(record, "validator")).alias("flat_count"),
        count_valid(json.is_absent(fields, "withdrawal_credentials")).alias(
            "unknown_entity_count"
        ),
        count_valid(col("entity_id").isNull()).alias("null_entity_count"),
        count_valid(activation_absent | exit_absent).alias("defaulted_epoch_count"),
    )


def fetch_completeness(miner_pages: DataFrame, price_pages: DataFrame) -> DataFrame:
    """Report whether each paginated fetch read every page through the one with no ``next_page``."""
    responses = union_with_label("endpoint", miners=miner_pages, prices=price_pages)
    parsed = with_document(responses, successful_response_body(), "pagination variant")
    classified = parsed.withColumns(
        {
            "readable": col("document").isNotNull()
            | is_valid_json(successful_response_body()),
            "is_final": json.text(col("document.pagination"), "next_page").isNull(),
            "throttled": col("http_status") == HTTP_TOO_MANY_REQUESTS,
        }
    )
    is_readable = col("readable")
    pages = classified.groupBy("endpoint", "fetch_id", "page").agg(
        F.min("request_date").alias("date"),
        count("*").alias("response_count"),
        count_if("throttled").alias("throttled_count"),
        count_if(~is_readable & ~col("throttled")).alias("failed_count"),
        bool_or(is_readable).alias("was_read"),
        max_by("is_final", when(is_readable, col("response_id"))).alias("is_final"),
    )

    read_page = when(col("was_read"), col("page"))
    missing_pages = coalesce(F.max(read_page) - count(read_page), lit(0))
    return pages.groupBy("endpoint", "fetch_id").agg(
        F.min("date").alias("date"),
        F.sum("response_count").alias("response_count"),
        F.sum("throttled_count").alias("throttled_count"),
        F.sum("failed_count").alias("failed_count"),
        count(read_page).alias("pages_read"),
        F.max(read_page).alias("last_page"),
        missing_pages.alias("missing_pages"),
        ((missing_pages == 0) & max_by("is_final", read_page).eqNullSafe(True)).alias(
            "complete"
        ),
    )


def sampling_grid_coverage(
    subnets: DataFrame,
    miner_pages: DataFrame,
    history: DataFrame,
    calendar: Calendar = REWARD_CALENDAR,
) -> DataFrame:
    """Report the ingestion status of every sampled date and listed subnet."""
    sampled_pages = filter_subnets(filter_sampled_pages(miner_pages, calendar), subnets)
    record_count = array_size(
        F.filter("elements", lambda element: json.is_object(element))
    )
    downloaded = (
        with_elements(sampled_pages, successful_response_body())
        .groupBy(col("request_date").alias("date"), "netuid")
        .agg(
            count("*").alias("response_count"),
            F.sum(record_count).alias("record_count"),
        )
    )
    stored = (
        history.where(calendar.contains(col("date")))
        .groupBy(*SUBNET_DAY_KEYS)
        .agg(count("*").alias("stored_count"))
    )
    count_cols = ["response_count", "record_count", "stored_count"]
    grid = (
        sampling_grid(subnets.select("netuid"), calendar)
        .join(downloaded, list(SUBNET_DAY_KEYS), "left")
        .join(stored, list(SUBNET_DAY_KEYS), "left")
        .fillna(0, subset=count_cols)
    )
    window_start, window_end = unix_bounds("date")
    coverage = (
        when(col("stored_count") > 0, "stored")
        .when(col("record_count") > 0, "downloaded")
        .when(col("response_count") > 0, "empty")
        .otherwise("missing")
    )
    return grid.select(
        *SUBNET_DAY_KEYS,
        window_start.alias("window_start"),
        window_end.alias("window_end"),
        *count_cols,
        coverage.alias("coverage"),
    )
