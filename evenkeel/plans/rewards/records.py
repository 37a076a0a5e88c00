"""Parse saved miner and price responses into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, max_by, struct, when

from evenkeel.functions import json_values as json
from evenkeel.operators.filters import with_pushdown_barrier, filter_not_null
from evenkeel.operators.latest import latest_by_version
from evenkeel.sources.pages import extract_page_records

AMOUNT_FIELDS = ("emission", "stake", "incentive", "consensus", "trust")
ARRIVAL_ORDER = ("response_id", "pos")
SUBNET_DAY_KEYS = ("date", "netuid")
SLOT_DAY_KEYS = ("date", "netuid", "uid")


def parse_prices(price_pages: DataFrame) -> DataFrame:
    """Parse valid price records. Missing prices default to 0; null or non-numeric ones are dropped."""
    record = col("record")
    parsed = with_pushdown_barrier(
        extract_page_records(price_pages),
        netuid=json.whole_number(record, "netuid"),
        price=json.number(record, "price", default=0.0),
    )
    valid_prices = filter_not_null(parsed, "netuid", "price")
    return valid_prices.select(
        col("request_date").alias("date"), "netuid", "price", *ARRIVAL_ORDER
    )


def daily_prices(price_pages: DataFrame) -> DataFrame:
    """Return the last-received ``price`` and the ``record_count`` per date and subnet."""
    last_price = max_by("price", struct(*ARRIVAL_ORDER))
    return (
        parse_prices(price_pages)
        .groupBy(*SUBNET_DAY_KEYS)
        .agg(last_price.alias("price"), count("*").alias("record_count"))
    )


def flatten_miner_records(miner_pages: DataFrame) -> DataFrame:
    """Flatten miner records into typed columns. Missing or invalid fields are null, not defaulted."""
    record = col("record")
    return extract_page_records(miner_pages).select(
        *ARRIVAL_ORDER,
        col("request_date").alias("date"),
        "netuid",
        "page",
        *(
            json.whole_number(record, name).alias(name)
            for name in ("uid", "block_number")
        ),
        *(
            json.string(record, f"{name}.ss58").alias(name)
            for name in ("hotkey", "coldkey")
        ),
        *(json.number(record, name).alias(name) for name in AMOUNT_FIELDS),
        json.boolean(record, "active").alias("active"),
    )


def parse_miners(miner_pages: DataFrame) -> DataFrame:
    """Parse and validate each miner ``record``, applying defaults.

    ``bad_field`` names the first invalid field, or is null for a valid record. Date and subnet
    come from the request; the record's own values for them are ignored.
    """
    record = col("record")
    parsed = extract_page_records(miner_pages).select(
        *ARRIVAL_ORDER,
        col("request_date").alias("date"),
        "netuid",
        *(
            json.whole_number(record, name).alias(name)
            for name in ("uid", "block_number")
        ),
        json.string(record, "hotkey.ss58").alias("hotkey"),
        *(_parse_amount(record, name).alias(name) for name in AMOUNT_FIELDS),
        json.boolean(record, "active").alias("active"),
        record,
    )
    is_valid_hotkey = json.is_object(record, "hotkey") | json.is_absent(
        record, "hotkey"
    )
    invalid_fields = [when(col(name).isNull(), name) for name in AMOUNT_FIELDS]
    return parsed.withColumn(
        "bad_field", coalesce(*invalid_fields, when(~is_valid_hotkey, "hotkey"))
    )


def latest_miner_records(miners: DataFrame) -> DataFrame:
    """Return the record with the highest block per date and slot, even if it is malformed."""
    return latest_by_version(
        miners.drop("record"), SLOT_DAY_KEYS, "block_number", ARRIVAL_ORDER
    )


def drop_malformed(miners: DataFrame) -> DataFrame:
    """Drop records with an invalid field.

    Apply after :func:`latest_miner_records`, so an older record never replaces a malformed one.
    """
    return miners.where(col("bad_field").isNull())


def _parse_amount(record: Column, name: str) -> Column:
    if name == "trust":
        return coalesce(
            json.number(record, name), when(json.is_blank(record, name), 0.0)
        )
    return json.number(record, name, default=0.0)
