"""Read and write raw responses from the paginated miner and price endpoints.

Every reader returns the schema of the ``miner_pages`` or ``price_pages`` table: one row per
response, with the request parameters and the response ``body``. ``response_id`` gives the arrival
order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.types import StructType

from evenkeel import schemas
from evenkeel.functions.json_values import is_object
from evenkeel.sources.documents import explode_elements, with_elements
from evenkeel.sources.tables import scan_parquet

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429


def successful_response_body() -> Column:
    """Return the response body if the HTTP status is 200, otherwise null."""
    return when(col("http_status") == HTTP_OK, col("body"))


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Return a row with ``record`` and ``pos`` for each object in a valid HTTP 200 response's ``data``."""
    successful_pages = pages.where(col("http_status") == HTTP_OK)
    records = explode_elements(with_elements(successful_pages, col("body")))
    return records.where(is_object(col("record")))


def write_response_log(pages: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, one response per line, partitioned by request date."""
    writer = pages.hint("rebalance", "request_date").write.partitionBy("request_date")
    writer.options(partitionOverwriteMode="static", timeZone="UTC").json(
        path, mode="overwrite"
    )


def read_response_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_response_log`, taking the request date from the partition path."""
    return spark.read.schema(schema).json(path, mode="FAILFAST").select(*schema.names)


def read_page_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read response bodies stored one per file, under ``date=.../[netuid=.../]page=.../``.

    This layout holds one successful fetch per request, so the page number gives the arrival order.
    """
    request_fields = {
        name: schemas.BIGINT for name in ("netuid", "page") if name in schema.names
    }
    file_schema = schemas.columns(
        value=schemas.STRING, date=schemas.DATE, **request_fields
    )
    files = spark.read.schema(file_schema).text(path, wholetext=True)
    return files.withColumns(
        {
            "response_id": col("page"),
            "fetch_id": xxhash64(
                "date", *(name for name in request_fields if name != "page")
            ),
            "request_date": col("date"),
            "fetched_at": col("_metadata.file_modification_time"),
            "http_status": lit(HTTP_OK),
            "body": col("value"),
        }
    ).select(*schema.names)


PAGE_READERS = {
    "table": scan_parquet,
    "log": read_response_log,
    "files": read_page_files,
}


def read_miner_pages(
    spark: SparkSession, path: str, layout: str = "table"
) -> DataFrame:
    return PAGE_READERS[layout](spark, path, schemas.MINER_PAGES)


def read_price_pages(
    spark: SparkSession, path: str, layout: str = "table"
) -> DataFrame:
    return PAGE_READERS[layout](spark, path, schemas.PRICE_PAGES)
