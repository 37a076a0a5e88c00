"""Load raw snapshot files, as returned by a node, into a table of typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from evenkeel.functions import json_values as json
from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.unions import union_all
from evenkeel.plans.stake.records import OWNERSHIP_COLUMNS, validate_records
from evenkeel.sources.json_files import read_json_files
from evenkeel.sources.sinks import write_parquet
from evenkeel.sources.snapshots import (
    RECORDS_KEY,
    require_valid_files,
    snapshot_from_files,
)


def load_snapshot_files(
    spark: SparkSession, input_path: str, output_path: str, skip_rejected: bool = False
) -> DataFrame:
    """Overwrite a Parquet table with all records from a snapshot file or directory of files.

    Each row has its source ``path``, a zero-based ``pos`` and a ``valid`` flag. The index, entity
    and epoch columns are null for invalid validator records. A file is rejected entirely unless it
    contains exactly one valid JSON value, which fails the job before the output is modified.

    Returns the table read back, with ``accepted`` set to true. With ``skip_rejected``, a rejected
    file is omitted from the table instead and adds one result row with ``accepted`` set to false.
    """
    files = read_json_files(spark, input_path, RECORDS_KEY)
    if not skip_rejected:
        require_valid_files(files)

    is_valid = col("fault").isNull()
    index = json.whole_number(col("record"), "index")
    validated = validate_records(snapshot_from_files(files).records).withColumn(
        "validator_index", index
    )
    typed_records = validated.select(
        col("shard_id").alias("file_id"),
        "pos",
        is_valid.alias("valid"),
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("validator_index", *OWNERSHIP_COLUMNS)
        ),
    )
    records_with_path = join_lookup(
        typed_records, files.verdicts.select("file_id", "path"), ["file_id"]
    )
    stored = write_parquet(
        records_with_path.select("path", *typed_records.columns[1:]), output_path
    )

    rejected_files = filter_not_null(files.verdicts, "fault").select(
        "path", lit(False).alias("accepted")
    )
    return union_all(rejected_files, stored.withColumn("accepted", lit(True)))
