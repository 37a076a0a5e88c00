"""Validate and split JSON files of any size and formatting, in parallel and with low memory use.

1. Each byte range of a file is read as *blocks*, each with a summary of its quotes and brackets.
2. Running totals over the summaries determine whether each block starts inside a string and which
   brackets are open. This identifies the commas between records, which are safe split points.
3. The text between two split points is a *segment*. Wrapped in its enclosing brackets, it forms a
   small standalone document. A file is valid if and only if all of these documents are.
4. Running totals over the segments assign each record its position.

Nothing is inferred from a file's first bytes, indentation or keys. The running totals process one
small metadata row per block. The text is on the streamed side of the joins and is sorted only to
build the segments, with a task count that scales with its size. Otherwise a task holds one or two
blocks in memory at a time, or one record if that is larger.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    is_valid_utf8,
    last,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    struct,
    substr,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from evenkeel.functions import json_text
from evenkeel.functions.binding import bind
from evenkeel.operators.filters import with_pushdown_barrier
from evenkeel.operators.joins import join_lookup
from evenkeel.sources.documents import is_valid_json
from evenkeel.sources.json_blocks import KEYED_ARRAY, read_blocks
from evenkeel.sources.workspace import LARGE_ROW_PARQUET_OPTIONS, materialize, store

BLOCK_BYTES = 1 << 20

# Approximate amount of text that each task sorts into segments.
_TASK_BYTES = 64 << 20
# Values outside the records array are also split, up to this depth. Deeper ones stay in one segment.
_MAX_SPLIT_DEPTH = 8
_BLOCK_KEY = ["file_id", "range_start", "number"]
_SEGMENT_KEY = ["file_id", "offset"]
_ENVELOPE_STACK = "{" + KEYED_ARRAY
_UNCLOSED_ERROR = "breaks off, or leaves a string or bracket open"
_NOT_SINGLE_VALUE_ERROR = "is not exactly one JSON value"


@dataclass(frozen=True)
class JsonFiles:
    """Validation results and records for a set of JSON files.

    ``verdicts`` has each file's ``file_id``, ``path`` and error message ``fault``, which is null if
    the file is valid. ``records`` has the valid files' ``file_id``, zero-based ``pos`` and
    ``record``, an element's source text on a single line.
    """

    verdicts: DataFrame
    records: DataFrame


def read_json_files(
    spark: SparkSession, path: str, key: str, block_bytes: int = BLOCK_BYTES
) -> JsonFiles:
    """Read a file, or a directory recursively. Records are in a top-level array or one under ``key``.

    A file is valid if it is exactly one JSON value in UTF-8, uncompressed and without a byte order
    mark. A value without such an array has no records. If the key is duplicated, its last value is
    used.
    """
    fragments = spark.read.text(path, lineSep=",", recursiveFileLookup=True)
    files = _list_files(spark, path)
    blocks = store(read_blocks(fragments, key, block_bytes), LARGE_ROW_PARQUET_OPTIONS)
    split_points = store(_find_split_points(blocks.rows.drop("content"), files))
    # Filter out files with unbalanced brackets here, as they may have no split points at all.
    balanced_blocks = _join_metadata(
        blocks.rows, split_points.rows.where(col("fault").isNull()), _BLOCK_KEY
    )
    segments = store(
        _parse_segments(_segments(balanced_blocks), key), LARGE_ROW_PARQUET_OPTIONS
    ).rows
    validation_results = materialize(
        _validate_files(files, split_points.rows, segments)
    )
    blocks.discard()
    split_points.discard()

    start_positions = _compute_start_positions(
        segments, validation_results.where(col("fault").isNull())
    )
    record_arrays = _join_metadata(
        segments.select(*_SEGMENT_KEY, "elements"), start_positions, _SEGMENT_KEY
    )
    records = record_arrays.select(
        "file_id", "start", posexplode("elements").alias("pos", "record")
    )
    position = (col("start") + col("pos")).alias("pos")
    return JsonFiles(validation_results, records.select("file_id", position, "record"))


def extract_record_texts(document: Column, key: str) -> Column:
    """Extract a valid document's records as :func:`read_json_files` does; null without a records array."""
    return json_text.elements(
        try_element_at(_extract_candidate_values(document, key), lit(-1))
    )


def _extract_candidate_values(document: Column, key: str) -> Column:
    """Return the candidates for the records array: an object's values for ``key``, or else the document."""
    return bind(
        json_text.to_single_line(document),
        lambda line: coalesce(json_text.member_values(line, key), array(line)),
    )


def _join_metadata(
    text_df: DataFrame, metadata_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Hash join metadata to large text rows. A sort-merge join would sort the text in memory."""
    return text_df.join(metadata_df.hint("shuffle_hash"), keys)


def _file_window(*order: Column | str) -> WindowSpec:
    return Window.partitionBy("file_id").orderBy(*order)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``file_id``, ``path`` and ``length``, including empty files, which scans skip."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    # Normalize URIs without a host: scans report ":/" where inputFiles() reports ":///".
    paths = [uri.replace(":///", ":/", 1) for uri in listing.inputFiles()]
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    lengths_df = listing.select(col("_metadata.file_path").alias("path"), "length")
    return paths_df.join(lengths_df, "path", "full").withColumn(
        "file_id", xxhash64("path")
    )


def _find_split_points(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each block's file ``offset``, its split point ``cut`` (if any) and the ``stack`` there.

    ``fault`` is set on all blocks of a file whose first value does not end at the end of the file.
    """
    preceding_window = _file_window("range_start", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_before(column: Column | str) -> Column:
        return coalesce(F.sum(column).over(preceding_window), lit(0))

    summary = when(sum_before("quotes") % 2 == 1, col("inside")).otherwise(
        col("outside")
    )
    with_offset = blocks.withColumns({"offset": sum_before("size"), "outline": summary})
    with_offset = with_offset.select(*_BLOCK_KEY, "offset", "outline.*")
    depth = col("depth")
    block_delta = col("whole")
    head_delta = col("head")
    with_depth = with_offset.withColumn(
        "depth", sum_before(length(block_delta["opened"]) - block_delta["closed"])
    )

    def last_opened_bracket(level: int) -> Column:
        position = level - (depth - block_delta["closed"])
        has_level = position.between(1, length(block_delta["opened"]))
        bracket = when(has_level, substr(block_delta["opened"], position, lit(1)))
        return last(bracket, ignorenulls=True).over(preceding_window)

    initial_stack = concat_ws(
        "", *map(last_opened_bracket, range(1, _MAX_SPLIT_DEPTH + 1))
    )
    remaining_depth = depth - head_delta["closed"]
    with_stack = with_depth.withColumns(
        {
            "stack": concat(left(initial_stack, remaining_depth), head_delta["opened"]),
            "cut_depth": remaining_depth + length(head_delta["opened"]),
        }
    )

    stack = col("stack")
    split_depth = col("cut_depth")
    value_end = col("value_end")
    in_record = stack.like("[_%") | stack.like(f"{_ENVELOPE_STACK}_%")
    can_split = split_depth.between(0, _MAX_SPLIT_DEPTH) & ~in_record
    split_offset = col("offset") + col("cut")
    split_points = with_stack.select(
        *_BLOCK_KEY,
        "offset",
        *(when(can_split, col(name)).alias(name) for name in ("cut", "stack")),
        coalesce(
            F.max(when(can_split, split_offset + 1)).over(preceding_window), lit(0)
        ).alias("segment"),
        F.min(when(split_depth <= 0, split_offset))
        .over(_file_window())
        .alias("value_end"),
    )
    error = when(value_end.isNull(), _UNCLOSED_ERROR).when(
        value_end != col("length"), _NOT_SINGLE_VALUE_ERROR
    )
    return join_lookup(split_points, files.drop("path"), ["file_id"]).withColumn(
        "fault", error
    )


def _segments(blocks: DataFrame) -> DataFrame:
    """Assemble the ``text`` between split points, with the bracket stacks ``before`` and ``after`` it."""
    content, split_pos, stack, offset = (
        col(name) for name in ("content", "cut", "stack", "offset")
    )
    empty_stack = lit("")

    def build_part(
        segment_offset: Column, start: Column, text: Column, *stacks: Column
    ) -> Column:
        fields = (
            segment_offset,
            struct(start.alias("at"), text.cast("string").alias("text")),
            *stacks,
        )
        names = "offset", "part", "before", "after"
        return struct(
            *(field.alias(name) for field, name in zip(fields, names, strict=True))
        )

    unsplit = build_part(col("segment"), offset, content, empty_stack, empty_stack)
    head = build_part(
        col("segment"), offset, substr(content, lit(1), split_pos), empty_stack, stack
    )
    tail = build_part(
        offset + split_pos + 1,
        offset + split_pos + 1,
        substr(content, split_pos + 2),
        stack,
        empty_stack,
    )
    parts = (
        when(split_pos.isNull(), array(unsplit))
        .when(stack == empty_stack, array(head))
        .otherwise(array(head, tail))
    )
    text = array_join(sort_array(collect_list("part"))["text"], "")
    # Spark would size partitions by compressed bytes, which for JSON is far less than a task sorts.
    (total_bytes,) = blocks.agg(F.sum("size")).first()
    num_partitions = max(
        (total_bytes or 0) // _TASK_BYTES + 1,
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        blocks.select("file_id", inline(parts))
        .repartition(num_partitions, *_SEGMENT_KEY)
        .groupBy(_SEGMENT_KEY)
        .agg(
            text.alias("text"),
            F.max("before").alias("before"),
            F.max("after").alias("after"),
        )
    )


def _parse_segments(segments: DataFrame, key: str) -> DataFrame:
    """Validate each segment and extract its ``elements``. ``names_key`` flags a new occurrence of ``key``."""
    text = col("text")
    stack_before = col("before")
    stack_after = col("after")
    with_placeholder_keys = regexp_replace(stack_before, r"\{(?=[\[{])", '{"":')
    prefix = replace(with_placeholder_keys, lit(KEYED_ARRAY), lit(f'"{key}":['))
    suffix = translate(reverse(stack_after), "{[" + KEYED_ARRAY, "}]]")

    def placeholder(stack: Column, template: str) -> Column:
        """Build a dummy item for the other side of a split point, so its comma is validated too."""
        item = when(stack.endswith("{"), template % '"":0').otherwise(template % "0")
        return when(stack == "", "").otherwise(item)

    padded_json = concat(
        prefix,
        placeholder(stack_before, "%s,"),
        text,
        placeholder(stack_after, ",%s"),
        suffix,
    )
    validated = with_pushdown_barrier(
        segments, is_valid=is_valid_utf8(text) & is_valid_json(padded_json)
    )
    document = when(col("is_valid"), concat(prefix, text, suffix))
    with_candidates = with_pushdown_barrier(
        validated, candidates=_extract_candidate_values(document, key)
    )
    parsed = with_pushdown_barrier(
        with_candidates,
        elements=json_text.elements(try_element_at("candidates", lit(-1))),
        names_key=array_size("candidates")
        > (
            stack_before.startswith("[") | stack_before.startswith(_ENVELOPE_STACK)
        ).cast("int"),
    )
    count = array_size("elements").alias("count")
    return parsed.select(*_SEGMENT_KEY, "is_valid", "names_key", count, "elements")


def _validate_files(
    files: DataFrame, split_points: DataFrame, segments: DataFrame
) -> DataFrame:
    structure_checks = split_points.select(
        "file_id", "fault", lit(True).alias("has_text")
    ).distinct()
    error_offsets = (
        segments.where(~col("is_valid"))
        .groupBy("file_id")
        .agg(F.min("offset").alias("at"))
    )
    error = coalesce(
        when(coalesce("length", lit(0)) == 0, "is empty"),
        when(col("has_text").isNull(), _NOT_SINGLE_VALUE_ERROR),
        "fault",
        concat(lit("is not valid JSON after byte "), "at"),
    )
    joined = files.join(structure_checks, "file_id", "left").join(
        error_offsets, "file_id", "left"
    )
    return joined.select("file_id", "path", error.alias("fault"))


def _compute_start_positions(segments: DataFrame, valid_files: DataFrame) -> DataFrame:
    """Compute each segment's first record position, ``start``, from the key's last occurrence onward."""
    offset = col("offset")
    last_key_offset = F.max(when(col("names_key"), offset).otherwise(0)).over(
        _file_window()
    )
    counts = segments.drop("elements").join(valid_files, "file_id", "semi")
    record_segments = counts.withColumn("since", last_key_offset).where(
        offset >= col("since")
    )
    start = F.sum("count").over(_file_window(offset)) - col("count")
    return record_segments.where(col("count") > 0).select(
        *_SEGMENT_KEY, start.alias("start")
    )
