"""Match URLs against allow and block rules using a sort-merge range join.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. Its join key
is the reversed host followed by the path, such as ``com.example//en/``. A URL gets one key for each
parent domain that a rule could specify, so each rule matches exactly one interval: the keys that
have its key as a prefix. Rules and keys are range-partitioned and sorted together, and a sweep line
tracks the open nested intervals on a stack. Rules are never broadcast, so there may be any number.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    format_string,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from evenkeel.llm.rows import pack_row, text_or_empty, unpack_row
from evenkeel.operators.bands import BAND, with_bands
from evenkeel.operators.joins import join_lookup
from evenkeel.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_MATCH_SCHEMA = pa.schema(
    {"url": pa.string(), "rule": pa.string(), "depth": pa.int32(), "block": pa.bool_()}
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each row's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. The longest matching rule takes
    precedence, with ties going to the longer host and then to block rules. If no rule matches, the
    rule is null and the verdict is ``default``. A rule without a host is ignored, a rule without a
    path matches every path, and an unknown verdict raises an error.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. Each input row produces one output row, and the added columns overwrite any of
    the same name. Long URLs are not truncated, and empty input produces an empty result.
    """
    host, path = (
        regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pack_row(pages, host=_fold_case(host), path=path).withColumn(
        "url", concat("host", "path")
    )

    intervals = _build_rule_intervals(rules)
    # Safe to collect: the result is bounded by the maximum number of labels in a rule's host.
    depths = [row.depth for row in intervals.select("depth").distinct().collect()]
    # Deduplicate URLs so that each is matched only once.
    lookup_keys = _build_lookup_keys(
        materialize(parsed.select("host", "path").distinct()), depths
    )

    matches = _range_partition_and_sort(lookup_keys, intervals).mapInArrow(
        _match_innermost_rules, "url string, rule string, depth int, block boolean"
    )
    best_match = F.max(struct(length("rule"), "depth", "block", "rule")).alias("best")
    result = join_lookup(
        parsed, matches.groupBy("url").agg(best_match), ["url"], "left"
    )
    is_blocked = col("best.block")
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    result = result.withColumns({"rule": col("best.rule"), "verdict": verdict})
    return unpack_row(result, "host", "path", "rule", "verdict")


def _fold_case(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _reversed_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return concat(array_join(labels, "."), lit("/"), path).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    host = _fold_case(col("host"))
    path = text_or_empty("path")
    verdict = col("verdict")
    error = raise_error(format_string("a rule has the unknown verdict %s", verdict))
    return rules.where(host.isNotNull()).select(
        _key(_reversed_labels(host), path).alias("key"),
        concat(host, path).alias("rule"),
        size(_reversed_labels(host)).alias("depth"),
        when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK)
        .otherwise(error)
        .alias("block"),
    )


def _build_lookup_keys(urls: DataFrame, depths: list[int]) -> DataFrame:
    labels = _reversed_labels(col("host")).alias("labels")
    depth = explode(lit(depths).cast("array<int>"))
    parent_domains = urls.select("*", labels).withColumn("depth", depth)
    return parent_domains.where(col("depth") <= size("labels")).select(
        _key(F.slice("labels", 1, col("depth")), col("path")).alias("key"),
        concat("host", "path").alias("url"),
    )


def _range_partition_and_sort(
    lookup_keys: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Range-partition the keys, replicate rules to the ranges they overlap, and sort each range.

    Split points can fall on any key, so the paths of a skewed host spread over many ranges.
    """
    endpoints = explode(array("key", concat("key", lit(_UPPER_BOUND_SENTINEL))))
    events = lookup_keys.withColumn("at", col("key")).unionByName(
        intervals.withColumn("at", endpoints), allowMissingColumns=True
    )
    banded = with_bands(events, [], ["at"])

    band_range = sequence(F.min(BAND), F.max(BAND)).alias("reach")
    rule_bands = (
        banded.where(col("url").isNull()).groupBy(intervals.columns).agg(band_range)
    )
    return (
        banded.where(col("url").isNotNull())
        .select(BAND, *lookup_keys.columns)
        .unionByName(
            rule_bands.withColumn(BAND, explode("reach")), allowMissingColumns=True
        )
        .repartition(BAND)
        .sortWithinPartitions(BAND, "key", col("url").isNotNull(), "block")
        .select("key", *_MATCH_SCHEMA.names)
    )


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each matched key's URL with the rule of the innermost interval containing the key."""
    stack: list[tuple[bytes, list]] = []
    for batch in batches:
        matches = []
        for key, url, *rule in zip(*batch.to_pydict().values(), strict=True):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if url is None:
                stack.append((key, rule))
            elif stack:
                matches.append((url, *stack[-1][1]))
        yield pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_MATCH_SCHEMA))
        )
