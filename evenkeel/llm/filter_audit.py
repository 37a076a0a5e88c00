"""Measure how document filters overlap and how much of their effect depends on their order.

Each filter is evaluated once per document. Documents are then counted by the set of filters they
fail, giving at most ``2 ** filters`` rows per corpus subset (``part``) regardless of its size.
Every permutation of the filters is simulated on these counts.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    sha2,
    struct,
    unhex,
    when,
)

from evenkeel.llm.rows import text_or_empty
from evenkeel.llm.term_matrix import build_term_matrix
from evenkeel.operators.joins import join_lookup
from evenkeel.sources.workspace import materialize

# In order: too short, too repetitive, too much uppercase, disallowed symbol, exact duplicate.
FILTERS = ("A", "B", "C", "D", "E")
# Eight filters would have 40,320 permutations.
MAX_FILTERS = 7


@dataclass(frozen=True)
class FilterLimits:
    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    symbols: str = "[#$%&*|]"


def evaluate_filters(
    docs: DataFrame,
    part: Column,
    limits: FilterLimits = FilterLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and a failure flag for each of the ``FILTERS``.

    A: too few words. B: too low a share of distinct words. C: too high a share of uppercase
    characters (A-Z). D: contains a disallowed symbol. E: a row with a smaller ID has the same text.

    A and B are computed from the document-term matrix. Texts are never truncated, and nulls are
    treated as empty. Duplicate rows with the same ID each get a result but do not cause each other
    to fail E. Rows with a null ID neither fail E nor cause other rows to fail it. Other columns are
    ignored, and empty input gives empty output.
    """
    text = text_or_empty(text_column)
    uppercase_count = regexp_count(text, lit("[A-Z]")).cast("bigint")
    passthrough = struct(
        col(id_column).alias("doc_id"),
        part.alias("part"),
        unhex(sha2(text, 256)).alias("digest"),
        (
            100 * uppercase_count
            > limits.max_capital_percent * length(text).cast("bigint")
        ).alias("C"),
        text.rlike(limits.symbols).alias("D"),
    )
    word_count = col("row_sum")
    distinct_count = col("nonzero")
    totals = build_term_matrix(docs, passthrough, text_column).row_totals()
    evaluated = materialize(
        totals.select(
            "row.*",
            (word_count < limits.min_words).alias("A"),
            (100 * distinct_count < limits.min_distinct_percent * word_count).alias(
                "B"
            ),
        )
    )

    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    duplicate_groups = (
        evaluated.groupBy("digest").agg(*id_bounds).where(col("first") < col("last"))
    )
    is_duplicate = coalesce(col("first") < col("doc_id"), lit(False))
    flagged = join_lookup(evaluated, duplicate_groups, ["digest"], "left").withColumn(
        "E", is_duplicate
    )
    return flagged.select("doc_id", "part", *FILTERS)


def with_label_flags(
    failures: DataFrame, labels: DataFrame, **conditions: Column
) -> DataFrame:
    """Add a flag per condition: whether any ``labels`` row for the ``doc_id`` satisfies it."""
    flag_aggs = (
        bool_or(condition).alias(name) for name, condition in conditions.items()
    )
    label_flags = (
        labels.where(col("doc_id").isNotNull()).groupBy("doc_id").agg(*flag_aggs)
    )
    return join_lookup(failures.drop(*conditions), label_flags, ["doc_id"], "left")


def audit_filter_orders(
    failures: DataFrame,
    filters: Sequence[str] = FILTERS,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, even if all counts are 0.

    ``filters`` names boolean columns of ``failures``, where null counts as a pass. ``filter_order``
    concatenates their names in order, and ``filter`` is the filter applied at the step. Document
    counts are computed per ``part``:

    - ``kept`` and ``removed``: documents remaining after the step, and documents it removes.
    - ``redundant``: documents that fail this filter but were removed by an earlier one.
    - ``unique_fails``: documents that fail only this filter.
    - One column per entry in ``losses``: documents removed at this step that meet the condition.
    - ``shapley``: documents removed by this filter, summed over all permutations. Divide by the
      number of permutations to get its Shapley value (its mean marginal contribution to removals).
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    losses = losses or {}
    failure_bits = (
        when(col(name), 1 << index).otherwise(0) for index, name in enumerate(filters)
    )
    counts_by_mask = failures.groupBy(
        "part", reduce(operator.add, failure_bits).alias("fails")
    ).agg(array(count("*"), *map(count_if, losses.values())).alias("documents"))

    def count_docs(condition: Column, count_index: int = 0) -> Column:
        return F.sum(when(condition, col("documents")[count_index]).otherwise(0))

    failure_mask = col("fails")
    fails_current, fails_earlier = (
        failure_mask.bitwiseAND(col(name)) != 0 for name in ("own", "earlier")
    )
    removed_at_step = fails_current & ~fails_earlier
    step_counts = (
        counts_by_mask.select("*", inline(_steps(filters)))
        .groupBy("part", "filter_order", "step", "filter")
        .agg(
            count_docs(~fails_current & ~fails_earlier).alias("kept"),
            count_docs(removed_at_step).alias("removed"),
            count_docs(fails_current & fails_earlier).alias("redundant"),
            count_docs(failure_mask == col("own")).alias("unique_fails"),
            *(
                count_docs(removed_at_step, index).alias(name)
                for index, name in enumerate(losses, 1)
            ),
        )
    )
    shapley = (
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    )
    return step_counts.select(*step_counts.drop("filter").columns, shapley, "filter")


def _steps(filters: Sequence[str]) -> Column:
    """List each permutation's steps, with bitmasks of the current (``own``) and ``earlier`` filters."""
    steps = [
        {
            "filter_order": "".join(filters[index] for index in order),
            "step": step + 1,
            "filter": filters[filter_index],
            "own": 1 << filter_index,
            "earlier": sum(1 << index for index in order[:step]),
        }
        for order in permutations(range(len(filters)))
        for step, filter_index in enumerate(order)
    ]
    step_schema = "filter_order string, step int, filter string, own int, earlier int"
    return from_json(lit(json.dumps(steps)), f"array<struct<{step_schema}>>")
