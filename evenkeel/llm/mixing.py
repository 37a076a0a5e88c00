"""Mix sources to target weights by weighted fair queueing, with DataFrame functions only.

Each source is a shuffled queue of documents, repeated up to ``max_epochs`` times. An entry's
virtual finish time is the source's cumulative word count, including that entry, divided by the
source's target. All entries are range-sorted by finish time and truncated at the budget. Every
prefix of the mix therefore matches the target proportions to within one document per source. A very
long document that straddles the cutoff blocks the rest of its queue, so a small source can miss its
target by that document's size.

Words are delimited by ASCII whitespace. Documents are never split. Documents with no words,
including null texts, are never selected. A null source is treated like any other, and sources
without a positive weight are excluded. Duplicate rows count separately. The mix is deterministic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sort_array,
    when,
)

from evenkeel.llm.bloom import BloomFilter
from evenkeel.llm.rows import (
    row_key,
    deduplicate_by_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.running import sum_before, with_running
from evenkeel.sources.workspace import materialize, store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Source mixing settings. The budget is ``budget_share`` times the total word count."""

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs a budget that is not negative, and at least one epoch"
            )

    def document(self) -> Column:
        content_columns = (
            lit(self.seed),
            self.id_column,
            self.source_column,
            self.text_column,
        )
        return row_key(self.id_column, *content_columns)


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    source = col(source_column)
    sources_df = docs.select(
        source.isNull().alias("unnamed"), source.alias("source")
    ).distinct()
    ranked_df = with_running(
        materialize(sources_df), [], sources_df.columns, rank=sum_before(lit(1))
    )
    weight = lit([float(weight) for weight in weight_cycle])[
        col("rank") % len(weight_cycle)
    ]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the sampling plan, one row per input row. ``weights`` has columns ``source, weight``.

    The output columns are the id, ``source``, ``size``, ``source_size``, the source's ``target``,
    ``taken`` (the number of words selected) and ``positions`` (each copy's word offset in the mix).
    Other input columns are ignored, and empty input produces an empty result.
    """
    schedule_df = _build_schedule(_measure_documents(docs, settings), weights, settings)
    positions = sort_array(collect_list("position")).alias("positions")
    metadata_columns = ["source", "size", "source_size", "target"]
    return (
        schedule_df.groupBy(
            "number", col("document.id").alias(settings.id_column), *metadata_columns
        )
        .agg((count("position") * col("size")).alias("taken"), positions)
        .drop("number")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the selected rows in training order, with all columns and one copy per selection.

    Rows with the same id, source and text are treated as interchangeable.
    """
    doc_sizes_df = _measure_documents(docs, settings)
    selected_df = _build_schedule(doc_sizes_df, weights, settings).where(
        col("position").isNotNull()
    )

    # Deduplicate on the join key so duplicate rows do not fan out in the join.
    duplicate_keys_df = store(
        doc_sizes_df.groupBy("document").count().where(col("count") > 1)
    )
    packed_df = pack_row(docs, document=settings.document())
    candidates_df, unique_df = BloomFilter.of(duplicate_keys_df, "document").split(
        packed_df, "document"
    )
    deduplicated_df = unique_df.unionByName(
        deduplicate_by_key(candidates_df, "document")
    )

    mixed_df = join_lookup(
        selected_df.select("document", "position"), deduplicated_df, ["document"]
    )
    return unpack_row(mixed_df.orderBy("position"))


def _measure_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    # Row numbers only break ties between duplicates. Materializing keeps them stable on retries.
    doc_sizes_df = docs.select(
        settings.document().alias("document"),
        monotonically_increasing_id().alias("number"),
        col(settings.source_column).alias("source"),
        regexp_count(text_or_empty(settings.text_column), lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
    )
    return materialize(doc_sizes_df).withColumn("draw", col("document.content"))


def _build_schedule(
    doc_sizes_df: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per document and epoch with its mix ``position``, null if not selected."""
    targets_df, budget = _compute_source_targets(doc_sizes_df, weights, settings)
    size, target = col("size"), col("target")
    queued_df = with_running(
        doc_sizes_df, ["source"], ["draw", "number"], before=sum_before(size)
    )
    queued_df = materialize(join_lookup(queued_df, targets_df, ["source"]))

    entries_df = queued_df.withColumn(
        "epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1)))
    )
    cumulative_words = col("epoch") * col("source_size") + col("before") + size
    entries_df = entries_df.withColumn(
        "finish", when(target > 0, cumulative_words / target).otherwise(math.inf)
    )
    sort_columns = ["finish", "draw", "number"]
    schedule_df = with_running(entries_df, [], sort_columns, position=sum_before(size))

    is_selected = (size > 0) & (target > 0) & (col("position") + size <= budget)
    return schedule_df.withColumn("position", when(is_selected, col("position")))


def _compute_source_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Return each source's ``source_size`` and ``target`` in words, and the total budget.

    The budget is allocated by weight. Any allocation a source cannot fill within ``max_epochs`` is
    redistributed to the others, iterating until no target exceeds its source's capacity.
    """
    weight = col("weight").cast("double")
    valid_weights_df = weights.where((weight > 0) & (weight < math.inf))
    valid_weights_df = valid_weights_df.groupBy("source").agg(
        F.max(weight).alias("weight")
    )
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = materialize(
        join_lookup(source_sizes_df, valid_weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )

    capacity = when(weight > 0, settings.max_epochs * col("source_size")).otherwise(0)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        budget = settings.budget_share * (total_words or 0)
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            target = least(capacity, weight * words_per_weight).alias("target")
            return sources_df.select("source", "source_size", target), budget
        words_per_weight = next_words_per_weight
