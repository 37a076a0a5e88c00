"""Shared text classifier utilities: size-limited training samples and distributed scoring."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from evenkeel.llm.rows import valid_utf8_or_empty
from evenkeel.llm.workers import cache_per_worker, use_small_batches
from evenkeel.operators.unions import union_all
from evenkeel.sources.workspace import store


class Classifier(Protocol):
    def probabilities(self, texts: Iterable[str], count: int) -> np.ndarray:
        """Return the probability of label 1 for each of the ``count`` texts."""


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: maximum rows per label and maximum total bytes of text.

    Texts are never truncated. Any text larger than a quarter of ``text_bytes`` is skipped.
    """

    rows_per_label: int = 4_000
    text_bytes: int = 24 << 20


def collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    limits: SampleLimits,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[list[str], np.ndarray]:
    """Collect distinct labeled texts, sampled and ordered by hash for reproducibility.

    Only rows with label 0 or 1 and a non-null ID are used. An ID with both labels is an example of
    each class. The texts are scanned once and not shuffled.
    """
    labeled_ids = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    labeled_ids = labeled_ids.join(
        texts.select("id").distinct(), "id", "left_semi"
    ).distinct()
    ids_per_label = (
        labeled_ids.where(col("label") == label).orderBy(xxhash64("id"))
        for label in (0, 1)
    )
    sampled_ids = union_all(
        *(ids.limit(limits.rows_per_label) for ids in ids_per_label)
    )
    sampled_texts = texts.join(broadcast(sampled_ids), "id").select(
        "label", valid_utf8_or_empty("text").alias("text")
    )
    sampling_columns = {
        "draw": xxhash64("label", "text"),
        "bytes": octet_length("text"),
    }
    examples = store(
        sampled_texts.withColumns(sampling_columns).where(
            col("bytes") <= limits.text_bytes // 4
        )
    )

    sizes = examples.rows.select("draw", "bytes").distinct()
    sizes = sizes.orderBy("draw").limit(2 * limits.rows_per_label)
    cumulative_sizes = sizes.withColumn(
        "filled", F.sum("bytes").over(Window.orderBy("draw"))
    )
    within_budget = cumulative_sizes.where(col("filled") <= limits.text_bytes).select(
        "draw"
    )
    sample = (
        examples.rows.join(broadcast(within_budget), "draw")
        .dropDuplicates(["draw"])
        .toArrow()
    )
    examples.discard()
    sample = sample.sort_by("draw")
    return sample["text"].to_pylist(), np.array(sample["label"].to_pylist(), np.int64)


def with_score(
    docs: DataFrame, model: Classifier, text_column: str = "text"
) -> DataFrame:
    """Score each full text from 0 to 1, adding or overwriting the ``score`` column.

    Null text is scored as an empty string. Rows are scored independently without a shuffle, so
    duplicate rows get identical scores and empty input gives empty output. Model size is bounded
    by the model's settings and training sample, regardless of corpus size.
    """
    use_small_batches(docs.sparkSession)
    get_model = cache_per_worker(docs.sparkSession, lambda: model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            get_model().probabilities((text.as_py() for text in texts), len(texts))
        )

    return docs.withColumn("score", score(valid_utf8_or_empty(text_column)))
