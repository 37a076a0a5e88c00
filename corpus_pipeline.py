"""Convert raw documents to token IDs: quality filtering, deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See each stage's operator for how it handles nulls,
duplicate rows and empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from evenkeel.llm import queries
from evenkeel.llm.exact_dedup import drop_exact_duplicates
from evenkeel.llm.mixing import assign_cyclic_weights, mix_sources
from evenkeel.llm.quality import drop_low_quality
from evenkeel.llm.simhash import drop_near_duplicates
from evenkeel.session import build_session
from evenkeel.sources.workspace import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.SCORE_THRESHOLD
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the highest ID."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per occurrence in mixing order."""
    return mix_sources(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token IDs, a token count and checksums for round-trip verification.

    Text is never truncated, and null is treated as an empty string. Existing ``token_ids``,
    ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns are overwritten; others are kept.
    """
    return queries.with_tokens_and_checksums(docs).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. Each output is deleted once the next stage completes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table of token ids"
    )
    args = parser.parse_args(argv)
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
