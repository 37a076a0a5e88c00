"""Queries that run each corpus operator with default settings on a full table in a directory."""

import zlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    forall,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from evenkeel.llm import (
    bpe,
    filter_audit,
    lexical_search,
    mixing,
    token_store,
    vector_search,
)
from evenkeel.llm.classifiers import Classifier, with_score
from evenkeel.llm.exact_dedup import find_exact_duplicates
from evenkeel.llm.html_extraction import extract_main_text, train_block_labeller
from evenkeel.llm.line_dedup import dedup_lines
from evenkeel.llm.quality import SubwordModel, train_quality_model
from evenkeel.llm.rows import pack_row, text_or_empty, unpack_row
from evenkeel.llm.simhash import find_near_duplicates
from evenkeel.llm.toxicity import train_toxicity_model
from evenkeel.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from evenkeel.llm.word_memo import pack_token_ids, tokenizer_path
from evenkeel.sources.tables import table_path
from evenkeel.sources.workspace import (
    LARGE_ROW_PARQUET_OPTIONS,
    new_scratch_path,
    store,
)

SCORE_THRESHOLD = 0.7
# Host, path and verdict of each URL rule.
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]
SOURCE_WEIGHTS = (1, 2, 3)
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
STORE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS_TOP_K = 20
SEARCH_TOP_K = 10


@dataclass(frozen=True)
class Holdout:
    """One fold of documents excluded from classifier training, selected by the CRC-32 of the id."""

    folds: int
    fold: int

    def contains(self) -> Column:
        return (F.crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.fold
        )


QUALITY_HOLDOUT = Holdout(folds=4, fold=2)
TOXICITY_HOLDOUT = Holdout(folds=3, fold=1)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    return _predict(docs, quality_model(spark, data_dir), QUALITY_HOLDOUT)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, with the matching rule."""
    rules = spark.createDataFrame(
        pa.table([*zip(*URL_RULES)], ["host", "path", "verdict"])
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_tokens_and_checksums(docs).drop("text", "token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~TOXICITY_HOLDOUT.contains())
    return _predict(docs, train_toxicity_model(docs, labels), TOXICITY_HOLDOUT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding by fixed-point inner product."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * VECTOR_SCALE))
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    embeddings = read_table(spark, data_dir, "embeddings").where(is_finite)
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    va_file = store(
        vector_search.build_va_file(vectors), LARGE_ROW_PARQUET_OPTIONS
    ).rows
    query_vectors = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.top_k(va_file, query_vectors, NEIGHBOURS_TOP_K)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""

    @arrow_udf("bigint")
    def crc32(ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(packed.as_buffer()) for packed in pack_token_ids(ids)],
            pa.int64(),
        )

    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "token-store")
    token_store.write_token_store(docs, path, tokenizer_path(STORE_TOKENIZER), END_ID)
    tokens = token_store.read_token_store(spark, path)
    return tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, train_block_labeller(pages)).drop("html")
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top BM25 matches for each benchmark item to detect possible contamination."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark")
    matches = lexical_search.search(index, items, SEARCH_TOP_K, id_column="item_id")
    return matches.withColumnRenamed("query_id", "item_id")


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source removals and good documents lost for every ordering of the five filters."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    failures = filter_audit.evaluate_filters(docs, part=text_or_empty("source"))
    label_flags = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    losses = {f"{name}_lost": col(name) for name in label_flags}
    flagged = filter_audit.with_label_flags(failures, labels, **label_flags)
    return filter_audit.audit_filter_orders(flagged, losses=losses)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, since a corpus may have arbitrary metadata columns."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout."""
    labels = read_table(spark, data_dir, "labels").where(~QUALITY_HOLDOUT.contains())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def with_tokens_and_checksums(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 checksums of the ids and the decoded text.

    These four columns overwrite any existing columns of the same name. All others are unchanged.
    """
    summary_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2("id_bytes", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    tokenized = bpe.round_trip(
        pack_row(docs, text=col("text")), tokenizer_path(BPE_RANKS)
    )
    return unpack_row(
        tokenized.withColumns(summary_columns), "token_ids", *summary_columns
    )


def _predict(docs: DataFrame, model: Classifier, holdout: Holdout) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    scored = with_score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", holdout.contains().alias("held_out"), "score", predicted
    )
