"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and within-word character n-grams are hashed into an embedding table. A document
is represented by its mean embedding, which a softmax layer maps to label probabilities. Both layers
are trained with stochastic gradient descent. Case and punctuation are preserved because they are
strong quality signals. A text with no words is scored from the output bias alone.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from evenkeel.llm import ngrams
from evenkeel.llm.classifiers import SampleLimits, collect_training_sample, with_score
from evenkeel.llm.rows import pack_row, unpack_row

QUALITY_SAMPLE_LIMITS = SampleLimits(rows_per_label=2_000, text_bytes=12 << 20)


@dataclass(frozen=True)
class SubwordSettings:
    bucket_bits: int = 19
    dimensions: int = 8
    subword_lengths: range = range(3, 6)
    epochs: int = 3
    # Small samples are trained for extra epochs to reach at least this many steps.
    min_steps: int = 6_000
    output_rate: float = 0.1
    # Each embedding is averaged with thousands of others, so it needs a much higher learning rate.
    vector_rate: float = 50.0
    seed: int = 0

    def features(self, texts: Iterable[str]) -> Iterator[ngrams.Items]:
        partial_word = ngrams.PartialWord()
        word_buffer = ngrams.TailBuffer(1)
        char_buffer = ngrams.TailBuffer(max(self.subword_lengths, default=1) - 1)
        for chunk in ngrams.iter_character_chunks(texts):
            chars = char_buffer.before(chunk)
            word_mask = ngrams.is_non_whitespace(chars)
            overlap = len(chars.rows) - len(chunk.rows)
            (words,) = ngrams.words(chunk, word_mask[overlap:], open_word=partial_word)
            window = word_buffer.before(words)
            # All repeated-word bigrams share one embedding, so repetition is a single feature.
            is_repeat = (window.values[1:] == window.values[:-1]) & (
                window.rows[1:] == window.rows[:-1]
            )
            repeats = ngrams.Items(
                window.rows[1:], np.zeros_like(window.values[1:])
            ).where(is_repeat)
            subwords = ngrams.hash_subwords(
                chars, word_mask, self.subword_lengths, overlap
            )
            feature_hashes = ngrams.merged(
                [words, ngrams.hash_skip_bigrams(window), repeats, *subwords]
            )
            yield feature_hashes.buckets(self.bucket_bits)


@dataclass(frozen=True)
class SubwordModel:
    """The parameters needed for inference. Only these are sent to the executors.

    The output layer is linear, so it is applied to the embeddings before averaging. This reduces
    each embedding to a scalar: its logit margin for label 1.
    """

    settings: SubwordSettings
    margins: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: np.ndarray,
        settings: SubwordSettings = SubwordSettings(),
    ) -> "SubwordModel":
        """Train on labelled texts. With no training data, every text scores 0.5."""
        rng = np.random.default_rng(settings.seed)
        network = _Network(
            settings,
            vectors=np.zeros(
                (1 << settings.bucket_bits, settings.dimensions), np.float32
            ),
            output=rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2)),
            bias=np.zeros(2),
        )
        epochs = (
            max(settings.epochs, math.ceil(settings.min_steps / len(texts)))
            if texts
            else 0
        )
        train_order = [
            row for _ in range(epochs) for row in rng.permutation(len(texts))
        ]
        # Features use far more memory than the text, so recompute them at each step.
        features = ngrams.group_buckets_by_text(
            settings.features(texts[row] for row in train_order), len(train_order)
        )
        for step, (row, buckets) in enumerate(zip(train_order, features, strict=True)):
            network.learn(
                *_bucket_frequencies(buckets),
                labels[row],
                pace=1 - step / len(train_order),
            )
        return cls(settings, network.margins(), network.bias)

    def probabilities(self, texts: Iterable[str], num_texts: int) -> np.ndarray:
        margin_sums = np.zeros(num_texts)
        feature_counts = np.zeros(num_texts)
        for features in self.settings.features(texts):
            margin_sums += np.bincount(
                features.rows, self.margins.take(features.values), num_texts
            )
            feature_counts += np.bincount(features.rows, minlength=num_texts)
        logits = (
            np.column_stack(
                [np.zeros(num_texts), margin_sums / feature_counts.clip(min=1)]
            )
            + self.bias
        )
        return _softmax(logits)[:, 1]


@dataclass(frozen=True)
class _Network:
    """The embedding and output weights updated during training."""

    settings: SubwordSettings
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        return self.vectors @ (self.output[:, 1] - self.output[:, 0]).astype(np.float32)

    def learn(
        self, buckets: np.ndarray, frequencies: np.ndarray, label: int, pace: float
    ) -> None:
        embeddings = self.vectors.take(buckets, axis=0)
        mean_embedding = frequencies @ embeddings
        error = _softmax(mean_embedding @ self.output + self.bias)
        error[label] -= 1
        embedding_step = (
            pace * self.settings.vector_rate * self.output @ error
        ).astype(np.float32)
        self.vectors[buckets] = embeddings - np.outer(frequencies, embedding_step)
        self.output[:] -= (
            pace * self.settings.output_rate * np.outer(mean_embedding, error)
        )
        self.bias[:] -= pace * self.settings.output_rate * error


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    limits: SampleLimits = QUALITY_SAMPLE_LIMITS,
    settings: SubwordSettings = SubwordSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SubwordModel:
    """Fit the classifier on a sample of the labelled documents, capped by ``limits``."""
    sample = collect_training_sample(
        docs, labels, label_column, limits, id_column, text_column
    )
    return SubwordModel.fit(*sample, settings)


def drop_low_quality(
    docs: DataFrame, model: SubwordModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    scored_df = with_score(pack_row(docs, text=col(text_column)), model)
    return unpack_row(scored_df.where(col("score") >= threshold))


def _bucket_frequencies(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_buckets, counts = np.unique(buckets, return_counts=True)
    return unique_buckets, (counts / max(1, len(buckets))).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
