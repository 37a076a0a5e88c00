"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are counts of a passage's lowercased words, stems, bigrams and skip-grams, hashed to 32
bits. Each feature has its own learning rate, and L1 regularization drives nearly all weights to
exactly zero. The model stores only the nonzero weights.

Each text is scored by max pooling over a sliding window with a stride of one word, and training
uses only the highest-scoring passage. Isolated words in a very long text therefore do not
accumulate, and because weights are non-negative, no amount of benign text can offset a toxic
passage. A text with no words gets the minimum score, which depends only on the bias.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from evenkeel.llm import ngrams
from evenkeel.llm.classifiers import SampleLimits, collect_training_sample

TOXICITY_SAMPLE_LIMITS = SampleLimits(rows_per_label=3_000, text_bytes=16 << 20)

# Number of leading hash bits used to filter out most zero-weight features before the lookup.
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class FtrlSettings:
    window_words: int = 128
    max_skip: int = 2
    # Stems let the inflected forms of a word share weights.
    stem_lengths: range = range(4, 8)
    # Cap on a feature's count per passage. Repeats indicate abuse, but only the first few matter.
    saturation: int = 3
    alpha: float = 0.6
    beta: float = 1.0
    # The L1 penalty is added per epoch, so extra epochs do not weaken the regularization.
    l1: float = 4.0
    l2: float = 0.0
    # Class weight for toxic texts, to compensate for class imbalance.
    toxic_weight: float = 6.0
    epochs: int = 3
    # Small samples are trained for extra epochs to reach this many update steps.
    min_steps: int = 12_000
    # Minimum document frequency among toxic texts for a feature to be trained.
    min_toxic_texts: int = 2
    seed: int = 0

    def features(self, texts: Iterable[str]) -> Iterator[ngrams.Items]:
        """Yield packed features: the hash in the high 32 bits, the last word's index in the low."""
        partial_word = ngrams.PartialWord()
        word_offset = 0
        tails = [ngrams.TailBuffer(skip + 1) for skip in range(self.max_skip + 1)]
        for chunk in ngrams.iter_character_chunks(text.lower() for text in texts):
            by_offset = ngrams.Items(np.arange(len(chunk.rows)), chunk.values)
            in_word = ngrams.is_alphanumeric(chunk)
            forms = ngrams.words(by_offset, in_word, self.stem_lengths, partial_word)
            word_indices = [forms[0].rows.searchsorted(form.rows) for form in forms]
            grams = [ngrams.Items(chunk.rows[form.rows], form.values) for form in forms]
            for skip, tail in enumerate(tails):
                tokens = tail.before(grams[0])
                is_pair = tokens.rows[skip + 1 :] == tokens.rows[: -skip - 1]
                grams.append(ngrams.hash_skip_bigrams(tokens, skip))
                word_indices.append(
                    np.flatnonzero(is_pair) + len(word_indices[0]) - len(is_pair)
                )
            hashed = ngrams.merged(grams).buckets(32)
            positions = (np.concatenate(word_indices) + word_offset).astype(np.uint64)
            yield ngrams.Items(
                hashed.rows, hashed.values.astype(np.uint64) << 32 | positions
            )
            word_offset += len(word_indices[0])


class _Passages(NamedTuple):
    """A text's in-vocabulary ``features``, one per occurrence, and the windows each counts in.

    Windows are numbered from 1. Each occurrence covers the half-open range ``[enters, leaves)``.
    """

    features: np.ndarray
    enters: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, occurrences: np.ndarray, settings: FtrlSettings) -> "_Passages":
        features, positions = np.divmod(np.sort(occurrences).astype(np.int64), 1 << 32)
        starts = positions - positions.min(initial=1 << 32) + 1
        ends = starts + settings.window_words
        max_count = settings.saturation
        # Cap feature counts by expiring an occurrence once enough later ones enter the window.
        saturated = np.flatnonzero(features[:-max_count] == features[max_count:])
        ends[saturated] = np.minimum(ends[saturated], starts[saturated + max_count])
        return cls(*(array.astype(np.int32) for array in (features, starts, ends)))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-occurrence ``weights`` in each window. Window 0 is empty."""
        deltas = -np.bincount(self.leaves, weights, 1)
        return (deltas + np.bincount(self.enters, weights, len(deltas))).cumsum()

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-margin window's features and counts, breaking ties by total count."""
        window = self.margins(weights[self.features] + 1e-9).argmax()
        in_window = (self.enters <= window) & (window < self.leaves)
        return np.unique(self.features[in_window], return_counts=True)


@dataclass(frozen=True)
class FtrlModel:
    """A sparse linear model with ``features`` sorted ascending and only nonzero ``weights``."""

    settings: FtrlSettings
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: np.ndarray,
        settings: FtrlSettings = FtrlSettings(),
    ) -> "FtrlModel":
        """Train on labelled texts. With an empty training set, every text scores 0.5."""
        toxic_texts = [text for text, label in zip(texts, labels, strict=True) if label]
        occurrences = ngrams.group_buckets_by_text(
            settings.features(toxic_texts), len(toxic_texts)
        )
        hashes = (
            np.unique(row.astype(np.uint64) >> 32).astype(np.uint32)
            for row in occurrences
        )
        features, counts = np.unique(ngrams.joined(hashes), return_counts=True)
        features = features[counts >= settings.min_toxic_texts]
        examples = list(_iter_passages(features, settings, texts, len(texts)))

        optimizer = _Ftrl(len(features), settings)
        rng = np.random.default_rng(settings.seed)
        epochs = (
            max(settings.epochs, math.ceil(settings.min_steps / len(texts)))
            if texts
            else 0
        )
        for _ in range(epochs):
            optimizer.raise_penalty()
            for row in rng.permutation(len(texts)):
                optimizer.learn(*examples[row].worst(optimizer.weights), labels[row])
        is_nonzero = optimizer.weights > 0
        return cls(
            settings,
            features[is_nonzero],
            optimizer.weights[is_nonzero],
            optimizer.bias,
        )

    def probabilities(self, texts: Iterable[str], num_texts: int) -> np.ndarray:
        examples = _iter_passages(self.features, self.settings, texts, num_texts)
        margins = [
            example.margins(self.weights[example.features]).max()
            for example in examples
        ]
        return _sigmoid(np.array(margins) + self.bias)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    limits: SampleLimits = TOXICITY_SAMPLE_LIMITS,
    settings: FtrlSettings = FtrlSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> FtrlModel:
    """Fit the classifier on a sample of the labelled documents, capped by ``limits``."""
    sample = collect_training_sample(
        docs, labels, label_column, limits, id_column, text_column
    )
    return FtrlModel.fit(*sample, settings)


class _Ftrl:
    """FTRL optimizer with per-coordinate sums of adjusted (``z``) and squared (``n``) gradients."""

    def __init__(self, size: int, settings: FtrlSettings) -> None:
        self._settings = settings
        self._z, self._n, self.weights = np.zeros((3, size))
        self._l1 = self.bias = self._bias_n = 0.0

    def raise_penalty(self) -> None:
        self._l1 += self._settings.l1
        self._solve(slice(None))

    def learn(self, active: np.ndarray, values: np.ndarray, label: int) -> None:
        weights, n = self.weights[active], self._n[active]
        class_weight = self._settings.toxic_weight if label else 1.0
        error = class_weight * (_sigmoid((weights * values).sum() + self.bias) - label)
        gradient = error * values
        sigma = self._inverse_rate(n + gradient**2) - self._inverse_rate(n)
        self._z[active] += gradient - sigma * weights
        self._n[active] = n + gradient**2
        self._solve(active)
        # The bias is not regularized, so its update reduces to a plain gradient step.
        self._bias_n += error**2
        self.bias -= error / self._inverse_rate(self._bias_n)

    def _solve(self, active: np.ndarray | slice) -> None:
        z = self._z[active]
        denominator = self._inverse_rate(self._n[active]) + self._settings.l2
        self.weights[active] = (-z - self._l1).clip(min=0) / denominator

    def _inverse_rate(self, n: np.ndarray | float) -> np.ndarray:
        return (self._settings.beta + np.sqrt(n)) / self._settings.alpha


def _iter_passages(
    vocab: np.ndarray, settings: FtrlSettings, texts: Iterable[str], num_texts: int
) -> Iterator[_Passages]:
    """Yield each text's passages, with features encoded as indices into ``vocab``."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocab >> 32 - _PREFILTER_BITS] = True

    def index_features(grams: ngrams.Items) -> ngrams.Items:
        candidates = grams.where(prefilter[grams.values >> 64 - _PREFILTER_BITS])
        features = (candidates.values >> 32).astype(np.uint32)
        indices = np.searchsorted(vocab, features)
        indexed = ngrams.Items(
            candidates.rows, indices << 32 | candidates.values.astype(np.uint32)
        )
        return indexed.where(vocab.take(indices, mode="clip") == features)

    for occurrences in ngrams.group_buckets_by_text(
        map(index_features, settings.features(texts)), num_texts
    ):
        yield _Passages.of(occurrences, settings)


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
