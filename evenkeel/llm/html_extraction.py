"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

A page is a sequence of leaf blocks. Each block is represented by learned embeddings of its tag path
and hashed words, plus a few structural features. A bidirectional LSTM classifies each block in the
context of the whole page: a one-word paragraph inside an article is kept, while a long reader
comment below it is dropped.
"""

import math
import random
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from evenkeel.llm import lstm, ngrams
from evenkeel.llm.html_blocks import Block, leaf_blocks
from evenkeel.llm.page_layouts import LabelledPage, generate_page, label_by_markup
from evenkeel.llm.rows import valid_utf8_or_empty
from evenkeel.llm.workers import cache_per_worker, use_small_batches

# Pages are batched for inference until they reach this many blocks. Each block uses about 2 kB.
_BLOCKS_PER_BATCH = 1 << 13
# Fallback text for synthetic pages when the sample contains too few words.
_FILLER_WORDS = "Lorem ipsum dolor sit amet, consectetur adipiscing elit.".split() * 20


@dataclass(frozen=True)
class LabellerSettings:
    """Hyperparameters. ``sample_pages`` and ``sample_bytes`` cap the sample of real pages."""

    sample_pages: int = 300
    sample_bytes: int = 4 << 20
    composed_pages: int = 2000
    hash_bits: int = 13
    path_size: int = 16
    word_size: int = 4
    hidden_size: int = 24
    epochs: int = 4
    batch_pages: int = 20
    learning_rate: float = 0.015
    # Fraction of blocks whose words are masked during training, so that the model can classify
    # pages in other languages from structure and position alone.
    word_dropout: float = 0.5
    seed: int = 0


class _EmbeddingBags(NamedTuple):
    """Weighted sums of embeddings. ``rows`` is sorted ascending and assigns ``ids`` to bags."""

    rows: np.ndarray
    ids: np.ndarray
    scales: np.ndarray

    def embed(self, table: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.rows, dim[self.ids], len(self.scales)) for dim in table
        ]
        return (sums * self.scales).T

    def gradient(self, d_sums: np.ndarray, table: np.ndarray) -> np.ndarray:
        grads = d_sums.T * self.scales
        return np.array(
            [np.bincount(self.ids, grad[self.rows], table.shape[1]) for grad in grads]
        )


class PageFeatures(NamedTuple):
    """Block features for a batch of pages, concatenated in page order."""

    lengths: np.ndarray
    paths: _EmbeddingBags
    words: _EmbeddingBags
    shapes: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]], hash_bits: int) -> "PageFeatures":
        blocks = list(chain.from_iterable(pages))
        path_cache = {}
        for tag, path in {(block.tag, block.path) for block in blocks}:
            path_ids = (
                zlib.crc32(token.encode()) % (1 << hash_bits)
                for token in (f">{tag}", *path)
            )
            path_cache[tag, path] = sorted(path_ids)
        path_ids = [path_cache[block.tag, block.path] for block in blocks]
        block_indices = np.repeat(np.arange(len(blocks)), list(map(len, path_ids)))
        paths = _EmbeddingBags(
            block_indices,
            np.fromiter(chain.from_iterable(path_ids), int),
            np.ones(len(blocks)),
        )

        partial_word = ngrams.PartialWord()
        chunks = ngrams.iter_character_chunks(b.text.lower() for b in blocks)
        word_hashes = (
            ngrams.words(chunk, chunk.values != ord(" "), (), partial_word)[0]
            for chunk in chunks
        )
        words = ngrams.merged(hashes.buckets(hash_bits) for hashes in word_hashes)
        word_counts = np.bincount(words.rows, minlength=len(blocks))

        raw_features = np.array(
            [(b.link_share, b.text[-1] in ".!?。", b.closed, b.opened) for b in blocks]
        )
        nesting_flags = (raw_features[:, 2:] > depth for depth in range(4))
        shapes = np.column_stack(
            [
                np.log1p(word_counts) / 2 - 1,
                raw_features[:, :2] * [3, 1],
                *nesting_flags,
            ]
        )
        # Shrink short blocks' mean embeddings towards zero, so no single word outweighs position.
        word_bags = _EmbeddingBags(words.rows, words.values, 1 / (word_counts + 4))
        return cls(np.array(list(map(len, pages))), paths, word_bags, shapes)


@dataclass(frozen=True)
class BlockLabeller:
    """Main-text block classifier. Model size depends only on the settings (under 1 MB by default)."""

    settings: LabellerSettings
    weights: lstm.Weights

    @classmethod
    def fit(
        cls,
        pages: Sequence[LabelledPage],
        settings: LabellerSettings = LabellerSettings(),
    ) -> "BlockLabeller":
        """Train on labelled pages. At least one page must contain a block."""
        rng = np.random.default_rng(settings.seed)
        # Batch pages of similar length together to reduce the number of LSTM time steps.
        sorted_pages = sorted(
            (page for page in pages if page.blocks), key=lambda page: len(page.blocks)
        )
        batches = []
        for start in range(0, len(sorted_pages), settings.batch_pages):
            blocks, labels = zip(
                *sorted_pages[start : start + settings.batch_pages], strict=True
            )
            batches.append(
                (PageFeatures.of(blocks, settings.hash_bits), np.concatenate(labels))
            )

        input_size = (
            settings.path_size + settings.word_size + batches[0][0].shapes.shape[1]
        )
        # Zero-initialise the embeddings so that unseen path tokens and words have no effect.
        weights = lstm.init_weights(input_size, settings.hidden_size, rng) | {
            "paths": np.zeros((settings.path_size, 1 << settings.hash_bits)),
            "words": np.zeros((settings.word_size, 1 << settings.hash_bits)),
            "output": rng.normal(0, 0.3, 2 * settings.hidden_size),
            "bias": np.zeros(1),
        }
        model = cls(
            settings,
            {name: value.astype(np.float32) for name, value in weights.items()},
        )
        optimiser = lstm.Adam(model.weights)
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(settings.epochs)]
        )
        for step, batch_index in enumerate(batch_order):
            features, labels = batches[batch_index]
            masked_scales = features.words.scales * (
                rng.random(len(labels)) >= settings.word_dropout
            )
            features = features._replace(
                words=features.words._replace(scales=masked_scales)
            )
            margins, backward = model.margins(features)
            learning_rate = settings.learning_rate * math.cos(
                math.pi / 2 * step / len(batch_order)
            )
            optimiser.step(
                backward((lstm.sigmoid(margins) - labels) / len(labels)), learning_rate
            )
        return model

    def main_texts(self, pages: Iterable[str]) -> Iterator[str]:
        """Yield the main text of each HTML page, with blocks joined by line feeds."""
        for batch in _batch_pages(map(leaf_blocks, pages)):
            for blocks, is_main in zip(batch, self.label(batch), strict=True):
                yield "\n".join(block.text for block in compress(blocks, is_main))

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main-text blocks for each page."""
        if not any(pages):
            return [np.empty(0, bool)] * len(pages)
        features = PageFeatures.of(pages, self.settings.hash_bits)
        return np.split(self.margins(features)[0] > 0, features.lengths.cumsum()[:-1])

    def margins(
        self, features: PageFeatures
    ) -> tuple[np.ndarray, Callable[[np.ndarray], lstm.Weights]]:
        """Return each block's main-text logit and a function that backpropagates to the weights."""
        weights = self.weights
        bags = {"paths": features.paths, "words": features.words}
        embeddings = [bag.embed(weights[name]) for name, bag in bags.items()]
        inputs = np.hstack(
            [*embeddings, features.shapes], dtype=weights["output"].dtype
        )
        states, lstm_backward = lstm.bidirectional_forward(
            weights, inputs, features.lengths
        )

        def backward(d_margins: np.ndarray) -> lstm.Weights:
            d_inputs, gradients = lstm_backward(np.outer(d_margins, weights["output"]))
            d_embeddings = np.hsplit(
                d_inputs, np.cumsum([embedding.shape[1] for embedding in embeddings])
            )
            for (name, bag), d_embedding in zip(
                bags.items(), d_embeddings, strict=False
            ):
                gradients[name] = bag.gradient(d_embedding, weights[name]).astype(
                    inputs.dtype
                )
            return gradients | {
                "output": d_margins @ states,
                "bias": d_margins.sum(keepdims=True),
            }

        return states @ weights["output"] + weights["bias"], backward


def train_block_labeller(
    pages: DataFrame,
    html_column: str = "html",
    settings: LabellerSettings = LabellerSettings(),
) -> BlockLabeller:
    """Train the labeller on synthetic pages and a bounded, possibly empty, unlabelled sample.

    Use :meth:`BlockLabeller.fit` instead for hand-labelled pages.
    """
    sample = [leaf_blocks(html) for html in _sample_pages(pages, html_column, settings)]
    words = [
        word for blocks in sample for block in blocks for word in block.text.split()
    ] + _FILLER_WORDS
    rng = random.Random(settings.seed)
    synthetic_pages = (
        generate_page(words, rng) for _ in range(settings.composed_pages)
    )
    examples = [*filter(None, map(label_by_markup, sample)), *synthetic_pages]
    rng.shuffle(examples)
    return BlockLabeller.fit(examples, settings)


def extract_main_text(
    pages: DataFrame,
    model: BlockLabeller,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``text_column`` with each page's main text, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order by line feeds. Null pages and pages without main text produce an empty string.
    Each page is processed in full as one sequence, regardless of length, depth or malformed markup.
    Duplicate rows are preserved, and empty input produces an empty result.
    """
    use_small_batches(pages.sparkSession)
    get_model = cache_per_worker(pages.sparkSession, lambda: model)

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array(
            get_model().main_texts(page.as_py() for page in html), html.type
        )

    return pages.withColumn(text_column, main_text(valid_utf8_or_empty(html_column)))


def _sample_pages(
    pages: DataFrame, html_column: str, settings: LabellerSettings
) -> list[str]:
    """Sample distinct, complete pages by hash, skipping any over a quarter of ``sample_bytes``."""
    html = valid_utf8_or_empty(html_column)
    hashed_pages = pages.select(xxhash64(html), octet_length(html), html).toDF(
        "draw", "size", "html"
    )
    sizes = hashed_pages.where(col("size") <= settings.sample_bytes // 4).select(
        "draw", "size"
    )
    candidates = sizes.distinct().orderBy("draw").take(settings.sample_pages)
    within_budget = (
        total <= settings.sample_bytes
        for total in accumulate(row.size for row in candidates)
    )
    sample = hashed_pages.where(
        col("draw").isin([row.draw for row in compress(candidates, within_budget)])
    )
    return sorted(sample.select("html").distinct().toArrow()["html"].to_pylist())


def _batch_pages(pages: Iterable[list[Block]]) -> Iterator[list[list[Block]]]:
    batch, block_count = [], 0
    for blocks in pages:
        batch.append(blocks)
        block_count += len(blocks)
        if block_count >= _BLOCKS_PER_BATCH:
            yield batch
            batch, block_count = [], 0
    yield batch
