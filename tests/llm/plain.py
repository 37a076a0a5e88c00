"""Plain Python reference implementations used to verify the operators."""

import base64
import hashlib
import math
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from evenkeel.llm.bpe import SPLIT_PATTERN
from evenkeel.llm.word_memo import tokenizer_path
from tests.support.graphs import connected_components


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def exact_duplicate_groups(docs: list[tuple]) -> list[tuple]:
    """Group by text and return (id, max id in group, group size, is max id) per document."""
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    groups = ids_by_text.values()
    return sorted(
        (doc, max(ids), len(ids), doc == max(ids)) for ids in groups for doc in ids
    )


def fair_queue_order(
    docs: list[tuple], targets: dict, budget: float, epochs: int = 3
) -> list[tuple]:
    """Mix null-free (id, source, text) rows by fair queuing and return (position, id) pairs."""

    def row_hash(doc_id: int, source: str, text: str) -> int:
        seed = 42
        packed_ints = (struct.pack("<i", 0), struct.pack("<q", doc_id))
        for field in (*packed_ints, source.encode(), text.encode()):
            seed = xxhash.xxh64_intdigest(field, seed)
        return seed - (seed >> 63 << 64)

    entries, words_by_source = [], Counter()
    for doc in sorted(docs, key=lambda doc: row_hash(*doc)) * epochs:
        doc_id, source, text = doc
        words_by_source[source] += len(words(text))
        entries.append(
            (
                words_by_source[source] / targets[source],
                row_hash(*doc),
                doc_id,
                len(words(text)),
            )
        )
    selected, position = [], 0
    for *_, doc_id, num_words in sorted(entries):
        if position + num_words > budget:
            break
        selected.append((position, doc_id))
        position += num_words
    return selected


def subword_scores(
    texts: list[str], labels: list[int], settings, eval_texts: list[str]
) -> list[float]:
    """Fit averaged embeddings by gradient descent on unhashed features and score ``eval_texts``."""

    def extract_features(text: str) -> list:
        tokens = text.split()
        bigrams = list(pairwise(tokens))
        subwords = [
            ("within", f" {word} "[start : start + size], size)
            for word in tokens
            for size in settings.subword_lengths
            for start in range(len(word) + 3 - size)
        ]
        return [
            *tokens,
            *bigrams,
            *(("doubled",) for a, b in bigrams if a == b),
            *subwords,
        ]

    def forward(text: str) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.mean(
            [vectors[feature] for feature in extract_features(text)] or [vectors[None]],
            0,
        )
        exp_logits = np.exp(pooled @ output_weights + bias)
        return pooled, exp_logits / exp_logits.sum()

    rng = np.random.default_rng(settings.seed)
    dim = settings.dimensions
    vectors, bias = defaultdict(lambda: np.zeros(dim)), np.zeros(2)
    output_weights = rng.normal(0, dim**-0.5, (dim, 2))
    train_order = [
        row for _ in range(settings.epochs) for row in rng.permutation(len(texts))
    ]
    for step, row in enumerate(train_order):
        pooled, probabilities = forward(texts[row])
        scaled_error = (np.eye(2)[labels[row]] - probabilities) * (
            1 - step / len(train_order)
        )
        for feature in (features := extract_features(texts[row])):
            vectors[feature] += (
                settings.vector_rate * (output_weights @ scaled_error) / len(features)
            )
        output_weights += settings.output_rate * np.outer(pooled, scaled_error)
        bias += settings.output_rate * scaled_error
    return [forward(text)[1][1] for text in eval_texts]


def ftrl_scores(
    texts: list[str], labels: list[int], settings, eval_texts: list[str]
) -> list[float]:
    """Fit per-coordinate FTRL-proximal on unhashed features and score ``eval_texts``.

    Each text takes the score of its highest-scoring window, found by brute force.
    """

    def extract_features(text: str) -> list[tuple]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        features = list(enumerate(tokens))
        for pos, word in enumerate(tokens):
            features += [
                (pos, f"{word[:size]}-")
                for size in settings.stem_lengths
                if size < len(word)
            ]
            gaps = range(1, min(pos, settings.max_skip + 1) + 1)
            features += [(pos, (tokens[pos - gap], gap, word)) for gap in gaps]
        return features

    def compute_weight(feature) -> float:
        denominator = (
            settings.beta + math.sqrt(n[feature])
        ) / settings.alpha + settings.l2
        return max(0.0, -z[feature] - l1) / denominator

    def score_top_window(text: str) -> tuple[float, dict]:
        features = [pair for pair in extract_features(text) if pair[1] in vocabulary]
        windows = []
        for start in range(-settings.window_words, len(text.split())):
            counts = Counter(
                f for pos, f in features if 0 <= pos - start < settings.window_words
            )
            values = {f: min(count, settings.saturation) for f, count in counts.items()}
            windows.append(
                (sum(compute_weight(f) * value for f, value in values.items()), values)
            )
        margin, values = max(
            windows, key=lambda w: (round(w[0], 10), sum(w[1].values()))
        )
        return 1 / (1 + math.exp(-margin - bias)), values

    toxic_texts = (text for text, label in zip(texts, labels, strict=True) if label)
    doc_freqs = Counter(
        f for text in toxic_texts for f in {f for _, f in extract_features(text)}
    )
    vocabulary = {
        feature
        for feature, count in doc_freqs.items()
        if count >= settings.min_toxic_texts
    }
    z = defaultdict(float)
    n = defaultdict(float)
    rng = np.random.default_rng(settings.seed)
    l1 = bias = squared_errors = 0.0
    for _ in range(settings.epochs):
        l1 += settings.l1
        for row in rng.permutation(len(texts)):
            probability, values = score_top_window(texts[row])
            error = (probability - labels[row]) * (
                settings.toxic_weight if labels[row] else 1
            )
            for feature, value in values.items():
                gradient, prev_n = error * value, n[feature]
                sigma = (
                    math.sqrt(prev_n + gradient**2) - math.sqrt(prev_n)
                ) / settings.alpha
                z[feature] += gradient - sigma * compute_weight(feature)
                n[feature] += gradient**2
            squared_errors += error**2
            bias -= settings.alpha * error / (settings.beta + math.sqrt(squared_errors))
    return [score_top_window(text)[0] for text in eval_texts]


def simhash_from_features(features: list[str]) -> int:
    hashes = [xxhash.xxh64_intdigest(feature.encode(), seed=42) for feature in features]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    return simhash_from_features(
        [" ".join(tokens[start : start + shingle_size]) for start in starts]
    )


def simhash_groups(
    docs: list[tuple], shingle_size: int = 3, distance: int = 2
) -> list[tuple]:
    fingerprints = {doc_id: simhash(text, shingle_size) for doc_id, text in docs}
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= distance
    )
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in sorted(connected_components(fingerprints, edges).items())
    ]


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, a_char in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, b_char in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a_char != b_char))
            )
    return row[-1]


def vectorized_edit_distance(a: str, b: str) -> int:
    """Compute :func:`edit_distance` with vectorized rows, to handle thousands of long lines."""
    b_chars = np.array(list(b))
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, a_char in enumerate(a, 1):
        from_prev_row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (b_chars != a_char))
        )
        row = np.minimum.accumulate(from_prev_row - offsets) + offsets
    return row[-1]


@cache
def trigrams(text: str) -> frozenset:
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    return frozenset(
        (gram, occurrence)
        for gram, count in counts.items()
        for occurrence in range(count)
    )


def is_similar(a: str, b: str) -> bool:
    """Return whether the edit distance is at most a fifth of the longer string's length.

    The prefilters are safe: an edit changes the length by at most one and removes at most
    three trigrams.
    """
    max_length = max(len(a), len(b))
    max_edits = max_length // 5
    return (
        abs(len(a) - len(b)) <= max_edits
        and len(trigrams(a) & trigrams(b)) >= max_length - 2 - 3 * max_edits
        and vectorized_edit_distance(a, b) <= max_edits
    )


def count_shared_features(features: list[Iterable]) -> np.ndarray:
    """Count the features shared by each pair of lines. Hash collisions can only overcount."""
    counts = np.zeros((len(features), 4096), np.float32)
    for row, line_features in zip(counts, features, strict=True):
        np.add.at(row, [hash(feature) % len(row) for feature in line_features], 1)
    return counts @ counts.T


def pairs_with_enough_trigrams(lines: list[str]) -> Iterator[tuple[str, str]]:
    """Yield candidate pairs, pruning those certain to fail the bounds in :func:`is_similar`."""
    lengths = np.array(list(map(len, lines)))
    for i, shared in enumerate(count_shared_features(list(map(trigrams, lines)))):
        max_length = np.maximum(lengths, lengths[i])
        max_edits = max_length // 5
        is_candidate = (abs(lengths - lengths[i]) <= max_edits) & (
            shared >= max_length - 2 - 3 * max_edits
        )
        yield from ((lines[j], lines[i]) for j in np.flatnonzero(is_candidate[:i]))


def pairs_with_common_phrases(lines: list[str]) -> Iterator[tuple[str, str]]:
    """Yield pairs of lines that share at least a quarter of their word bigrams.

    Intended for inputs where an all-pairs comparison is too expensive.
    """
    bigrams = [set(pairwise(["", *line.split(), ""])) for line in lines]
    sizes = np.array(list(map(len, bigrams)))
    for i, shared in enumerate(count_shared_features(bigrams)):
        min_shared = np.maximum(sizes, sizes[i]) / 4
        for j in np.flatnonzero((shared >= min_shared)[:i]):
            if len(bigrams[j] & bigrams[i]) >= min_shared[j]:
                yield lines[j], lines[i]


def deduplicate_lines(
    docs: list[tuple],
    distance: int = 64,
    find_candidate_pairs: Callable = pairs_with_enough_trigrams,
) -> list[tuple]:
    """Remove near-duplicate lines, keeping the first occurrence in each cluster.

    Only supports texts without combining marks, which ``re`` does not treat as word characters.
    The default Hamming distance prunes no pairs, so only edit similarity applies.
    """
    normalised = {
        (doc_id, line_no): " ".join(re.findall(r"[^\W_]+", line.lower()))
        for doc_id, text in sorted(docs)
        for line_no, line in enumerate(text.split("\n"))
    }
    first_positions = {
        line: position for position, line in reversed(normalised.items()) if line
    }
    fingerprints = {
        line: simhash_from_features(list(set(line.split()))) for line in first_positions
    }
    edges = (
        (first_positions[a], first_positions[b])
        for a, b in find_candidate_pairs(list(first_positions))
        if hamming_distance(fingerprints[a], fingerprints[b]) <= distance
        and is_similar(a, b)
    )
    retained = set(connected_components(first_positions.values(), edges).values())
    retained |= {position for position, line in normalised.items() if not line}
    return [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) in retained
            ),
        )
        for doc_id, text in sorted(docs)
    ]


@cache
def rank_encoding(name: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(tokenizer_path(name), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
