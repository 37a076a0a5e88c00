"""Vectorised hashing of word and character n-grams for batches of texts, using NumPy."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

# Approximate chunk size in characters, which bounds memory use per task. Longer texts continue in
# the next chunk, and ``PartialWord`` and ``TailBuffer`` carry their n-grams across the boundary.
SLAB_CHARS = 1 << 17

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Items:
    """Parallel arrays of character, word or n-gram ``values`` and their text indices, ``rows``."""

    rows: np.ndarray
    values: np.ndarray

    def where(self, selector: np.ndarray) -> "Items":
        return Items(self.rows[selector], self.values[selector])

    def buckets(self, num_bits: int) -> "Items":
        """Hash the values to bucket indices of ``num_bits`` bits (at most 32)."""
        return Items(
            self.rows,
            (_mix_hash_bits(self.values) >> np.uint64(64 - num_bits)).astype(np.uint32),
        )


@dataclass
class PartialWord:
    """The running length, word hash and stem hashes of a word split by a chunk boundary."""

    length: int = 0
    hashes: list[np.uint64] = field(default_factory=list)


class TailBuffer:
    """Buffers the last ``size`` items so that n-grams can span chunk boundaries."""

    def __init__(self, size: int) -> None:
        self._size = size
        self._kept: list[Items] = []

    def before(self, items: Items) -> Items:
        """Return ``items`` with the buffered items prepended, and buffer the new tail."""
        combined = merged([*self._kept, items])
        count = len(combined.rows)
        self._kept = [combined.where(np.arange(max(count - self._size, 0), count))]
        return combined


def iter_character_chunks(texts: Iterable[str]) -> Iterator[Items]:
    """Yield the texts' code points in chunks, padding each text with a space on both sides."""
    rows, segments, size = [], [], 0
    for row, text in enumerate(texts):
        for segment in _split_padded_text(text):
            rows.append(row)
            segments.append(segment)
            size += len(segment)
            if size >= SLAB_CHARS // 2:
                yield _build_chunk(rows, segments)
                rows, segments, size = [], [], 0
    if rows:
        yield _build_chunk(rows, segments)


def is_non_whitespace(chunk: Items) -> np.ndarray:
    return ~np.strings.isspace(chunk.values.view("<U1"))


def is_alphanumeric(chunk: Items) -> np.ndarray:
    return np.strings.isalnum(chunk.values.view("<U1"))


def words(
    chunk: Items,
    word_mask: np.ndarray,
    stem_lengths: Sequence[int] = (),
    open_word: PartialWord | None = None,
) -> list[Items]:
    """Return the word hashes, followed by the stem hashes for each of ``stem_lengths``.

    A word is a run of characters selected by ``word_mask``, and a stem is a fixed-length prefix of
    a longer word. Words are emitted in the chunk where they end, so successive chunks must share
    the same ``open_word``.
    """
    open_word = open_word or PartialWord()
    boundaries = np.flatnonzero(
        np.diff(word_mask, prepend=open_word.length > 0, append=False)
    )
    starts, ends = (
        (np.append(0, boundaries) if open_word.length else boundaries).reshape(-1, 2).T
    )
    lengths = ends - starts
    carried_lengths = np.zeros_like(starts)
    carried_lengths[:1] = open_word.length
    packed_starts = lengths.cumsum() - lengths
    char_offsets = np.arange(lengths.sum()) - np.repeat(
        packed_starts - carried_lengths, lengths
    )
    char_hashes = _mix_hash_bits(
        (char_offsets << 21 | chunk.values[word_mask]).view(np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), char_hashes.cumsum()])

    span_lengths = [
        lengths,
        *((size - carried_lengths).clip(0, lengths) for size in stem_lengths),
    ]
    hashes = [
        prefix_sums[packed_starts + length] - prefix_sums[packed_starts]
        for length in span_lengths
    ]
    for values, partial_hash in zip(hashes, open_word.hashes, strict=False):
        values[:1] += partial_hash

    rows = chunk.rows[starts]
    total_lengths = carried_lengths + lengths
    is_complete = ends < len(word_mask)
    open_word.length = total_lengths[-1] if word_mask[-1] else 0
    open_word.hashes = [values[-1] for values in hashes] if word_mask[-1] else []
    stems = (
        Items(rows, ~values).where(is_complete & (total_lengths > size))
        for size, values in zip(stem_lengths, hashes[1:], strict=True)
    )
    return [Items(rows, hashes[0]).where(is_complete), *stems]


def hash_skip_bigrams(words: Items, skip: int = 0) -> Items:
    """Hash each pair of words in the same text that are separated by ``skip`` words."""
    distance = skip + 1
    hashes = (
        _mix_hash_bits(words.values[:-distance] + np.uint64(distance))
        + words.values[distance:]
    )
    return Items(words.rows[distance:], hashes).where(
        words.rows[distance:] == words.rows[:-distance]
    )


def hash_subwords(
    chunk: Items, word_mask: np.ndarray, lengths: range, overlap: int = 0
) -> Iterator[Items]:
    """Yield hashed character n-grams (n >= 3), allowing non-word characters only at either end.

    N-grams within the first ``overlap`` characters belong to the previous chunk and are skipped.
    """
    code_points = np.where(word_mask, chunk.values, ord(" ")).astype(np.uint64)
    hashes = code_points[:-1] * _GOLDEN_RATIO_64 + code_points[1:]
    is_valid = np.ones(len(code_points) - 1, bool)
    for length in range(3, lengths.stop):
        hashes = hashes[:-1] * _GOLDEN_RATIO_64 + code_points[length - 1 :]
        is_valid = is_valid[:-1] & word_mask[length - 2 : -1]
        if length in lengths:
            start = max(overlap - length + 1, 0)
            yield Items(chunk.rows[start + length - 1 :], hashes[start:]).where(
                is_valid[start:]
            )


def group_buckets_by_text(
    chunks: Iterable[Items], num_texts: int
) -> Iterator[np.ndarray]:
    """Regroup per-chunk ``Items`` into one bucket array for each of ``num_texts`` texts, in order."""
    row, parts = 0, []
    for chunk in chunks:
        order = np.argsort(chunk.rows, kind="stable")
        unique_rows, starts = np.unique(chunk.rows[order], return_index=True)
        for next_row, values in zip(
            unique_rows, np.split(chunk.values[order], starts)[1:], strict=True
        ):
            while row < next_row:
                yield joined(parts)
                row, parts = row + 1, []
            parts.append(values)
    for _ in range(row, num_texts):
        yield joined(parts)
        parts = []


def merged(parts: Iterable[Items]) -> Items:
    rows, values = zip(*((part.rows, part.values) for part in parts), strict=True)
    return Items(np.concatenate(rows), np.concatenate(values))


def joined(parts: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint32), *parts])


def _split_padded_text(text: str) -> Iterator[str]:
    for start in range(0, max(len(text), 1), SLAB_CHARS):
        end = start + SLAB_CHARS
        yield " " * (start == 0) + text[start:end] + " " * (end >= len(text))


def _build_chunk(rows: list[int], segments: list[str]) -> Items:
    code_points = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4")
    return Items(
        np.repeat(np.array(rows, np.int32), [len(segment) for segment in segments]),
        code_points,
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    values *= _GOLDEN_RATIO_64
    return values
