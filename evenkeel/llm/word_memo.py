"""Tokenize each distinct word once and encode texts from the cached token ids.

A byte-level tokenizer never merges across its pre-tokenization boundaries. A text can therefore be
split at any guaranteed boundary and its parts encoded independently, producing the same token ids
as the full text. The boundaries detected here assume the standard pre-tokenization split pattern.
"""

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TextEncoder = Callable[[Sequence[str]], Sequence[Sequence[int]]]

MAX_CACHE_BYTES = 40 << 20

# Texts are encoded in chunks of about this many bytes to limit per-task memory.
_CHUNK_BYTES = 4 << 20
# Uncached words are concatenated in runs of up to this many to avoid one tokenizer call per word.
_RUN_WORDS = 128
_SLOT_BITS = 22
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def chunk_texts(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[pa.Array]:
    """Group consecutive whole texts into one or more chunks of about ``chunk_bytes`` each."""
    _, offsets = _get_string_buffers(texts)
    starts = [0, *np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes)) + 1]
    return [
        texts[start:end]
        for start, end in zip(starts, [*starts[1:], len(texts)], strict=True)
    ]


def encode_whole(encode: TextEncoder, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text without using the word cache."""
    batches = (
        chunk.to_numpy(zero_copy_only=False).tolist()
        for chunk in chunk_texts(texts, 1 << 16)
    )
    return pa.concat_arrays(
        [pa.array(encode(batch), _TOKEN_IDS_TYPE) for batch in batches]
    )


def pack_token_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    offsets = 4 * np.concatenate([[0], lengths.cumsum(dtype=np.int64)])
    data = ids.flatten().to_numpy().astype("<i4", copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())


class WordTokenCache:
    """Caches up to ``max_bytes`` of words and token ids. ``token_bytes`` is each token's length."""

    def __init__(
        self,
        encode: TextEncoder,
        token_bytes: np.ndarray,
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode = encode
        self._token_bytes = token_bytes
        self._max_bytes = max_bytes
        # Direct-mapped hash table: each slot holds the index of the last word inserted there.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([[]], _TOKEN_IDS_TYPE)
        self._factors = np.random.default_rng(0).integers(
            1 << 32, size=256, dtype=np.uint32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text in a chunk. Texts must not be null."""
        data, text_offsets = _get_string_buffers(texts)
        is_boundary = np.append(_find_word_starts(data), True)
        # Ignore a boundary at a text's last byte, where the lookahead crossed into the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = _strings_from_buffers(data, word_offsets).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        self._make_room()
        slots = self._slots_of(words)
        cache_indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        misses = words.filter(is_miss)

        cache_indices[is_miss] = len(self._words) + np.arange(len(misses))
        self._slots[slots[is_miss]] = cache_indices[is_miss]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(misses)])
        # The allocator would otherwise retain every previous copy of the growing cache.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _make_room(self) -> None:
        """Evict the newest entries until the cache fits, as frequent words tend to appear first."""
        while (
            self._words.nbytes + self._ids.nbytes > self._max_bytes
            and len(self._words) > 1
        ):
            new_size = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]
            self._slots[self._slots >= new_size] = 0

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = _get_string_buffers(words)
        positions = np.arange(len(data), dtype=np.int32) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        hashes = np.add.reduceat(
            data * self._factors[positions & 255], offsets[:-1], dtype=np.uint32
        )
        return hashes >> 32 - _SLOT_BITS

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = _get_string_buffers(words)
        starts = byte_offsets[:-1]
        can_concat = (
            _find_word_starts(data)[starts]
            & (data[starts] == 32)
            & (np.diff(byte_offsets) > 1)
        )
        can_concat[::_RUN_WORDS] = False
        runs = _strings_from_buffers(data, np.append(starts[~can_concat], len(data)))

        ids = encode_whole(self._encode, runs).flatten()
        token_ends = self._token_bytes[ids.to_numpy()].cumsum()
        token_offsets = np.searchsorted(token_ends, byte_offsets, side="right")
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes where the standard split pattern is guaranteed to split.

    Only ASCII is considered. The boundaries are: a space or line feed after a visible character, a
    comma or full stop after a letter, a space before a letter, and the byte after a lone line feed.
    """
    is_visible = data - 33 < 94
    is_letter = (data | 32) - 97 < 26
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    is_start = np.zeros(len(data), bool)
    is_start[1:] = is_visible[:-1] & (is_space | is_line_feed)[1:]
    is_start[1:] |= is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_start[:-1] |= is_space[:-1] & is_letter[1:]
    is_start[2:] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    return is_start


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and the string offsets within it."""
    _, offsets_buffer, data = (strings := strings.cast(pa.string())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
