"""Batch a task's texts into shards, and tokenize each shard into dictionary-encoded terms."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

# Approximate text size per shard. Building a shard takes about 15 times as much memory.
SHARD_BYTES = 6 << 20


@dataclass(frozen=True)
class TermOccurrences:
    """Parallel arrays with the text index and the ``vocabulary`` index of each term occurrence."""

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray


def split_terms(texts: pa.Array, translation: bytes | None = None) -> TermOccurrences:
    """Split texts on ASCII whitespace, after applying the byte ``translation`` table if given."""
    if translation:
        validity, offsets, data = texts.buffers()
        buffers = [
            validity,
            offsets,
            pa.py_buffer(data.to_pybytes().translate(translation)),
        ]
        texts = pa.Array.from_buffers(
            texts.type, len(texts), buffers, offset=texts.offset
        )
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_term = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_term).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_term)
    return TermOccurrences(
        encoded.dictionary, text_indices.to_numpy(), encoded.indices.to_numpy()
    )


def build_csr_matrix(
    row_ids: np.ndarray, column_ids: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count (row, column) pairs into a CSR matrix and return its offsets, indices and counts."""
    cells, counts = np.unique(
        row_ids.astype(np.int64) << 32 | column_ids, return_counts=True
    )
    offsets = np.searchsorted(cells, np.arange(num_rows + 1) << 32)
    return offsets.astype(np.int32), cells.astype(np.int32), counts.astype(np.int32)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` each. A row is never split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(1, len(batch) * target_bytes // (4 * batch.nbytes + 1))
        for start in range(0, len(batch), rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Like :func:`rebatch`, but pair each batch with a shard id that is unique across tasks."""
    return enumerate(
        rebatch(batches, target_bytes), TaskContext.get().partitionId() << 32
    )


def as_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap the values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)
