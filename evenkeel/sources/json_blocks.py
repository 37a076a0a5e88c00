"""Read files in blocks and summarize each block's JSON structure independently of earlier blocks.

A block ends at a comma, so it never splits a multi-byte character or an escape sequence. That comma
may be inside a string, so each block is summarized twice: once assuming it starts ``outside`` a
string, and once assuming it starts ``inside`` one.

A summary records how the ``whole`` block changes the stack of open brackets: how many it ``closed``
and which it ``opened`` without closing. It also gives a candidate split point, ``cut``, the byte
offset of the first comma at the lowest depth, and the stack delta of the ``head`` before that comma.
"""

import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from evenkeel.functions.json_text import key_pattern

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stack symbol for the opening bracket of an array under the target key.
KEYED_ARRAY = "K"

_STACK_DELTA_TYPE = pa.struct({"closed": pa.int32(), "opened": pa.string()})
_STRUCTURE_SUMMARY_TYPE = pa.struct(
    {"whole": _STACK_DELTA_TYPE, "cut": pa.int32(), "head": _STACK_DELTA_TYPE}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "range_start": pa.int64(),
        "number": pa.int64(),
        "content": pa.binary(),
        "size": pa.int64(),
        "quotes": pa.int64(),
        "outside": _STRUCTURE_SUMMARY_TYPE,
        "inside": _STRUCTURE_SUMMARY_TYPE,
    }
)

_IS_STRUCTURAL_BYTE = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTA = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])


def read_blocks(fragments: DataFrame, key: str, block_bytes: int) -> DataFrame:
    """Concatenate the rows of a text scan with ``lineSep=","`` into blocks, without a shuffle.

    ``range_start`` and ``number`` order the blocks within a file, and ``file_id`` is a hash of its
    path. A file's last block also gets a trailing comma, which is not in the source file.
    """
    source_columns = xxhash64("_metadata.file_path"), "_metadata.file_block_start"
    input_df = fragments.select(*source_columns, col("value").cast("binary")).toDF(
        "file", "range", "piece"
    )
    after_key = re.compile(rf"{key_pattern(key)}\s*:\s*\Z".encode())
    build_blocks = partial(_build_blocks, after_key=after_key, block_bytes=block_bytes)
    return input_df.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA))


def _build_blocks(
    batches: Iterator[pa.RecordBatch], after_key: re.Pattern, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_numbers = count()
    for batch in batches:
        file_ids, range_starts, fragments = batch.columns
        size_buckets = (
            np.cumsum(pc.binary_length(fragments).to_numpy() + 1) // block_bytes
        )
        is_boundary = np.diff(
            [file_ids.to_numpy(), range_starts.to_numpy(), size_buckets]
        ).any(axis=0)
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            block_fragments = pa.ListArray.from_arrays([start, end], fragments)
            content = (
                pc.binary_join(block_fragments, pa.scalar(b",", fragments.type))[
                    0
                ].as_py()
                + b","
            )
            block_key = (
                file_ids[start].as_py(),
                range_starts[start].as_py(),
                next(block_numbers),
            )
            row = (
                *block_key,
                content,
                len(content),
                *_summarize_block(content, after_key),
            )
            yield pa.record_batch([[value] for value in row], _BLOCK_SCHEMA)


def _summarize_block(content: bytes, after_key: re.Pattern) -> tuple[int, dict, dict]:
    """Return the block's unescaped quote count and its ``outside`` and ``inside`` summaries."""
    text = content.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(np.frombuffer(text.translate(_IS_STRUCTURAL_BYTE), bool))
    is_quote = np.frombuffer(text, np.uint8)[offsets] == ord('"')
    after_odd_quotes = np.logical_xor.accumulate(is_quote)
    outside = _summarize_structure(
        text, offsets[~is_quote & ~after_odd_quotes], after_key
    )
    inside = _summarize_structure(
        text, offsets[~is_quote & after_odd_quotes], after_key
    )
    return int(is_quote.sum()), outside, inside


def _summarize_structure(
    text: bytes, offsets: np.ndarray, after_key: re.Pattern
) -> dict:
    """Build a structure summary from the ``offsets`` of the brackets and commas outside strings."""
    depth_deltas = _DEPTH_DELTA[np.frombuffer(text, np.uint8)[offsets]]
    depths = depth_deltas.cumsum()

    def get_stack_symbol(offset: int) -> str:
        is_keyed = text[offset] == ord("[") and after_key.search(
            text, text.rfind(b",", 0, offset) + 1, offset
        )
        return KEYED_ARRAY if is_keyed else chr(text[offset])

    def compute_stack_delta(end: int) -> dict:
        suffix_min_depths = np.minimum.accumulate(depths[:end][::-1])[::-1]
        unclosed = offsets[:end][
            (depth_deltas[:end] > 0) & (depths[:end] == suffix_min_depths)
        ]
        return {
            "closed": -depths[:end].min(initial=0),
            "opened": "".join(map(get_stack_symbol, unclosed)),
        }

    summary = {"whole": compute_stack_delta(len(offsets))}
    comma_indexes = np.flatnonzero(depth_deltas == 0)
    if len(comma_indexes):
        split_index = comma_indexes[depths[comma_indexes].argmin()]
        summary |= {
            "cut": offsets[split_index],
            "head": compute_stack_delta(split_index),
        }
    return summary
