"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair whose concatenation has the highest score. Mapping each byte
to a distinct character, scoring each token by its negative rank and disabling normalization makes
this equivalent to byte-level BPE. Each match of the split pattern is encoded separately, and there
are no special tokens. Decoding maps the characters of the pieces back to bytes.

Rows are processed independently without a shuffle, so duplicate rows get identical results and
empty input gives empty output. Nulls are treated as empty, and output columns overwrite existing
columns of the same name.
"""

import base64
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from evenkeel.llm.rows import pack_row, valid_utf8_or_empty, unpack_row
from evenkeel.llm.word_memo import (
    WordTokenCache,
    encode_whole,
    pack_token_ids,
    chunk_texts,
)
from evenkeel.llm.workers import cache_per_worker, use_small_batches

# Standard byte-level BPE pre-tokenizer: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Visible ASCII maps to itself. Other bytes map to letters that SentencePiece does not modify.
_TO_CHARACTER = {byte: byte if 33 <= byte < 127 else 256 + byte for byte in range(256)}
_TO_BYTE = {character: byte for byte, character in _TO_CHARACTER.items()}
# SentencePiece requires an unknown piece. No byte maps to this character, so it is never emitted.
_UNKNOWN_PIECE = "\N{DOUBLE QUESTION MARK}"
# Enum values from SentencePiece's model format.
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2
# Bound worker memory by limiting the word cache size and the amount of text encoded at a time.
_CACHE_BYTES = 8 << 20
_CHUNK_BYTES = 1 << 20


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize each text without truncation and add a ``token_ids`` column."""
    get_codec = _shared_codec(docs, ranks_file, pattern)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return get_codec().encode_batches(batches)

    return docs.withColumn("token_ids", encode(valid_utf8_or_empty(text_column)))


def decode_documents(
    docs: DataFrame, ranks_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column. Out-of-vocabulary IDs raise an error."""
    get_codec = _shared_codec(docs, ranks_file, SPLIT_PATTERN)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return docs.withColumn("decoded", decode(coalesce(col(ids_column), array())))


def round_trip(
    docs: DataFrame,
    ranks_file: str,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode and decode in a single pass, adding ``token_ids``, ``id_bytes`` and ``decoded``.

    ``id_bytes`` holds the token IDs as little-endian unsigned 32-bit integers.
    """
    get_codec = _shared_codec(docs, ranks_file, pattern)
    output_columns = ["token_ids", "id_bytes", "decoded"]

    @arrow_udf("struct<token_ids: array<int>, id_bytes: binary, decoded: binary>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in get_codec().encode_batches(batches):
            yield pa.StructArray.from_arrays(
                [ids, pack_token_ids(ids), get_codec().decode(ids)], output_columns
            )

    packed = pack_row(docs, coded=encode_and_decode(valid_utf8_or_empty(text_column)))
    return unpack_row(packed.select("row", "coded.*"), *output_columns)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line has a Base64-encoded token and its rank, which is also its ID."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError(
            f"the ranks in {path} do not run from 0 without gaps or repeats"
        )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def build_sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Build a serialized ``ModelProto`` whose piece IDs equal the token ranks."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_proto_field(
            1,
            _encode_proto_field(1, text.encode())
            + _encode_proto_field(2, score)
            + _encode_proto_field(3, piece_type),
        )

    tokens = sorted(ranks, key=ranks.__getitem__)
    pieces = [
        encode_piece(_bytes_to_characters(token), -float(ranks[token]), _NORMAL)
        for token in tokens
    ]
    trainer_spec = _encode_proto_field(3, _BPE)
    # Fields 3 to 5 disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normalizer_spec = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    unknown_piece = encode_piece(_UNKNOWN_PIECE, 0.0, _UNKNOWN)
    return b"".join(
        [
            *pieces,
            unknown_piece,
            _encode_proto_field(2, trainer_spec),
            _encode_proto_field(3, normalizer_spec),
        ]
    )


class ByteBpe:
    """Byte-level BPE codec for a task's Arrow batches."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._splitter = Split(Regex(pattern), "removed", invert=True)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._whole = {piece: [rank] for rank, piece in enumerate(pieces)}
        self._tokens = pa.array(
            [piece.translate(_TO_BYTE).encode("latin-1") for piece in pieces]
        )
        token_lengths = pc.binary_length(self._tokens).to_numpy()
        is_default_pattern = pattern == SPLIT_PATTERN
        self._memo = (
            WordTokenCache(self._encode, token_lengths, _CACHE_BYTES)
            if is_default_pattern
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._memo.encode(texts)
            if self._memo
            else encode_whole(self._encode, texts)
        )

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        return (
            self.encode(texts)
            for batch in batches
            for texts in chunk_texts(batch, _CHUNK_BYTES)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._tokens.take(ids.values).fill_null(b"")
        )
        return pc.binary_join(tokens, b"")

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        matches_per_text = [self._splitter.pre_tokenize_str(text) for text in texts]
        pre_tokens = [
            _bytes_to_characters(text.encode())
            for matches in matches_per_text
            for text, _ in matches
        ]
        # A pre-token in the vocabulary maps to a single ID, even if no merge sequence produces it.
        ids = map(
            self._whole.get,
            pre_tokens,
            self._processor.encode(pre_tokens, num_threads=1),
        )
        return [
            list(chain.from_iterable(islice(ids, len(matches))))
            for matches in matches_per_text
        ]


def _shared_codec(
    df: DataFrame, ranks_file: str, pattern: str
) -> Callable[[], ByteBpe]:
    use_small_batches(df.sparkSession)
    model = build_sentencepiece_model(read_ranks(ranks_file))
    return cache_per_worker(df.sparkSession, partial(ByteBpe, model, pattern))


def _bytes_to_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTER)


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
