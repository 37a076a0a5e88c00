import base64
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm import bpe, token_store
from evenkeel.llm.word_memo import WordTokenCache, tokenizer_path
from tests.llm import plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted_rows

RANKS = "byte_bpe_multi_50k.tiktoken"
JSON = "byte_bpe_50k.json"
FRAGMENTS = [*"  \n\n\t\r,.'sA1é\xa0\u2003\x1c!", "'ll", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
)


@cache
def codec(name: str, pattern: str = bpe.SPLIT_PATTERN) -> bpe.ByteBpe:
    return bpe.ByteBpe(
        bpe.build_sentencepiece_model(bpe.read_ranks(tokenizer_path(name))), pattern
    )


@cache
def encoder(name: str) -> token_store.Encoder:
    return token_store.load_tokenizer(Path(tokenizer_path(name)).read_text("utf-8"))


@pytest.mark.parametrize(
    ("name", "pattern"),
    [(RANKS, bpe.SPLIT_PATTERN), ("byte_bpe_50k.tiktoken", r"\p{L}+ \p{L}+|[^,]")],
)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS)
def test_sentencepiece_model_matches_tiktoken(name, pattern, texts):
    encoding = plain.rank_encoding(name, pattern)
    ids = codec(name, pattern).encode(pa.array(["cut off", *texts])[1:])
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    decoded = codec(name, pattern).decode(ids[1:]).to_pylist()
    assert decoded == [
        encoding.decode_bytes(token_ids) for token_ids in ids[1:].to_pylist()
    ]


@pytest.mark.parametrize("name", [JSON, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    ids = encoder(name)(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [plain.reference_token_ids(name, text) for text in texts]


def test_full_cache_evicts_words_without_changing_output():
    cache_misses = []

    def encode(segments):
        cache_misses.extend(word for segment in segments for word in segment.split())
        return [list(segment.encode()) for segment in segments]

    small_cache = WordTokenCache(encode, np.ones(256, int), max_bytes=2000)
    for seed in range(6):
        text = " often" * 9 + " " + random_text(seed % 3, 200)
        assert small_cache.encode(pa.array([text])).to_pylist() == [list(text.encode())]
    assert cache_misses.count("often") == 1
    assert len(cache_misses) > 1.5 * len(set(cache_misses))


def test_documents_are_encoded_and_decoded_row_by_row(spark):
    rows = [(None, None), *enumerate(EDGE_CASE_TEXTS), (99, "again"), (99, "again")]
    docs_df = with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows)).selectExpr(
        "*", "0 AS token_ids"
    )
    ids = [plain.rank_encoding(RANKS).encode_ordinary(text or "") for _, text in rows]
    expected = [
        (doc_id, token_ids, (text or "").encode())
        for (doc_id, text), token_ids in zip(rows, ids, strict=True)
    ]

    path = tokenizer_path(RANKS)
    two_step_df = bpe.decode_documents(bpe.encode_documents(docs_df, path), path)
    for result_df in (two_step_df, bpe.round_trip(docs_df, path)):
        assert (
            collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == expected
        )
    nulls_df = frame(spark, "token_ids array<int>", [(None,), ([None],)])
    assert collect_sorted_rows(bpe.decode_documents(nulls_df, path), "decoded") == [
        (b"",),
        (b"",),
    ]


def test_handles_token_unreachable_by_merges_and_rejects_invalid_rank_files(tmp_path):
    def write_ranks_file(tokens, start_rank=0):
        lines = (
            f"{base64.b64encode(t).decode()} {rank}\n"
            for rank, t in enumerate(tokens, start_rank)
        )
        (tmp_path / "ranks").write_text("".join(lines))
        return str(tmp_path / "ranks")

    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokenizer = bpe.ByteBpe(
        bpe.build_sentencepiece_model(
            bpe.read_ranks(write_ranks_file([*byte_tokens, b"xyz"]))
        )
    )
    assert tokenizer.encode(pa.array(["xyz", "xyzz"])).to_pylist() == [
        [256],
        list(b"xyzz"),
    ]
    with pytest.raises(ValueError, match="single byte"):
        bpe.read_ranks(write_ranks_file(byte_tokens[1:]))
    with pytest.raises(ValueError, match="without gaps"):
        bpe.read_ranks(write_ranks_file(byte_tokens, start_rank=1))


@pytest.mark.parametrize(
    ("id_encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_is_sorted_and_supports_partial_reads(
    scattered, tmp_path, id_encoding, stored_as
):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *(random_text(seed % 7, 90) for seed in range(900)),
    ]
    rows = [*enumerate(texts), (2000, "twice"), (2000, "twice"), (None, "last")]
    layout = token_store.StoreLayout(
        id_encoding, row_group_bytes=32 << 10, page_rows=16
    )
    docs_df = with_conflicting_columns(frame(scattered, DOCS_SCHEMA, rows[::-1]))
    path = str(tmp_path)
    token_store.write_token_store(docs_df, path, tokenizer_path(JSON), 2, layout)

    ids = [[*plain.reference_token_ids(JSON, text), 2] for _, text in rows]
    offsets = accumulate(map(len, ids[:-1]), initial=0)
    expected = [
        (offset, row[0], len(token_ids), token_ids)
        for offset, row, token_ids in zip(offsets, rows, ids, strict=True)
    ]
    stored_df = token_store.read_token_store(scattered, path)
    assert (
        collect_sorted_rows(stored_df, "start", "doc_id", "n_tokens", "token_ids")
        == expected
    )

    stream = list(chain.from_iterable(ids))
    for start, stop in [
        (0, 1),
        (5000, 120_000),
        (len(stream) - 3, 10**12),
        (7, 7),
        (10**9, 10**10),
    ]:
        chunks = collect_sorted_rows(
            token_store.read_token_range(scattered, path, start, stop),
            "start",
            "token_ids",
        )
        assert [token for _, chunk in chunks for token in chunk] == stream[start:stop]

    files = [pq.ParquetFile(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == [row[0] for row in rows]
    assert len(files) > 1 and files[1].num_row_groups > 1
    column = files[1].metadata.row_group(0).column(4)
    assert stored_as in column.encodings and column.has_offset_index
    assert files[1].metadata.row_group(0).column(0).has_column_index

    lookup_df = stored_df.where("doc_id = 5").select("start")
    plan = lookup_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,5)" in plan and "token_ids" not in plan
