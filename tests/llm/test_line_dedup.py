import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import array_join, lit, lower, regexp_extract_all

from evenkeel.llm import line_dedup
from evenkeel.llm.edit_similarity import similar_pairs
from evenkeel.llm.line_dedup import LineDedupSettings, dedup_lines
from evenkeel.llm.line_fingerprints import line_blocks, line_sketches, normalise_lines
from evenkeel.llm.repeats import find_duplicate_hashes
from evenkeel.sources import workspace
from tests.llm import plain
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted_rows
from tests.support.plans import counted_rows


def test_keeps_one_line_per_component_matching_brute_force(scattered):
    rng = random.Random(2)
    chain = [random_text(1, 45)]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], step))
    variants = [replace_random_words(random_text(2, 45), seed) for seed in range(60)]
    # Permutations of the same words share a fingerprint, but only nearby rotations are similar.
    words = random_text(3, 24).split()
    rotations = [
        " ".join(words[shift:] + words[:shift]) for shift in (0, 1, 2, 3, 4, 12, 13, 18)
    ]
    lines = [
        *chain,
        *variants,
        *rotations,
        *(random_text(seed % 40, 8) for seed in range(60)),
        "",
        "* *",
    ]
    rng.shuffle(lines)
    docs = [(rng.getrandbits(40), "\n".join(lines[start::30])) for start in range(30)]

    expected = plain.deduplicate_lines(docs)
    assert expected != plain.deduplicate_lines(docs, distance=0)
    result_df = dedup_lines(
        frame(scattered, DOCS_SCHEMA, docs), settings=LineDedupSettings(tile_lines=4)
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected


def test_short_sample_documents_match_brute_force(spark, sample_dir):
    docs = [
        row
        for row in read_table_rows(sample_dir, "documents", "doc_id", "text")
        if len(row[1]) < 1300
    ]
    result_df = dedup_lines(frame(spark, DOCS_SCHEMA, docs))
    assert collect_sorted_rows(result_df, "doc_id", "text") == plain.deduplicate_lines(
        docs
    )


def test_full_sample_has_high_recall_and_no_false_positives(spark, sample_dir):
    def count_lines(docs):
        return Counter(
            (doc_id, line) for doc_id, text in docs for line in text.split("\n") if line
        )

    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    actual = count_lines(
        collect_sorted_rows(
            dedup_lines(frame(spark, DOCS_SCHEMA, docs)), "doc_id", "text"
        )
    )
    expected, exact_deduped = (
        count_lines(
            plain.deduplicate_lines(docs, distance, plain.pairs_with_common_phrases)
        )
        for distance in (64, -1)
    )
    assert expected <= actual
    assert (actual - expected).total() <= 0.05 * (exact_deduped - expected).total()


def test_removes_near_duplicates_with_distant_fingerprints(spark):
    cases = [(8, 1), (20, 1), (31, 2), (100, 8)] * 15
    docs = []
    for seed, (num_words, num_edits) in enumerate(cases):
        line = random_text(seed, num_words)
        docs.append((seed, f"{line}\n{replace_random_words(line, seed, num_edits)}"))

    expected = plain.deduplicate_lines(docs)
    assert sum("\n" in text for _, text in expected) < 5
    assert (
        sum("\n" in text for _, text in plain.deduplicate_lines(docs, distance=3)) > 45
    )
    assert (
        collect_sorted_rows(
            dedup_lines(frame(spark, DOCS_SCHEMA, docs)), "doc_id", "text"
        )
        == expected
    )


def test_similar_pairs_matches_full_edit_distance(spark):
    rng = random.Random(5)

    def make_variant(words):
        words = list(words)
        for _ in range(rng.randrange(1 + len(words) // 3)):
            index = rng.randrange(len(words) + 1)
            words[index : index + rng.randrange(2)] = rng.choices(
                ["a", "ab", "bé"], k=rng.randrange(2)
            )
        return " ".join(words)

    originals = (
        rng.choices(["a", "ab", "bé"], k=rng.randint(1, 50)) for _ in range(300)
    )
    pairs = [
        (i, 0, make_variant(words), make_variant(words))
        for i, words in enumerate(originals)
    ]
    expected = [
        (i, 0)
        for i, _, a, b in pairs
        if 5 * plain.edit_distance(a, b) <= max(len(a), len(b))
    ]
    assert 50 < len(expected) < 280
    result_df = similar_pairs(
        frame(spark, "a int, b int, text_a string, text_b string", pairs), 0.8
    )
    assert collect_sorted_rows(result_df) == expected


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, "Share this!\nonly here"),
        (1, "share  THIS\n\n---\nfirst\nFirst.\n---"),
        (2, "share this\r"),
        (3, None),
        (4, ""),
        (5, "listed twice\nfirst"),
        (5, "listed twice\nfirst"),
    ]
    docs_df = with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows)).selectExpr(
        "*", "'old' AS n_lines"
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == [
        (None, "only here", 2, [0]),
        (1, "share  THIS\n\n---\nfirst\n---", 6, [4]),
        (2, "", 1, [0]),
        (3, None, 0, []),
        (4, "", 1, []),
        (5, "listed twice", 2, [1]),
        (5, "listed twice", 2, [1]),
    ]


def test_very_long_lines_and_documents_are_not_truncated(spark):
    line = random_text(1, 80_000)
    # These lines are one edit apart, but single-word lines are only removed as exact duplicates.
    numbered_text = "\n".join(f"line{i % 20_000}" for i in range(40_000))
    hashed_text = "\n".join(
        plain.sha256(b"%d" % (i % 20_000))[:20] for i in range(40_000)
    )
    near_duplicate = f"one {replace_random_words(line, 1, edits=20)} more"
    result_df = dedup_lines(
        frame(
            spark,
            DOCS_SCHEMA,
            [(1, line), (2, near_duplicate), (3, hashed_text), (4, numbered_text)],
        )
    )
    first_halves = [
        (doc_id, text[: len(text) // 2])
        for doc_id, text in ((3, hashed_text), (4, numbered_text))
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, line),
        (2, ""),
        *first_halves,
    ]


@pytest.mark.parametrize("size", [1, 4, 5])
def test_lines_with_fewer_edits_than_blocks_share_a_block(spark, size):
    texts = []
    for num_words in range(size, 70):
        line = random_text(num_words, num_words)
        texts += [
            line,
            replace_random_words(line, num_words, edits=num_words // size - 1),
            random_text(-num_words - 99, num_words),
        ]
    block_rows = collect_sorted_rows(
        line_blocks(frame(spark, "place int, text string", enumerate(texts)), size)
    )
    blocks_by_variant = defaultdict(set)
    for _, variant, block in block_rows:
        blocks_by_variant[variant].add(block)
    block_sets = [
        blocks_by_variant[variant]
        for position, variant, _ in block_rows
        if position is not None
    ]
    assert all(
        line & edited
        for line, edited in zip(block_sets[::3], block_sets[1::3], strict=True)
    )
    unrelated_pairs = zip(block_sets[::3], block_sets[2::3], strict=True)
    assert size == 1 or not any(line & other for line, other in unrelated_pairs)


def test_removes_near_duplicates_with_typos(spark):
    rng = random.Random(4)

    def add_typos(line):
        chars = list(line)
        for index in rng.sample(range(len(line)), 3):
            chars[index] = rng.choice(["", "x", f"{line[index]}x"])
        return "".join(chars)

    docs = [
        (seed, f"{random_text(seed, 31)}\n{add_typos(random_text(seed, 31))}")
        for seed in range(200)
    ]
    removed = collect_sorted_rows(
        dedup_lines(frame(spark, DOCS_SCHEMA, docs)), "removed_lines"
    )
    assert removed.count(([1],)) >= 196


def test_verifies_few_pairs_for_shared_prefix_and_large_cluster(scattered, monkeypatch):
    pair_counts = []

    def spy_similar_pairs(pairs_df, min_similarity):
        pair_counts.append(pairs_df.count())
        return similar_pairs(pairs_df, min_similarity)

    monkeypatch.setattr(line_dedup, "similar_pairs", spy_similar_pairs)
    prefixed_lines = [
        f"{random_text(0, 15)} {random_text(seed, 16)}" for seed in range(1, 1001)
    ]
    near_duplicates = [
        replace_random_words(random_text(-5000, 40), seed) for seed in range(1000)
    ]
    docs_df = frame(scattered, DOCS_SCHEMA, enumerate(prefixed_lines + near_duplicates))
    result_df = dedup_lines(docs_df, settings=LineDedupSettings(tile_lines=100))
    assert [
        text for _, text in collect_sorted_rows(result_df, "doc_id", "text") if text
    ] == [*prefixed_lines, near_duplicates[0]]
    assert sum(pair_counts) < 5 * len(near_duplicates)


def test_verifies_few_pairs_when_large_cluster_shares_block_with_shorter_line(
    spark, monkeypatch
):
    pair_counts = []

    def spy_similar_pairs(pairs_df, min_similarity):
        pair_counts.append(pairs_df.count())
        return similar_pairs(pairs_df, min_similarity)

    monkeypatch.setattr(line_dedup, "similar_pairs", spy_similar_pairs)
    # The block's shortest line is not similar to the near-duplicates, so it connects none of them.
    near_duplicates = sorted(
        {replace_random_words(random_text(-5000, 40), seed) for seed in range(200)}
    )
    rows = [
        (i, i, text) for i, text in enumerate([random_text(1, 6), *near_duplicates])
    ]
    texts_df = frame(spark, "place int, variant bigint, text string", rows)
    members_df = texts_df.selectExpr("1L AS block", "variant")
    result = line_dedup._find_near_duplicate_variants(
        members_df, texts_df, LineDedupSettings()
    )
    assert collect_sorted_rows(result.rows) == [
        (position,) for position in range(2, len(rows))
    ]
    assert sum(pair_counts) < 5 * len(near_duplicates)


@pytest.mark.parametrize("bridged", [False, True])
def test_checks_all_cross_cluster_pairs_without_materializing_them(
    spark, monkeypatch, bridged
):
    stored_tables = []
    original_store = line_dedup.store

    def spy_store(*args):
        stored_tables.append(original_store(*args))
        return stored_tables[-1]

    monkeypatch.setattr(line_dedup, "store", spy_store)
    # Each step replaces eight more words, so only adjacent steps are similar.
    old_words = random_text(1, 40).split()
    new_words = random_text(2, 40).split()
    steps = [
        " ".join(new_words[:replaced] + old_words[replaced:])
        for replaced in (0, 8, 16, 24)
    ]
    lines = [
        replace_random_words(steps[end], seed) for end in (0, 3) for seed in range(100)
    ]
    lines += steps[1:3] if bridged else []
    docs_df = frame(spark, DOCS_SCHEMA, enumerate(lines))
    result_df = dedup_lines(docs_df, settings=LineDedupSettings(max_distance=256))
    retained_ids = [
        doc_id
        for doc_id, text in collect_sorted_rows(result_df, "doc_id", "text")
        if text
    ]
    assert retained_ids == ([0] if bridged else [0, 100])
    assert max(table.count for table in stored_tables) < 15 * len(lines)


def test_tiling_covers_all_cross_group_pairs_with_few_duplicates(
    scattered, monkeypatch
):
    pair_counts = []
    original_close_pairs = line_dedup._close_pairs

    def spy_close_pairs(candidates_df, settings):
        pair_counts.append(candidates_df.count())
        return original_close_pairs(candidates_df, settings)

    monkeypatch.setattr(line_dedup, "_close_pairs", spy_close_pairs)
    group_by_variant = {variant: max(variant // 2, -35) for variant in range(-100, 100)}
    line_ddl = (
        "line struct<length: int, variant: bigint, summary: struct<bits0: bigint>>"
    )
    members_df = scattered.createDataFrame(
        [
            (1, variant, (50, variant, (0,)), group)
            for variant, group in group_by_variant.items()
        ],
        f"block bigint, variant bigint, {line_ddl}, group bigint",
    )
    result = line_dedup._find_cross_group_pairs(
        members_df, LineDedupSettings(summary_bits=64, tile_lines=10)
    )
    expected = [
        (a, b)
        for a, b in combinations(group_by_variant, 2)
        if group_by_variant[a] != group_by_variant[b]
    ]
    assert collect_sorted_rows(result.rows) == expected
    assert sum(pair_counts) < 1.1 * len(expected)


def test_deduplicates_blocks_with_identical_members(scattered):
    variants_by_block = {
        1: [11, 22],
        2: [22, 11, 11],
        3: [11, 22, 47, 47],
        4: [47, 22, 11],
        5: [85, 85],
    }
    rows = [
        (block, variant)
        for block, variants in variants_by_block.items()
        for variant in variants
    ]
    members = line_dedup._find_shared_block_members(
        frame(scattered, "block bigint, variant bigint", rows)
    )
    assert collect_sorted_rows(members.rows) == [
        (1, 11),
        (1, 22),
        (3, 11),
        (3, 22),
        (3, 47),
    ]


def test_unique_blocks_are_not_shuffled_as_individual_rows(spark, tmp_path):
    num_lines, num_words = 100, 2000
    docs_df = frame(
        spark,
        DOCS_SCHEMA,
        [(seed, random_text(seed, num_words)) for seed in range(num_lines)],
    )
    with counted_rows(spark, tmp_path) as row_counts:
        removed = collect_sorted_rows(dedup_lines(docs_df), "removed_lines")
    assert removed == [([],)] * num_lines
    assert (
        row_counts["shuffled"]
        < 0.1 * num_lines * num_words / LineDedupSettings().block_words
    )


@pytest.mark.parametrize("bucket_hashes", [8, 256, 100_000])
def test_returns_each_duplicate_hash_once(scattered, bucket_hashes):
    rng = random.Random(6)
    counts = {
        rng.getrandbits(64) - 2**63: rng.choice([1, 1, 1, 2, 3, 30]) for _ in range(900)
    }
    counts |= {-(2**63): 2, 0: 5000, 2**63 - 1: 2}
    hashes = [(value,) for value in Counter(counts).elements()]
    rng.shuffle(hashes)
    table = workspace.store(frame(scattered, "hash bigint", hashes))
    expected = sorted((value,) for value, count in counts.items() if count > 1)
    assert (
        collect_sorted_rows(find_duplicate_hashes(table, "hash", bucket_hashes).rows)
        == expected
    )


def test_normalise_lines_extracts_words_in_any_script(spark):
    # Synthetic input: each code point below U+3100 next to spaces, plus a long mixed-script line.
    texts = [f" {c}a{c} {c}  b {c}{c}c {c} " for c in map(chr, range(0x3100))]
    texts += [*EDGE_CASE_TEXTS, "aя é語 " * 50_000]
    lines_df = frame(spark, "place int, text string", enumerate(texts))
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    expected_df = lines_df.withColumn("text", array_join(words, " ")).where(
        "text != ''"
    )
    assert collect_sorted_rows(
        normalise_lines(lines_df), "place", "text"
    ) == collect_sorted_rows(expected_df)


def test_sketch_is_bitwise_majority_of_distinct_word_hashes(spark):
    def bitwise_majority(hashes):
        return sum(
            1 << n
            for n in range(64)
            if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
        )

    rows = [
        (size, " ".join([random_text(size, size)] * 2))
        for size in [*range(1, 48), 3000]
    ]
    texts_df = frame(spark, "variant bigint, text string", rows)
    words_expr = "array_distinct(split(text, ' '))"
    hash_exprs = (
        f"transform({words_expr}, w -> xxhash64(xxhash64(w), {n})) AS v{n}"
        for n in range(4)
    )
    hash_rows = collect_sorted_rows(texts_df.selectExpr("variant", *hash_exprs))
    sketch_rows = collect_sorted_rows(
        line_sketches(texts_df, 4).select("variant", "summary.*")
    )
    assert [[bits % 2**64 for bits in sketch] for _, *sketch in sketch_rows] == [
        [bitwise_majority(hashes) for hashes in hash_arrays]
        for _, *hash_arrays in hash_rows
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="multiple of 64"):
        LineDedupSettings(summary_bits=100)
