"""Remove exact and near-duplicate lines from a corpus using only DataFrame functions.

Two lines are *candidates* if their SimHash fingerprints share a pigeonhole block and their sketches
are within a small Hamming distance (see ``line_fingerprints``). Candidates match if their
normalised texts are similar by edit distance. Each connected component of matches is a *group*, and
only its first occurrence, by id and then line number, is kept. Whether two lines match is
independent of the rest of the corpus.

Each line is normalised once, and identical lines are collapsed into one *variant* before the
search. Texts are compared only for pairs that pass the sketch filter.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from evenkeel.llm.bloom import BloomFilter
from evenkeel.llm.edit_similarity import allowed_edits, are_similar, similar_pairs
from evenkeel.llm.line_fingerprints import (
    hamming_distance,
    line_sketches,
    normalise_lines,
    variant_blocks,
)
from evenkeel.llm.repeats import find_duplicate_hashes
from evenkeel.llm.rows import row_key, pack_row, unpack_row
from evenkeel.operators.components import connected_components, with_component
from evenkeel.operators.filters import with_pushdown_barrier, filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.unions import union_all
from evenkeel.sources.workspace import (
    LARGE_ROW_PARQUET_OPTIONS,
    MaterializedTable,
    store,
)

# Dictionary encoding does not compress hashes.
_HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": False}
# A block is hot if it has more than this many cross-group pairs per line.
_CANDIDATE_PAIRS_PER_LINE = 4
# Approximate cumulative number of pairs compared between two groups at each pass boundary.
_PASS_BOUNDARIES = (0, 16, 512, inf)
# Each line carries up to this many of its lowest block keys, to detect pairs that also occur in an
# earlier block.
_MAX_EARLIER_BLOCKS = 16
# Texts cost far more to compare than sketches, so their tile width is divided by this factor.
_TEXT_TILE_DIVISOR = 8


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for near-duplicate line detection.

    Shorter blocks and a larger ``max_distance`` improve recall but produce more pairs to verify.
    The Hamming distance is about 52 of 256 bits when a fifth of the words differ, and about 85 when
    half do. ``tile_lines`` only controls how hot blocks are partitioned and does not affect results.
    """

    min_similarity: float = 0.8
    block_words: int = 4
    summary_bits: int = 256
    max_distance: int = 60
    tile_lines: int = 1024

    def __post_init__(self) -> None:
        if (
            not 1 <= self.block_words <= 8
            or self.summary_bits < 64
            or self.summary_bits % 64
        ):
            raise ValueError(
                "a block takes 1 to 8 words, and a summary a multiple of 64 bits"
            )

    def are_close(self, line: Column, other: Column) -> Column:
        """Check whether two lines pass the length and Hamming distance prefilter."""
        lengths = line["length"], other["length"]
        lengths_compatible = F.abs(lengths[0] - lengths[1]) <= allowed_edits(
            *lengths, self.min_similarity
        )
        distance = hamming_distance(
            line["summary"], other["summary"], self.summary_bits // 64
        )
        return lengths_compatible & (distance <= self.max_distance)


def dedup_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: LineDedupSettings = LineDedupSettings(),
) -> DataFrame:
    """Return every input row with duplicate lines removed from its text.

    Adds or replaces ``n_lines`` (the original line count) and ``removed_lines`` (zero-based line
    numbers). Texts are split on line feeds, and lines without words are always kept. A null text
    stays null and has no lines, and a text with all lines removed becomes empty. Null ids sort
    last. Rows with the same id and text are treated as one document and get the same result.
    Empty input produces an empty result.

    A line of at most one block is removed only if its words match exactly. Long lines and texts are
    never truncated. Comparing long, dissimilar candidates, such as the same words in a different
    order, takes time proportional to the product of their lengths.
    """
    document_key = row_key(id_column, text_column)
    corpus = docs.select(document_key.alias("document"), col(text_column).alias("text"))

    lines = store(normalise_lines(_explode_lines(corpus)), LARGE_ROW_PARQUET_OPTIONS)
    counts = lines.rows.groupBy("variant").count()
    duplicate_variants = store(
        counts.where(col("count") > 1).select("variant"), _HASH_WRITE_OPTIONS
    )
    possible_duplicates, unique_lines = BloomFilter.of(
        duplicate_variants, "variant"
    ).split(lines.rows, "variant")
    first_occurrence_aggs = F.min("place").alias("place"), first("text").alias("text")
    deduplicated = store(
        possible_duplicates.groupBy("variant").agg(*first_occurrence_aggs),
        LARGE_ROW_PARQUET_OPTIONS,
    )
    first_positions = deduplicated.rows.select("variant", col("place").alias("first"))
    exact_duplicates = store(
        _duplicate_positions(
            join_lookup(possible_duplicates, first_positions, ["variant"])
        )
    )

    variants = unique_lines.unionByName(deduplicated.rows)
    block_members = _find_shared_block_members(
        variant_blocks(variants, settings.block_words)
    )
    candidate_ids = store(
        block_members.rows.select("variant").distinct(), _HASH_WRITE_OPTIONS
    )
    possible_candidates, _ = BloomFilter.of(candidate_ids, "variant").split(
        variants, "variant"
    )
    texts = store(possible_candidates, LARGE_ROW_PARQUET_OPTIONS)
    _discard_tables(lines, duplicate_variants, deduplicated, candidate_ids)

    near_duplicates = _find_near_duplicate_variants(
        block_members.rows, texts.rows, settings
    )
    removals = store(
        exact_duplicates.rows.union(near_duplicates.rows)
        .groupBy(col("place.document").alias("document"))
        .agg(sort_array(collect_set("place.pos")).alias("removed_lines"))
    )
    _discard_tables(exact_duplicates, block_members, texts, near_duplicates)
    return _remove_lines(
        pack_row(docs, document=document_key), removals.rows, text_column
    )


def _explode_lines(corpus: DataFrame) -> DataFrame:
    keyed_docs = with_pushdown_barrier(corpus, document=col("document"))
    lines = keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("pos", "text")
    )
    return lines.select(struct("document", "pos").alias("place"), "text")


def _discard_tables(*tables: MaterializedTable) -> None:
    for table in tables:
        table.discard()


def _duplicate_positions(lines: DataFrame) -> DataFrame:
    return lines.where(col("place") != col("first")).select("place")


def _find_shared_block_members(blocks: DataFrame) -> MaterializedTable:
    """Return ``(block, variant)`` rows for blocks that contain more than one variant.

    Near-duplicates share most of their blocks. Blocks with identical members generate the same
    candidate pairs, so only one of them is kept.
    """
    memberships = store(blocks.select("block", "variant"), _HASH_WRITE_OPTIONS)
    shared_blocks = find_duplicate_hashes(memberships, "block")
    possibly_shared, _ = BloomFilter.of(shared_blocks, "block").split(
        memberships.rows, "block"
    )
    distinct_members = store(possibly_shared.distinct(), _HASH_WRITE_OPTIONS)
    signature_aggs = bit_xor("variant").alias("company"), count("*").alias("count")
    signatures = (
        distinct_members.rows.groupBy("block")
        .agg(*signature_aggs)
        .where(col("count") > 1)
    )
    unique_blocks = (
        signatures.groupBy("company").agg(F.min("block").alias("block")).select("block")
    )
    block_members = store(
        join_lookup(
            distinct_members.rows, unique_blocks.hint("shuffle_hash"), ["block"], "semi"
        ),
        _HASH_WRITE_OPTIONS,
    )
    _discard_tables(memberships, shared_blocks, distinct_members)
    return block_members


def _find_near_duplicate_variants(
    block_members: DataFrame, texts: DataFrame, settings: LineDedupSettings
) -> MaterializedTable:
    """Return the first position (``place``) of each variant connected to an earlier variant.

    The first pass compares lines with one pivot per block, which connects most groups. If the pivot
    is an outlier and the block stays hot, new pivots are sampled while they keep making progress.
    All candidates that are still unconnected are then compared, so no match is missed.

    A group is identified by its root variant, and the ``groups`` table lists only non-root variants.
    """

    def verify_pairs(candidate_pairs: MaterializedTable) -> DataFrame:
        # Pairs are small but expensive to verify, so partition by row count rather than data size.
        num_partitions = texts.sparkSession.sparkContext.defaultParallelism
        pairs = candidate_pairs.rows.select("a", "b").repartition(
            num_partitions, "a", "b"
        )
        for side in ("a", "b"):
            side_texts = texts.select("variant", "text").toDF(side, f"text_{side}")
            filtered_texts, _ = BloomFilter.of(candidate_pairs, side).split(
                side_texts, side
            )
            pairs = join_lookup(pairs, filtered_texts, [side])
        return similar_pairs(pairs, settings.min_similarity)

    def exclude_checked_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.join(
            union_all(*(table.rows for table in checked_pairs)), ["a", "b"], "left_anti"
        )

    def merge_by_sampling(
        lines: DataFrame, groups: MaterializedTable
    ) -> MaterializedTable:
        hot_members = _filter_to_hot_blocks(lines, _with_groups(lines, groups))
        previous_count = inf
        # Every round but the last removes at least a quarter of the lines, so the total cost is a
        # small multiple of the first round's.
        while 0 < hot_members.count <= 0.75 * previous_count:
            sampled_pairs = _pair_with_sampled_line(
                _with_groups(hot_members.rows, groups), len(checked_pairs), settings
            )
            checked_pairs.append(store(exclude_checked_pairs(sampled_pairs)))
            if not checked_pairs[-1].count:
                break
            stale_tables = (groups, hot_members)
            previous_count = hot_members.count
            groups = store(
                _merge_groups(groups, verify_pairs(checked_pairs[-1])),
                _HASH_WRITE_OPTIONS,
            )
            hot_members = _filter_to_hot_blocks(
                hot_members.rows, _with_groups(hot_members.rows, groups)
            )
            _discard_tables(*stale_tables)
        hot_members.discard()
        return groups

    sketches = line_sketches(texts, settings.summary_bits // 64).hint("shuffle_hash")
    line = struct("length", "variant", "summary").alias("line")
    all_members = store(
        block_members.join(sketches, "variant").select("block", line),
        _HASH_WRITE_OPTIONS,
    )
    members = store(
        _pair_with_shortest(all_members.rows, settings), _HASH_WRITE_OPTIONS
    )
    all_members.discard()
    endpoints = least("variant", "partner").alias("a"), greatest(
        "variant", "partner"
    ).alias("b")
    checked_pairs = [
        store(
            filter_not_null(members.rows, "partner").select(*endpoints).distinct(),
            _HASH_WRITE_OPTIONS,
        )
    ]
    groups = store(
        _non_root_variants(connected_components(verify_pairs(checked_pairs[0]))),
        _HASH_WRITE_OPTIONS,
    )

    def filter_blocks_larger_than(size: int) -> DataFrame:
        return members.rows.where(col("size") > size).select("block", "variant", "line")

    # Blocks that fit in one tile are cheap to search, so defer sampling them until after pruning.
    groups = merge_by_sampling(filter_blocks_larger_than(settings.tile_lines), groups)
    candidates = _find_cross_group_candidates(
        filter_blocks_larger_than(1), groups, settings
    )
    groups = merge_by_sampling(candidates.rows, groups)
    enriched_candidates = store(
        _with_line_attributes(candidates.rows, groups, texts), LARGE_ROW_PARQUET_OPTIONS
    )
    _discard_tables(members, *checked_pairs, candidates)
    groups = _merge_similar_candidates(enriched_candidates.rows, groups, settings)

    group_members = groups.rows.union(groups.rows.select("group", "group").distinct())
    positions = join_lookup(
        group_members, texts.select("variant", "place"), ["variant"]
    )
    first_positions = positions.groupBy("group").agg(F.min("place").alias("first"))
    duplicates = store(
        _duplicate_positions(join_lookup(positions, first_positions, ["group"]))
    )
    _discard_tables(groups, enriched_candidates)
    return duplicates


def _find_cross_group_candidates(
    members: DataFrame, groups: MaterializedTable, settings: LineDedupSettings
) -> MaterializedTable:
    """Return members with a candidate in another group, using semi joins to avoid emitting pairs."""
    with _iter_join_tiles(_with_groups(members, groups), settings.tile_lines) as (
        left,
        right,
        join_condition,
    ):
        is_candidate = join_condition & settings.are_close(col("line"), col("other"))
        left_candidates = left.join(right, is_candidate, "semi").select("block", "line")
        right_candidates = right.join(left, is_candidate, "semi").select(
            "their_block", "other"
        )
        return store(
            left_candidates.union(right_candidates)
            .distinct()
            .select("block", "line.variant", "line"),
            _HASH_WRITE_OPTIONS,
        )


def _with_line_attributes(
    candidates: DataFrame, groups: MaterializedTable, texts: DataFrame
) -> DataFrame:
    """Add ``text``, ``group_size`` and a capped list of ``earlier`` blocks to the ``line`` struct."""
    lowest_blocks = F.slice(
        sort_array(collect_list("block")), 1, _MAX_EARLIER_BLOCKS
    ).alias("lowest")
    variants = _with_groups(candidates.groupBy("variant").agg(lowest_blocks), groups)
    variants_with_counts = join_lookup(
        variants, groups.rows.groupBy("group").count(), ["group"], "left"
    )
    attributes = variants_with_counts.hint("shuffle_hash").join(
        texts.select("variant", "text"), "variant"
    )
    line = (
        col("line")
        .withField("earlier", F.filter("lowest", lambda block: block < col("block")))
        .withField("group_size", coalesce("count", lit(0)) + 1)
        .withField("text", col("text"))
    )
    return candidates.join(attributes, "variant").select(
        "block", "variant", line.alias("line")
    )


def _is_first_candidate_match(settings: LineDedupSettings) -> Column:
    """Check that ``line`` and ``other`` pass the prefilter and share no known earlier block."""
    line, other = col("line"), col("other")
    return settings.are_close(line, other) & ~arrays_overlap(
        line["earlier"], other["earlier"]
    )


def _merge_similar_candidates(
    candidates: DataFrame, groups: MaterializedTable, settings: LineDedupSettings
) -> MaterializedTable:
    """Merge the groups of all similar candidates and return the table that replaces ``groups``.

    Lines just below the similarity threshold can only be ruled out pairwise. Texts are compared in
    the join condition, so only matches are shuffled and stored. One match is enough to connect two
    groups, so a small hash-based sample of their pairs is compared before the rest.
    """
    line, other = col("line"), col("other")
    endpoints = line["variant"], other["variant"]
    pair_hash = xxhash64(least(*endpoints), greatest(*endpoints))
    bucket = pmod(pair_hash, line["group_size"] * other["group_size"])
    is_similar = are_similar(line["text"], other["text"], settings.min_similarity)
    text_settings = replace(
        settings, tile_lines=max(1, settings.tile_lines // _TEXT_TILE_DIVISOR)
    )
    (max_group_size,) = candidates.agg(F.max(line["group_size"])).first()

    for start, end in pairwise(_PASS_BOUNDARIES):
        if (max_group_size or 0) ** 2 <= start:
            break
        should_compare = (
            (bucket >= start) & (bucket < end) & _is_first_candidate_match(settings)
        )
        edges = _find_cross_group_pairs(
            _with_groups(candidates, groups),
            text_settings,
            when(should_compare, is_similar),
        )
        if edges.count:
            stale_groups = groups
            groups = store(_merge_groups(groups, edges.rows), _HASH_WRITE_OPTIONS)
            stale_groups.discard()
        edges.discard()
    return groups


def _with_groups(lines: DataFrame, groups: MaterializedTable) -> DataFrame:
    return with_component(
        lines, "variant", groups.rows.toDF("node", "component"), "group"
    )


def _non_root_variants(components: DataFrame) -> DataFrame:
    """Return ``(variant, group)`` rows, excluding each group's root variant."""
    return components.where(col("node") != col("component")).toDF("variant", "group")


def _merge_groups(groups: MaterializedTable, edges: DataFrame) -> DataFrame:
    """Return the variant-to-group mapping after merging groups connected by ``edges``."""
    for side in ("a", "b"):
        edges = with_component(edges, side, groups.rows.toDF("node", "component"), side)
    components = connected_components(edges)
    return with_component(groups.rows, "group", components, "group").unionByName(
        _non_root_variants(components)
    )


def _close_pairs(meetings: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return distinct variant pairs ``a < b`` whose ``line`` and ``other`` pass the prefilter."""
    endpoints = col("line.variant"), col("other.variant")
    candidates = meetings.where(
        (endpoints[0] != endpoints[1]) & settings.are_close(col("line"), col("other"))
    )
    return candidates.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()


def _pair_with_shortest(members: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Pair each line with its block's shortest line, which has the least unshared content.

    The shortest line becomes the ``partner`` of every line that passes the prefilter against it. It
    then has no candidates left in the block and is dropped. ``size`` counts the remaining lines.
    """
    line, other = col("line"), col("other")
    size = (count("*") - 1).alias("size")
    shortest = members.groupBy("block").agg(F.min(line).alias("other"), size)
    pairs = join_lookup(members, shortest.hint("shuffle_hash"), ["block"])
    partner = when(settings.are_close(line, other), other["variant"]).alias("partner")
    return (
        pairs.where(line["variant"] != other["variant"])
        .select("block", "line.variant", line, "size", partner)
        .where((col("size") > 1) | col("partner").isNotNull())
    )


def _filter_to_hot_blocks(
    members: DataFrame, members_with_groups: DataFrame
) -> MaterializedTable:
    """Return the members of blocks with too many cross-group pairs per line."""
    size = col("count").cast("double")
    cross_group_pair_count = (F.sum(size) ** 2 - F.sum(size * size)) / 2
    is_hot = (cross_group_pair_count > _CANDIDATE_PAIRS_PER_LINE * F.sum(size)).alias(
        "is_crowded"
    )
    blocks = (
        members_with_groups.groupBy("block", "group")
        .count()
        .groupBy("block")
        .agg(is_hot)
    )
    return store(join_lookup(members, blocks.where("is_crowded"), ["block"], "semi"))


def _pair_with_sampled_line(
    members: DataFrame, seed: int, settings: LineDedupSettings
) -> DataFrame:
    """Pair each line with a pivot sampled from its block, keeping the closest pair per group pair.

    The pivot is likely to come from the block's largest cluster of near-duplicates.
    """
    line, other = col("line"), col("other")
    sample_hash = xxhash64(lit(seed), "variant")
    min_hashes = members.groupBy("block").agg(F.min(sample_hash).alias("lot"))
    sampled_members = join_lookup(
        members.withColumn("lot", sample_hash), min_hashes, ["block", "lot"], "semi"
    )
    pivots = sampled_members.select("block", "group", "line").toDF(
        "block", "theirs", "other"
    )
    cross_group_pairs = join_lookup(members, pivots, ["block"]).where(
        col("group") != col("theirs")
    )
    endpoints = line["variant"], other["variant"]
    pair = struct(
        hamming_distance(
            line["summary"], other["summary"], settings.summary_bits // 64
        ).alias("bits"),
        least(*endpoints).alias("a"),
        greatest(*endpoints).alias("b"),
    )
    return (
        cross_group_pairs.where(settings.are_close(line, other))
        .groupBy(least("group", "theirs"), greatest("group", "theirs"))
        .agg(F.min(pair).alias("pair"))
        .select("pair.a", "pair.b")
    )


def _find_cross_group_pairs(
    members: DataFrame, settings: LineDedupSettings, predicate: Column | bool = True
) -> MaterializedTable:
    """Return cross-group candidate pairs whose ``line`` and ``other`` satisfy ``predicate``."""
    with _iter_join_tiles(members, settings.tile_lines) as (
        left,
        right,
        join_condition,
    ):
        return store(
            _close_pairs(left.join(right, join_condition & predicate), settings)
        )


@contextmanager
def _iter_join_tiles(
    members: DataFrame, tile_lines: int
) -> Iterator[tuple[DataFrame, DataFrame, Column]]:
    """Yield the sides and condition of a self-join that emits each cross-group pair once per block.

    A block's largest group appears only on the right side, so its many internal pairs are never
    generated. Each side is partitioned according to its size, and each combination of a left and a
    right partition forms a tile.
    """
    stored_members = store(
        members.select("block", "group", "line"), _HASH_WRITE_OPTIONS
    )
    group_sizes = stored_members.rows.groupBy("block", "group").count()
    block_grids = store(
        group_sizes.groupBy("block")
        .agg(
            max_by("group", "count").alias("largest"),
            ceil((F.sum("count") - F.max("count")) / tile_lines).alias("rows"),
            ceil(F.sum("count") / tile_lines).alias("columns"),
        )
        .where(col("rows") > 0)
    )

    def explode_indices(last_index: Column) -> Column:
        return explode(sequence(lit(0), last_index))

    grid_members = join_lookup(stored_members.rows, block_grids.rows, ["block"])
    outside_largest_group = col("group") != col("largest")
    tile_row, tile_column = (
        pmod("line.variant", dimension) for dimension in ("rows", "columns")
    )
    left = (
        grid_members.where(outside_largest_group)
        .select("block", tile_row, explode_indices(col("columns") - 1), "group", "line")
        .toDF("block", "row", "column", "group", "line")
    )
    # Lines outside the largest group appear on both sides. To avoid duplicate pairs, join them only
    # in the lower of their two tile rows, and in only one direction if they share a row.
    left_row = when(outside_largest_group, tile_row)
    right = grid_members.select(
        "block",
        explode_indices(coalesce(left_row, col("rows") - 1)),
        tile_column,
        "group",
        "line",
        left_row,
    ).toDF("their_block", "their_row", "their_column", "theirs", "other", "home")
    is_same_row = col("home").eqNullSafe(col("row"))
    is_ordered = col("line.variant") < col("other.variant")
    join_condition = (col("group") != col("theirs")) & (is_ordered | ~is_same_row)
    for key in ("block", "row", "column"):
        join_condition &= col(key) == col(f"their_{key}")
    yield left, right.hint("shuffle_merge"), join_condition
    _discard_tables(stored_members, block_grids)


def _remove_lines(rows: DataFrame, removals: DataFrame, text_column: str) -> DataFrame:
    text = col("row")[text_column]
    # Line numbers are much smaller than texts, so use a shuffle hash join to avoid sorting the corpus.
    joined = rows.join(removals.hint("shuffle_hash"), "document", "left")
    joined = with_pushdown_barrier(
        joined,
        lines=split(text, "\n"),
        removed_lines=coalesce("removed_lines", array().cast("array<int>")),
    )
    n_lines = coalesce(array_size("lines"), lit(0))
    retained_indices = array_except(sequence(lit(0), n_lines - 1), "removed_lines")
    rebuilt_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    cleaned_text = when(F.size("removed_lines") > 0, rebuilt_text).otherwise(text)
    row = col("row").withField(f"`{text_column}`", cleaned_text)
    return unpack_row(
        joined.withColumns({"row": row, "n_lines": n_lines}), "n_lines", "removed_lines"
    )
