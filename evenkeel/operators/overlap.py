"""An exact set-similarity join that avoids comparing every pair of sets with a common member.

It uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). With members sorted in one
global order, rarest first, the overlap of two sets is bounded by the members remaining from their
first match. Only the rare members in a set's prefix can therefore generate candidate pairs. A member
of nearly every set sorts last and generates no candidates, but is still counted during verification.

Prefixes are extended by up to two members, so a candidate pair needs that many more prefix matches
(Wang, Li and Feng, 2012). Verification only looks up the members after those matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.running import sum_before, sum_overall, with_running
from evenkeel.sources.workspace import materialize

# Relax the filter thresholds by this much so that rounding errors never drop a valid pair.
_FILTER_TOLERANCE = 1e-6
_EXTRA_PREFIX = 2
# The self-join on a member is salted into tiles, each covering about this many of its sets.
TILE_SETS = 1024


def find_similar_sets(
    df: DataFrame,
    set_id_col: str,
    member_col: str,
    min_overlap: int,
    min_jaccard: float,
) -> DataFrame:
    """Find all pairs of sets that meet both the overlap and Jaccard similarity thresholds.

    Returns ``set_a`` < ``set_b``, their sizes ``size_a`` and ``size_b``, ``shared`` and
    ``jaccard``. Duplicate rows are counted once and null members are ignored.
    """
    members = (
        filter_not_null(df, set_id_col, member_col)
        .select(set_id_col, member_col)
        .toDF("id", "member")
    )
    ranked = materialize(_rank_by_rarity(members.distinct()))
    pairs = _count_shared(
        materialize(_generate_candidate_pairs(ranked, min_overlap, min_jaccard)), ranked
    )

    set_a = least("small", "large")
    set_b = greatest("small", "large")
    overlap = col("shared")
    jaccard = overlap / (col("small.size") + col("large.size") - overlap)
    return pairs.where((overlap >= min_overlap) & (jaccard >= min_jaccard)).select(
        set_a["id"].alias("set_a"),
        set_b["id"].alias("set_b"),
        set_a["size"].alias("size_a"),
        set_b["size"].alias("size_b"),
        "shared",
        jaccard.alias("jaccard"),
    )


def _rank_by_rarity(members: DataFrame) -> DataFrame:
    """Rank each set's members by ascending frequency, keeping those found in multiple sets.

    Adds the frequency as ``popularity``, the set ``size``, and ``remaining``: the number of members
    from this one to the end of the set, inclusive.
    """
    frequencies = members.groupBy("member").agg(count("*").alias("popularity"))
    ranked = with_running(
        materialize(join_lookup(members, frequencies, ["member"])),
        ["id"],
        ["popularity", "member"],
        rarer=sum_before(lit(1)),
        size=sum_overall(lit(1)),
    )
    remaining = (col("size") - col("rarer")).alias("remaining")
    shared_members = ranked.where(col("popularity") > 1)
    return shared_members.select("id", "member", "popularity", "size", remaining)


def _generate_candidate_pairs(
    ranked: DataFrame, min_overlap: int, min_jaccard: float
) -> DataFrame:
    """Generate pairs of a ``small`` and a ``large`` set whose prefixes overlap sufficiently.

    ``shared`` counts the prefix matches; ``unchecked`` counts the small set's members after them.
    """

    def required_overlap(bound: Column) -> Column:
        return greatest(ceil(bound - _FILTER_TOLERANCE), lit(max(min_overlap, 1)))

    def prefix_cutoff(required: Column) -> Column:
        """Return a prefix's minimum ``remaining``, excluding the set's last member if possible."""
        return greatest(required - _EXTRA_PREFIX, least(required, lit(2)))

    def select_prefixes(side: str, overlap_ratio: float, tile: Column) -> DataFrame:
        in_prefix = col("remaining") >= prefix_cutoff(
            required_overlap(col("size") * overlap_ratio)
        )
        side_cols = struct("id", "size").alias(side), col("remaining").alias(
            f"{side}_left"
        )
        return ranked.where(in_prefix).select("member", tile.alias("tile"), *side_cols)

    pair_overlap_ratio = min_jaccard / (1 + min_jaccard)
    num_tiles = ceil(col("popularity") / TILE_SETS)
    small_prefixes = select_prefixes(
        "small", 2 * pair_overlap_ratio, pmod(xxhash64("id"), num_tiles)
    )
    large_prefixes = select_prefixes(
        "large", min_jaccard, explode(sequence(lit(0), num_tiles - 1))
    )

    small_size = col("small.size")
    large_size = col("large.size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small.id") < col("large.id"))
    )
    required = required_overlap((small_size + large_size) * pair_overlap_ratio)
    return (
        small_prefixes.join(large_prefixes, ["member", "tile"])
        .where(
            is_ordered & (least("small_left", "large_left") >= prefix_cutoff(required))
        )
        .groupBy("small", "large")
        .agg(count("*").alias("shared"), (F.min("small_left") - 1).alias("unchecked"))
        .where(col("shared") > required - prefix_cutoff(required))
    )


def _count_shared(candidates: DataFrame, ranked: DataFrame) -> DataFrame:
    members = ranked.select("id", "member", "remaining")
    small_members = join_lookup(
        candidates.withColumn("id", col("small.id")), members, ["id"]
    )
    suffixes = small_members.where(col("remaining") <= col("unchecked")).drop(
        "remaining"
    )
    suffix_matches = join_lookup(
        suffixes.withColumn("id", col("large.id")), members, ["id", "member"], "semi"
    )
    counts = candidates.drop("unchecked").union(
        suffix_matches.select("small", "large", lit(1))
    )
    return counts.groupBy("small", "large").agg(F.sum("shared").alias("shared"))
