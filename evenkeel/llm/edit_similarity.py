"""Exact edit similarity checks between lines that usually avoid computing the full edit distance.

Levenshtein distance takes O(m * n) time. To avoid that cost, one line is split into short anchors
that are matched in order against the other, and only the gaps between matches are compared. This
gives an upper bound on the distance. If the bound exceeds the threshold, the full lines are
compared after stripping their common leading and trailing words, which preserves the distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    call_function,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    instr,
    least,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from evenkeel.functions.binding import bind
from evenkeel.operators.filters import with_pushdown_barrier

# Long enough to make spurious matches rare, and short enough to fit between two edits.
_ANCHOR_CHARS = 12
# A gap longer than this on both sides is counted as fully replaced.
_COMPARED_GAP_CHARS = 256


def allowed_edits(
    left_length: Column, right_length: Column, min_similarity: float
) -> Column:
    return floor(
        greatest(left_length, right_length) * (1 - min_similarity) + 1e-9
    ).cast("int")


def similar_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``a`` and ``b`` for pairs whose ``text_a`` and ``text_b`` meet ``min_similarity``."""
    is_similar = are_similar(col("text_a"), col("text_b"), min_similarity)
    return (
        with_pushdown_barrier(pairs, similar=is_similar)
        .where("similar")
        .select("a", "b")
    )


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether ``1 - levenshtein / max_length >= min_similarity``, measured in characters."""
    lengths = length(left), length(right)
    words = array(split(left, " "), split(right, " "))
    trimmed_words = bind(
        bind(words, _strip_common_prefix_and_reverse), _strip_common_prefix_and_reverse
    )

    def is_within_distance(max_edits: Column) -> Column:
        def check_exact_distance(sides: Column) -> Column:
            texts = (concat_ws(" ", sides[side], lit("")) for side in (0, 1))
            return call_function("levenshtein", *texts, max_edits) >= 0

        # The length difference is a lower bound on the distance.
        lower_bound_ok = F.abs(lengths[0] - lengths[1]) <= max_edits
        upper_bound_ok = _anchored_distance(left, right, max_edits) <= max_edits
        return lower_bound_ok & (
            upper_bound_ok | bind(trimmed_words, check_exact_distance)
        )

    return bind(allowed_edits(*lengths, min_similarity), is_within_distance)


def _anchored_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return an upper bound on the edit distance by greedily matching anchors from ``left``."""

    def make_state(edits: Column, gap: Column, rest: Column) -> Column:
        """Build the state: ``gap`` is left text skipped since the last match, ``rest`` is remaining right text."""
        return struct(edits.alias("edits"), gap.alias("gap"), rest.alias("rest"))

    def get_gap_cost(left_gap: Column, right_gap: Column) -> Column:
        lengths = length(left_gap), length(right_gap)
        should_compare = least(*lengths).between(1, _COMPARED_GAP_CHARS)
        return when(should_compare, levenshtein(left_gap, right_gap)).otherwise(
            greatest(*lengths)
        )

    def match_anchor(state: Column, anchor: Column) -> Column:
        edits = state["edits"]
        gap = state["gap"]
        rest = state["rest"]
        position, empty = instr(rest, anchor), lit("")
        is_within_budget = F.abs(position - 1 - length(gap)) <= max_edits - edits
        gap_cost = get_gap_cost(gap, substring(rest, 1, position - 1))

        def consume_match(edits: Column, position: Column | int) -> Column:
            return make_state(edits, empty, substr(rest, length(anchor) + position))

        return (
            when((gap == empty) & rest.startswith(anchor), consume_match(edits, 1))
            .when(
                (position > 0) & is_within_budget,
                consume_match(edits + gap_cost, position),
            )
            .otherwise(make_state(edits, concat(gap, anchor), rest))
        )

    def finish(state: Column) -> Column:
        return state["edits"] + get_gap_cost(state["gap"], state["rest"])

    # The last anchor includes the remainder, which on its own would cause spurious matches.
    pattern = rf"(?s).{{1,{2 * _ANCHOR_CHARS - 1}}}+\z|.{{{_ANCHOR_CHARS}}}"
    anchors = regexp_extract_all(left, lit(pattern), 0)
    initial_state = make_state(lit(0), lit(""), right)
    return aggregate(anchors, initial_state, match_anchor, finish)


def _strip_common_prefix_and_reverse(sides: Column) -> Column:
    def reverse_suffixes(start: Column) -> Column:
        return transform(
            sides, lambda words: reverse(F.slice(words, start, size(words)))
        )

    word_matches = zip_with(
        sides[0], sides[1], lambda left, right: left.eqNullSafe(right)
    )
    return bind(
        array_position(array_append(word_matches, False), False), reverse_suffixes
    )
