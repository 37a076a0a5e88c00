"""Detect miners with seemingly unrelated keys that join, leave and earn in lockstep.

A miner's *moves* are the weekly changes in its log incentive, minus its subnet's mean change.
A *view* is a vector of those moves: either all of them, or a leave-one-out variant that excludes
the moves adjacent to one reading. Miners with the same tenure (first and last date seen) are linked
if they have views that cover the same dates and are too similar to match by chance.

Most date sets have few views, which are compared pairwise in a single *tile*; date sets with only
one view are skipped. Larger sets are partitioned spatially: similar views are close in direction
and magnitude, so views are sorted by both and split into blocks. Each pair of blocks forms a tile,
which is pruned only if their bounding boxes are too far apart for any link. No link is missed,
however many unrelated views there are. Pruning removes most tiles for short tenures but few for
long ones, where the matrix products remain nearly quadratic in the number of distinct views.
"""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_prepend,
    array_union,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    inline,
    lit,
    ln,
    median,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from evenkeel.constants import DAYS_PER_WEEK
from evenkeel.functions.numbers import ZERO_TOLERANCE, is_positive
from evenkeel.operators.components import connected_components
from evenkeel.operators.filters import with_pushdown_barrier, filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.operators.running import sum_before, with_running
from evenkeel.operators.timeline import value_days_later
from evenkeel.plans.rewards.owners import clustered_keys
from evenkeel.plans.rewards.records import SUBNET_DAY_KEYS
from evenkeel.sources.workspace import materialize, store

MINER_KEYS = ("netuid", "hotkey")
TENURE_COLUMNS = ("first_date", "last_date")

# Two views are linked if the probability of unrelated views matching as closely is at most this.
MAX_COINCIDENCE = 1e-6

# Limits on task memory: the number of views per tile side, and the number compared at a time.
_BLOCK_VIEWS = 4096
_VIEWS_PER_BLOCK = 128

_TILE_KEYS = ("dates", "low", "high")


def hidden_operator_detection(
    history: DataFrame,
    observations: DataFrame,
    min_moves: int = 5,
    max_chance: float = 0.1,
    min_cohesion: float = 0.95,
) -> DataFrame:
    """Return one row per member of each lockstep group that spans multiple apparent operators.

    Views with fewer than ``min_moves`` moves are ignored. A group's ``cohesion`` is 1 if its
    members' moves are equal, and about 0.7 if only their directions agree. A member's ``chance``
    estimates the probability that at least one pair of miners with its tenure randomly matches as
    closely as its best link. Members that satisfy both ``min_cohesion`` and ``max_chance`` are
    flagged ``likely_one_operator``; the others are also returned. ``known_operator`` is the
    member's cluster of linked owners, or null if the feed never reports an owner.
    """
    miners = materialize(_miner_moves(history).where(F.size("moves") >= min_moves))
    links = materialize(_links(materialize(_build_views(miners, min_moves))))
    groups = connected_components(links.select("a", "b")).toDF("miner", "group_id")
    groups = groups.join(_chance_match_probabilities(miners, links), "miner")
    members = materialize(
        join_lookup(
            miners.join(groups, "miner"),
            _hotkey_clusters(observations),
            ["hotkey"],
            "left",
        )
    )

    operator_key = struct(
        "known_operator", when(col("known_operator").isNull(), col("hotkey"))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_miners"),
        count_distinct(operator_key).alias("group_operators"),
    )
    candidates = group_sizes.where(col("group_operators") > 1).join(
        _compute_cohesion(members), "group_id"
    )
    is_likely = (col("cohesion") >= min_cohesion) & (col("chance") <= max_chance)
    return join_lookup(members, candidates, ["group_id"]).select(
        "group_id",
        *MINER_KEYS,
        "known_operator",
        *TENURE_COLUMNS,
        F.size("moves").cast("long").alias("move_count"),
        "group_miners",
        "group_operators",
        "cohesion",
        "chance",
        is_likely.alias("likely_one_operator"),
    )


def _miner_moves(history: DataFrame) -> DataFrame:
    """Return each miner's tenure and date-sorted ``moves``; the date range bounds the array size."""
    log_incentive = ln(F.max(when(is_positive("incentive"), col("incentive"))))
    levels = (
        filter_not_null(history, "hotkey")
        .groupBy(*MINER_KEYS, "date")
        .agg(log_incentive.alias("level"))
    )
    miner_window = Window.partitionBy(*MINER_KEYS)
    changes = levels.withColumns(
        {
            "first_date": F.min("date").over(miner_window),
            "last_date": F.max("date").over(miner_window),
            "change": col("level")
            - value_days_later(col("level"), -DAYS_PER_WEEK, MINER_KEYS),
        }
    )
    # Count one extra zero-change miner so a group that fills its subnet is not demeaned to zero.
    mean_change = F.sum("change") / (count("change") + 1)
    drift = changes.groupBy(*SUBNET_DAY_KEYS).agg(mean_change.alias("drift"))
    move = col("change") - col("drift")
    return (
        join_lookup(changes, drift, SUBNET_DAY_KEYS)
        .where(F.abs(move) > ZERO_TOLERANCE)
        .groupBy(*MINER_KEYS, *TENURE_COLUMNS)
        .agg(
            sort_array(collect_list(struct("date", move.alias("size")))).alias("moves")
        )
        .withColumn("miner", concat_ws("/", *MINER_KEYS))
    )


def _build_views(miners: DataFrame, min_moves: int) -> DataFrame:
    """Return each distinct view's ``miner``, move ``sizes``, and tenure-and-``dates`` hash."""

    def is_retained(move: Column) -> Column:
        days_after = datediff(move["date"], "left_out")
        return col("left_out").isNull() | ~days_after.isin(0, DAYS_PER_WEEK)

    def lag_move_dates(weeks: int) -> Column:
        return transform("moves.date", lambda day: date_sub(day, weeks * DAYS_PER_WEEK))

    # Unless another move follows, excluding a move's start date duplicates an end date's view.
    move_starts = array_intersect(lag_move_dates(1), lag_move_dates(2))
    excluded_dates = array_append(
        array_union("moves.date", move_starts), lit(None).cast("date")
    )
    exploded = miners.withColumn("left_out", explode(excluded_dates))
    views = with_pushdown_barrier(exploded, moves=F.filter("moves", is_retained))
    dates_hash = xxhash64(*TENURE_COLUMNS, "moves.date").alias("dates")
    sizes = col("moves.size").alias("sizes")
    return views.where(F.size("moves") >= min_moves).select("miner", dates_hash, sizes)


def _links(views: DataFrame) -> DataFrame:
    """Return linked miners ``a`` and ``b``, with the probability of an equally close random match.

    Each tile emits only a minimum spanning forest of its links. This preserves connectivity and
    each miner's best link, in fewer rows than the tile has views.
    """

    # Nest these functions so they are serialized by value and executors do not need this package.
    def find_spanning_forest(
        num_nodes: int, a: np.ndarray, b: np.ndarray, cost: np.ndarray
    ) -> np.ndarray:
        """Return the link indices of a minimum spanning forest, using Boruvka's algorithm."""
        component = np.arange(num_nodes)
        in_forest = np.zeros(len(cost), bool)
        links = np.argsort(cost)
        while len(links := links[component[a[links]] != component[b[links]]]):
            cheapest = np.full(num_nodes, len(links))
            for endpoint in (a, b):
                np.minimum.at(
                    cheapest, component[endpoint[links]], np.arange(len(links))
                )
            for link in links[cheapest[cheapest < len(links)]]:
                component[component == component[a[link]]] = component[b[link]]
                in_forest[link] = True
        return np.flatnonzero(in_forest)

    def find_links(
        vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[list]:
        """Yield all links between two arrays of view indices, processing ``left`` in chunks."""
        # The fraction of directions within a small cosine distance scales with this power of it.
        exponent = (vectors.shape[1] - 1) / 2
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        # Prune nearly all pairs with float32 dot products, allowing a margin for rounding error.
        # Two extra columns subtract each pair's threshold within the same matrix product.
        margin = 4 * (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
        thresholds = sq_norms * (1 - MAX_COINCIDENCE ** (1 / exponent) / 2 - margin) / 2
        ones = np.ones(len(vectors))
        left_matrix = np.column_stack([vectors, thresholds, ones]).astype(np.float32)[
            left
        ]
        right_matrix = np.column_stack([vectors, -ones, -thresholds]).astype(
            np.float32
        )[right]
        for start in range(0, len(left), _VIEWS_PER_BLOCK):
            # When comparing a block with itself, skip pairs already covered in the other order.
            offset = start + 1 if left[0] == right[0] else 0
            is_near = (
                left_matrix[start : start + _VIEWS_PER_BLOCK] @ right_matrix[offset:].T
                >= 0
            )
            rows, columns = np.divmod(np.flatnonzero(is_near), is_near.shape[1])
            a, b = left[start + rows], right[offset + columns]
            a, b = a[a != b], b[a != b]
            if len(a):
                sq_distance = sum((move[a] - move[b]) ** 2 for move in vectors.T)
                p_value = (2 * (sq_distance / (sq_norms[a] + sq_norms[b]))) ** exponent
                is_link = p_value <= MAX_COINCIDENCE
                yield [a[is_link], b[is_link], p_value[is_link]]

    def process_tile(tile: pa.Table) -> list[pa.RecordBatch]:
        vectors = (
            tile["sizes"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        block = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(block == tile[side].to_numpy()) for side in ("low", "high")
        )
        links = [np.empty(0, int), np.empty(0, int), np.empty(0)]
        for new_links in find_links(vectors, left, right):
            links = [
                np.concatenate(parts) for parts in zip(links, new_links, strict=True)
            ]
            forest_indices = find_spanning_forest(len(tile), *links)
            links = [column[forest_indices] for column in links]
        a, b, p_value = links
        if not len(a):
            return []
        endpoints = {"a": tile["miner"].take(a), "b": tile["miner"].take(b)}
        return pa.table({**endpoints, "coincidence": p_value}).to_batches()

    def split_by_tile(batch: pa.RecordBatch) -> Iterator[tuple[list, pa.RecordBatch]]:
        """Yield each tile's key and rows. The last tile may continue in the next batch."""
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEYS])
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *starts.tolist(), len(batch)]):
            yield keys[start].tolist(), batch.slice(start, end - start)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, slices in groupby(
            chain.from_iterable(map(split_by_tile, batches)), itemgetter(0)
        ):
            yield from process_tile(pa.Table.from_batches(rows for _, rows in slices))

    # Skip single-move views, since any two of them can match by chance.
    distinct_views, duplicate_links = _deduplicate_views(
        views.where(F.size("sizes") > 1)
    )
    # Most tiles are tiny, so send many to the Python worker in each Arrow batch.
    tiles = (
        _build_tiles(distinct_views)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    tile_links = tiles.mapInArrow(
        process_partition, "a string, b string, coincidence double"
    )
    return tile_links.unionByName(duplicate_links.withColumn("coincidence", lit(0.0)))


def _deduplicate_views(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct view with its lowest miner ID, and links from it (``a``) to duplicates.

    Only views with a duplicate hash are shuffled and compared.
    """
    hashed = views.withColumn("hash", xxhash64("dates", "sizes"))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().where("count > 1").select("hash")
    )
    candidates = join_lookup(hashed, duplicate_hashes, ["hash"], "semi")
    canonical_miners = candidates.groupBy("dates", "sizes").agg(
        F.min("miner").alias("first")
    )
    joined = materialize(join_lookup(candidates, canonical_miners, ["dates", "sizes"]))
    is_canonical = col("miner") == col("first")
    unique_views = join_lookup(hashed, duplicate_hashes, ["hash"], "anti").select(
        views.columns
    )
    duplicate_links = (
        joined.where(~is_canonical).select("first", "miner").toDF("a", "b")
    )
    return (
        unique_views.union(joined.where(is_canonical).select(views.columns)),
        duplicate_links,
    )


def _build_tiles(views: DataFrame) -> DataFrame:
    """Return the views for each block pair (``low``, ``high``) that may contain a link."""
    counts = materialize(views.groupBy("dates").count().where("count > 1"))
    fits_block = col("count") <= _BLOCK_VIEWS
    single_block = dict.fromkeys(("block", "low", "high"), lit(0).cast("long"))
    tiles = join_lookup(views, counts.where(fits_block), ["dates"], "semi").withColumns(
        single_block
    )
    oversized = store(counts.where(~fits_block))
    if not oversized.count:
        return tiles
    return tiles.unionByName(
        _build_spatial_tiles(join_lookup(views, oversized.rows, ["dates"], "semi"))
    )


def _build_spatial_tiles(views: DataFrame) -> DataFrame:
    """Build tiles for date sets that exceed one block, pruning block pairs by bounding box."""
    indexed = materialize(_with_grid_coordinates(views))
    ranked = with_running(
        indexed, ["dates"], ["cell", "miner"], rank=sum_before(lit(1))
    )
    block = floor(col("rank") / _BLOCK_VIEWS).alias("block")
    blocked = materialize(ranked.select(*views.columns, "point", "radius", block))

    coords = blocked.select(
        "dates", "block", "radius", posexplode("point").alias("axis", "at")
    )
    axis_range = struct("axis", F.min("at").alias("start"), F.max("at").alias("end"))
    axis_ranges = coords.groupBy("dates", "block", "radius", "axis").agg(
        axis_range.alias("side")
    )
    bounding_box = sort_array(collect_list("side")).alias("box")
    boxes = materialize(
        axis_ranges.groupBy("dates", "block", "radius").agg(bounding_box)
    )

    def squared_gap(left: Column, right: Column) -> Column:
        return (
            greatest(left["start"] - right["end"], right["start"] - left["end"], lit(0))
            ** 2
        )

    high_boxes = boxes.withColumnRenamed("block", "high")
    low_boxes = boxes.select(
        "dates", col("block").alias("low"), col("box").alias("low_box")
    )
    pairs = high_boxes.withColumn("low", explode(sequence(lit(0), "high")))
    distance = sqrt(aggregate(zip_with("box", "low_box", squared_gap), lit(0.0), _add))
    candidates = join_lookup(pairs, low_boxes, ["dates", "low"]).where(
        distance <= col("radius") + 1e-9
    )
    tile_blocks = explode(array_distinct(array("low", "high"))).alias("block")
    tiles = candidates.select("dates", "low", "high", tile_blocks)
    return join_lookup(blocked.drop("point", "radius"), tiles, ["dates", "block"])


def _with_grid_coordinates(views: DataFrame) -> DataFrame:
    """Add each view's ``point``, a search ``radius`` covering all its links, and its grid ``cell``.

    The dissimilarity of two views is ``1 - cos(angle) / cosh(d)``, where ``d`` is the difference of
    their log norms. Each view is embedded as its unit vector and its log norm times
    ``sqrt(1 - t)``. Views with dissimilarity at most ``t`` are then at most ``sqrt(2 * t)`` apart.
    """
    norm, radius = col("length"), col("radius")
    with_norms = with_pushdown_barrier(
        views,
        length=sqrt(aggregate(transform("sizes", lambda x: x * x), lit(0.0), _add)),
        radius=F.pow(lit(MAX_COINCIDENCE), 1 / (F.size("sizes") - 1)),
    )
    scaled_log_norm = ln(norm) * sqrt(1 - radius**2 / 2)
    point = array_prepend(transform("sizes", lambda x: x / norm), scaled_log_norm)
    cell = transform("point", lambda coord: floor(coord / radius))
    return with_norms.withColumn("point", point).withColumn("cell", cell).drop("length")


def _add(total: Column, amount: Column) -> Column:
    return total + amount


def _chance_match_probabilities(miners: DataFrame, links: DataFrame) -> DataFrame:
    endpoints = links.select(explode(array("a", "b")).alias("miner"), "coincidence")
    best_links = endpoints.groupBy("miner").agg(
        F.min("coincidence").alias("coincidence")
    )
    view_count = F.sum(F.size("moves") + 2)
    trials = miners.groupBy(*TENURE_COLUMNS).agg(
        (view_count * (count("*") / 2)).alias("trials")
    )
    with_trials = join_lookup(miners.join(best_links, "miner"), trials, TENURE_COLUMNS)
    return with_trials.select(
        "miner", (1 - exp(-col("trials") * col("coincidence"))).alias("chance")
    )


def _hotkey_clusters(observations: DataFrame) -> DataFrame:
    """Map each hotkey to its cluster, which is unique because shared hotkeys link owners."""
    clusters = clustered_keys(observations).withColumnRenamed(
        "cluster_id", "known_operator"
    )
    return (
        filter_not_null(clusters, "hotkey")
        .select("hotkey", "known_operator")
        .distinct()
    )


def _compute_cohesion(members: DataFrame) -> DataFrame:
    """Compute each group's cohesion as the median per-date agreement of its members' moves.

    Agreement is the mean pairwise product of the moves divided by their mean square. It is derived
    from the sum and the sum of squares, which avoids generating pairs.
    """
    size, member_count = col("size"), count("*")
    sum_of_squares = F.sum(size * size)
    agreement = try_divide(
        F.sum(size) ** 2 - sum_of_squares, (member_count - 1) * sum_of_squares
    )
    return (
        members.select("group_id", inline("moves"))
        .groupBy("group_id", "date")
        .agg(agreement.alias("agreement"))
        .groupBy("group_id")
        .agg(median("agreement").alias("cohesion"))
    )
