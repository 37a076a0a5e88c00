"""K-means segmentation of staking entities, and power-law fits of their size distribution."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    lit,
    ln,
    max_by,
    sqrt,
    struct,
    when,
)

from evenkeel.functions import measures
from evenkeel.plans.stake.concentration import filter_positive_holdings, ranked_holdings
from evenkeel.sources.workspace import materialize

FEATURE_COLUMNS = ("log_size", "presence", "growth")

# Run k-means up to MAX_STARTS times, until at most this fraction of the variance is unexplained.
GOOD_FIT_THRESHOLD = 0.3
MAX_STARTS = 5

Point = tuple[float, ...]


def build_entity_features(history: DataFrame) -> DataFrame:
    """Compute each entity's log mean size, fraction of weeks present, and log growth."""
    holdings = filter_positive_holdings(history)
    weeks = holdings.select("week").distinct()
    week_range = weeks.agg(
        struct(
            count("*").alias("weeks"),
            F.min("week").alias("first"),
            F.max("week").alias("last"),
        )
    )
    validator_count = col("validator_count")

    def count_at(boundary: str) -> Column:
        return F.sum(
            when(col("week") == col("span")[boundary], validator_count).otherwise(0)
        )

    return (
        holdings.withColumn("span", week_range.scalar())
        .groupBy("entity_id")
        .agg(
            ln(avg(validator_count)).alias("log_size"),
            (count("*") / F.max("span.weeks")).alias("presence"),
            ln((1 + count_at("last")) / (1 + count_at("first"))).alias("growth"),
        )
    )


def entity_segments(
    history: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster entities with k-means, numbering the segments by ascending entity size.

    Most entities have the same features as many others, so the model is fitted on distinct feature
    vectors weighted by entity count.
    """
    entities = materialize(build_entity_features(history))
    points = materialize(
        entities.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("weight"))
    )
    centroids = _fit_centroids(points, num_segments, seed)
    return entities.withColumn(
        "segment", _nearest_centroid(sorted(centroids))["segment"]
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``segment`` index."""
    candidates = [
        struct(
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(FEATURE_COLUMNS, centroid, strict=True)
            ),
            lit(index),
        )
        for index, centroid in enumerate(centroids)
    ]
    return array_min(
        array(*candidates).cast("array<struct<distance: double, segment: bigint>>")
    )


def _fit_centroids(points: DataFrame, num_segments: int, seed: int) -> list[Point]:
    sample = points.select(*FEATURE_COLUMNS).limit(num_segments + 1).collect()
    if len(sample) <= num_segments:
        return [tuple(point) for point in sample]

    centroids = _fit_with_restarts(points, num_segments, seed)
    # k-means can leave empty clusters. Reseed each at the point farthest from its nearest centroid.
    while True:
        nearest = _nearest_centroid(centroids)
        stats = points.agg(
            collect_set(nearest["segment"]).alias("used"),
            max_by(struct(*FEATURE_COLUMNS), nearest["distance"]).alias("worst"),
        ).first()
        if len(stats.used) == num_segments:
            return centroids
        centroids = [*(centroids[index] for index in stats.used), tuple(stats.worst)]


def _fit_with_restarts(points: DataFrame, num_segments: int, seed: int) -> list[Point]:
    weight = col("weight")
    sums_of_squares = (
        F.sum(weight * col(name) ** 2) - F.sum(weight * col(name)) ** 2 / F.sum(weight)
        for name in FEATURE_COLUMNS
    )
    total_sum_of_squares = sum(points.agg(*sums_of_squares).first())
    vectors = points.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
    kmeans = KMeans(k=num_segments, weightCol="weight", maxIter=200, tol=1e-6)

    fits = []
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(vectors)
        cost = model.summary.trainingCost
        fits.append(
            (cost, [tuple(centroid.tolist()) for centroid in model.clusterCenters()])
        )
        if cost <= GOOD_FIT_THRESHOLD * total_sum_of_squares:
            break
    _, centroids = min(fits)
    return centroids


def stake_tail_exponent(history: DataFrame, min_validators: int = 10) -> DataFrame:
    """Fit a power law to each week's large holders, with its standard error and KS distance.

    Uses the discrete maximum-likelihood approximation of Clauset, Shalizi and Newman (2009).
    """
    lower_bound = min_validators - 0.5
    validator_count = col("value")
    tail_count = col("all_holders")
    alpha = col("alpha")
    log_excess = F.sum(col("holders") * ln(validator_count / lower_bound)).over(
        Window.partitionBy("week")
    )
    empirical_ccdf = (tail_count - col("holders_below")) / tail_count
    fitted_ccdf = F.pow((validator_count - 0.5) / lower_bound, 1 - alpha)
    return (
        ranked_holdings(history.where(col("validator_count") >= min_validators))
        .where(tail_count >= 2)
        .withColumn("alpha", 1 + tail_count / log_excess)
        .groupBy("week")
        .agg(
            measures.holder_count().alias("tail_count"),
            F.max(alpha).alias("alpha"),
            F.max((alpha - 1) / sqrt(tail_count)).alias("alpha_error"),
            F.max(F.abs(empirical_ccdf - fitted_ccdf)).alias("fit_distance"),
        )
    )
