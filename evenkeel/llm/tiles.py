"""Cogroup every index stripe with every query batch, without loading either side in full."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, row_number, sequence
from pyspark.sql.pandas.group_ops import PandasCogroupedOps


@dataclass(frozen=True)
class Grid:
    """A grid of index ``stripes`` by query ``batches``. Each pair is a tile, loaded by one task."""

    stripes: int
    batches: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        num_stripes: float,
        num_batches: float,
        num_blocks: int,
    ) -> "Grid":
        """Build a grid of at least this size, using up to ``num_blocks`` stripes to fill cores."""
        num_batches = max(1, math.ceil(num_batches))
        parallel_stripes = min(
            num_blocks, spark.sparkContext.defaultParallelism // num_batches
        )
        return cls(max(1, math.ceil(num_stripes), parallel_stripes), num_batches)

    def tiles(
        self, index: DataFrame, block_key: str, queries: DataFrame, query_key: str
    ) -> PandasCogroupedOps:
        """Cogroup by tile, hashing ``block_key`` to a stripe and ``query_key`` to a batch."""
        stripes = _replicate_across_grid(
            index,
            block_key,
            own=("stripe", self.stripes),
            every=("batch", self.batches),
        )
        batches = _replicate_across_grid(
            queries,
            query_key,
            own=("batch", self.batches),
            every=("stripe", self.stripes),
        )
        return stripes.groupBy("stripe", "batch").cogroup(
            batches.groupBy("stripe", "batch")
        )


def top_k_per_query(matches: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows per ``query_id``, with a ``rank`` column.

    Each task emits at most ``k`` rows per query.
    """
    rank = row_number().over(Window.partitionBy("query_id").orderBy(*order_by))
    return matches.withColumn("rank", rank).where(col("rank") <= k)


def _replicate_across_grid(
    df: DataFrame, key: str, own: tuple[str, int], every: tuple[str, int]
) -> DataFrame:
    """Hash-partition rows by ``key`` on the ``own`` axis and replicate them along ``every``."""
    partitioned = df.withColumn(own[0], pmod(F.hash(key), lit(own[1])))
    return partitioned.withColumn(
        every[0], explode(sequence(lit(0), lit(every[1] - 1)))
    )
