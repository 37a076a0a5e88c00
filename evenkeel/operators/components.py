"""Connected components of a graph of any size.

The graph is reduced by randomised contraction (Boegeholz, Brand and Todor, 2020) until no edges
remain: each node is merged into the node with the lowest hash in its neighbourhood. This removes a
constant fraction of the nodes regardless of topology, so even long chains take a logarithmic number
of steps. Each step is checkpointed to shared storage, so a lost executor costs at most one step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from evenkeel.operators.filters import filter_not_null
from evenkeel.operators.joins import join_lookup
from evenkeel.sources.workspace import materialize, store


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, shared_col: str
) -> DataFrame:
    """Build edges ``(a, b)`` connecting all nodes that have the same ``shared_col`` value.

    Nodes are linked to the smallest node in their group rather than pairwise, so a value shared by
    ``n`` nodes produces ``n - 1`` edges. Nulls are ignored.
    """
    pairs = (
        filter_not_null(df, shared_col, node_col)
        .select(shared_col, node_col)
        .distinct()
    )
    hubs = (
        pairs.groupBy(shared_col)
        .agg(F.min(node_col).alias("a"), count("*").alias("members"))
        .where(col("members") > 1)
    )
    edges = join_lookup(pairs, hubs, [shared_col]).select("a", col(node_col).alias("b"))
    return edges.where(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, omitting isolated nodes."""
    graph = store(_normalize_edges(edges))
    if not graph.count:
        return graph.rows.toDF("node", "component")

    mappings = []
    while graph.count:
        mappings.append(store(_choose_representatives(graph.rows, step=len(mappings))))
        contracted = store(
            _normalize_edges(_contract_edges(graph.rows, mappings[-1].rows))
        )
        graph.discard()
        graph = contracted

    labels = mappings[-1].rows.withColumnRenamed("leader", "component")
    for mapping in reversed(mappings[:-1]):
        labels = with_component(mapping.rows, "leader", labels, "component").drop(
            "leader"
        )
    labels = materialize(labels)
    for table in (graph, *mappings):
        table.discard()

    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = join_lookup(labels, min_nodes, ["component"])
    return joined.select("node", col("smallest").alias("component"))


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each node's component as ``output_col``. An isolated node is its own component."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias("_component")
    )
    labelled = join_lookup(df, labels, [node_col], "left")
    return labelled.withColumn(output_col, coalesce("_component", node_col)).drop(
        "_component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to its representative, the node that sorts first in its neighbourhood.

    Each ordering is used for two steps, which is enough to collapse any star graph. The first is
    the natural node order, because edges usually point to a group's smallest node.
    """

    def build_candidate(endpoint: str) -> Column:
        priority = xxhash64(lit(step // 2), endpoint) if step >= 2 else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("leader"))

    best_candidate = least(build_candidate("a"), build_candidate("b")).alias("offer")
    candidates = edges.select(best_candidate, explode(array("a", "b")).alias("node"))
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
