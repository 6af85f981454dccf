"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.llm.corpus import store
from grainmill.operators.skew import n_rows, join_skewed


def _min_hash_neighbours(edges: DataFrame) -> DataFrame:
    """Assign each edge endpoint a representative (`leader`): the lowest-hash node among itself and its neighbours."""
    min_hash_node = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return endpoints.groupBy("node").agg(
        n_rows(), F.min_by("leader", F.xxhash64("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Merge nodes that share a representative, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined_df = join_skewed(
            edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _resolve_representatives(
    representatives: DataFrame, final_labels: DataFrame
) -> DataFrame:
    """Replace each node's representative with its final label from later iterations, if it has one."""
    root_lookup = final_labels.select(
        F.col("node").alias("leader"), F.col("leader").alias("last")
    )
    resolved_df = (
        representatives.groupBy("leader")
        .agg(n_rows())
        .join(root_lookup, "leader", "left")
    )
    joined_df = join_skewed(
        representatives.select("node", "leader"), store(resolved_df), ["leader"]
    )
    return joined_df.select("node", F.coalesce("last", "leader").alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` id to each `node` of an edge list with bigint columns `a` and `b`.

    Each iteration contracts nodes into a neighbour. Choosing it by hash rather than by value shrinks even a long
    chain by a constant factor, so the iteration count is logarithmic. Converged components incur no further work.
    """
    mappings = []
    edges = store(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(store(_min_hash_neighbours(edges)))
        edges = store(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for representatives in reversed(mappings):
        labels = _resolve_representatives(representatives, labels)
    return labels.select("node", F.col("leader").alias("component"))
