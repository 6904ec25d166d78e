"""Connected components by iterative graph contraction.

In each iteration, every node picks a leader: the lowest-ranked node among itself and its neighbours. Edges are then
relabelled with these leaders and self-loops are dropped. The first iterations rank nodes by value, which resolves stars
and cliques immediately. Later ones use a pseudorandom order, so the graph shrinks by a constant factor per iteration in
expectation and even a long chain needs only O(log n) iterations. See Bögeholz, Brand and Todor, "In-database
connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from casesift.execution import materialize
from casesift.frames import unpivot_records

PASSES_BY_VALUE = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the minimum reachable node. Ignore self-loops."""
    edges = materialize(_normalize_edges(edges))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(
            _normalize_edges(relabel(relabel(edges, "a", leaders), "b", leaders))
        )
    used_hash_order = len(leader_mappings) > PASSES_BY_VALUE

    # Mappings shrink with each iteration, so composing them in reverse keeps all but the last join small.
    components = leader_mappings.pop() if leader_mappings else edges
    for leaders in reversed(leader_mappings):
        components = materialize(relabel(leaders, "leader", components))
    if used_hash_order:
        min_nodes = materialize(
            components.groupBy("leader").agg(F.min("node").alias("least"))
        )
        components = materialize(relabel(components, "leader", min_nodes))
    return components.toDF("node", "component")


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` using a two-column (old, new) mapping. Unmapped nodes are left unchanged."""
    joined = df.join(mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def priority(node_column: str) -> Column:
        return (
            col(node_column)
            if iteration < PASSES_BY_VALUE
            else xxhash64(lit(iteration), node_column)
        )

    leader = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        unpivot_records(
            *[{"node": col(endpoint), "leader": leader} for endpoint in "ab"]
        )
    )
    return candidates.groupBy("node").agg(
        min_by("leader", priority("leader")).alias("leader")
    )
