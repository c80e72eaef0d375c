"""Connected components using randomised graph contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
It converges in a logarithmic number of iterations even on long chains, and the graph shrinks with
each one. Every iteration is materialized to keep query plans short and tolerate executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.sources.scratch import materialize, materialize_if_any, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) labels for a two-column undirected edge list.

    Each label is a deterministically chosen node of the component. Nodes with no edge to another
    node are omitted. Convergence is faster when high-degree nodes are in the second column.
    """
    leader_mappings: list[DataFrame] = []
    graph = _materialize_edges(edges)
    while graph is not None:
        leaders = materialize(
            _select_leaders(graph, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        relabelled = _relabel(_relabel(graph, "a", leaders), "b", leaders)
        contracted = _materialize_edges(
            relabelled.select(F.least("a", "b"), F.greatest("a", "b"))
        )
        release(graph)
        graph = contracted

    labels = edges.limit(0).toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labels = _relabel(leaders, "component", labels)
    labels = materialize(labels, "components")
    release(*leader_mappings)
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the minimum hash among itself and its neighbours.

    In the first iteration only the second endpoint of an edge is eligible, which contracts a star
    graph in a single pass.
    """

    def build_priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"), F.col(endpoint).alias("id")
        )

    candidate = (
        F.least(build_priority("a"), build_priority("b"))
        if seed
        else build_priority("b")
    )
    return (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.min(candidate)["id"].alias("component"))
    )


def _relabel(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    joined = df.join(leaders.toDF(node_col, "_leader"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        df.columns
    )


def _materialize_edges(edges: DataFrame) -> DataFrame | None:
    non_loop_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return materialize_if_any(non_loop_edges.distinct(), "edges")
