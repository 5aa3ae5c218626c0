"""Connected components by hooking and shortcutting (Liu and Tarjan 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from halfstar.operators.joins import KeyProfile, lookup_join
from halfstar.sources.sizes import size_of
from halfstar.sources.workspace import IterationCheckpointer, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for ``links (a, b)``, where the root is the component's smallest node.

    Roots themselves are omitted. The iteration count is logarithmic in the longest path length.
    Each iteration is materialized, and a node's neighbours are never collected in a single task.
    """
    checkpointer = IterationCheckpointer(links.sparkSession)
    edges = _build_edges(links, col("a"), col("b"))
    while True:
        with checkpointer.next():
            edges = materialize(edges)
            unconverged = materialize(_find_unconverged_nodes(edges))
        if not size_of(unconverged).n_rows:
            return edges
        edges = _contract_edges(edges, unconverged)


def _build_edges(df: DataFrame, a: Column, b: Column) -> DataFrame:
    endpoints = greatest(a, b).alias("node"), least(a, b).alias("root")
    return df.select(*endpoints).filter("node != root").distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with ``degree`` > 1 and a smaller neighbour; the smallest is the ``parent``."""
    by_node = edges.union(edges.select("root", lit(None))).groupBy("node")
    nodes = by_node.agg(F.min("root").alias("parent"), count("*").alias("degree"))
    return nodes.filter("parent IS NOT NULL AND degree > 1")


def _contract_edges(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Link each node to its grandparent and move all other edges to their endpoints' parents."""
    profile = KeyProfile(unconverged, "node", count="degree")

    def with_parent(df: DataFrame, node_col: str) -> DataFrame:
        joined = lookup_join(df, unconverged, "node", profile=profile).drop("degree")
        return joined.withColumnsRenamed(
            {"node": node_col, "parent": f"{node_col}_parent"}
        )

    df = with_parent(
        with_parent(edges, "high").withColumnRenamed("root", "node"), "low"
    )
    is_non_parent_edge = col("high_parent") != col("low")
    high = when(is_non_parent_edge, col("high_parent")).otherwise(col("high"))
    return _build_edges(df, high, coalesce("low_parent", "low"))
