"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.operators.graph.edges import symmetrize_edges
from forgelens.operators.joins import lookup_join
from forgelens.store.scratch import materialize, save


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with a ``label`` that uniquely identifies its connected component.

    Each iteration labels every node with the minimum of itself and its neighbours, and the edges
    between the resulting clusters form the next, smaller graph. Nodes are ordered by hash, so a
    long chain contracts along its whole length instead of from one end.
    """
    hubs = memberships.groupBy("group").agg(
        F.min(_node_sort_key("member"))["node"].alias("hub")
    )
    edges = save(
        _distinct_edges(lookup_join(memberships, hubs, "group"), "member", "hub")
    )
    mappings = []
    while edges.count:
        min_node = F.min(F.least(_node_sort_key("node"), _node_sort_key("neighbour")))[
            "node"
        ]
        mapping = save(
            symmetrize_edges(edges.rows).groupBy("node").agg(min_node.alias("label"))
        )
        relabelled = lookup_join(edges.rows, mapping.rows.toDF("a", "label_a"), "a")
        relabelled = lookup_join(relabelled, mapping.rows.toDF("b", "label_b"), "b")
        with edges:
            edges = save(_distinct_edges(relabelled, "label_a", "label_b"))
        mappings.append(mapping)

    # Compose the mappings in reverse order, so that the large tables are joined only once.
    all_nodes = memberships.select(F.col("member").alias("node")).distinct()
    levels = [
        all_nodes.withColumn("label", F.col("node")),
        *(mapping.rows for mapping in mappings),
    ]
    labels = levels.pop()
    for level in reversed(levels):
        resolved = lookup_join(level, labels.toDF("label", "final"), "label", "left")
        labels = resolved.select("node", F.coalesce("final", "label").alias("label"))
    result = materialize(labels.toDF("member", "label"))
    for table in (edges, *mappings):
        table.discard()
    return result


def _node_sort_key(node_col: str) -> Column:
    return F.struct(F.xxhash64(node_col).alias("hash"), F.col(node_col).alias("node"))


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("a"), F.greatest(
        src_col, dst_col
    ).alias("b")
    return df.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
