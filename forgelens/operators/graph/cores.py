"""K-core decomposition by iterated h-index (Montresor, De Pellegrini and Miorandi, 2011)."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.operators.graph.edges import symmetrize_edges, compute_degrees
from forgelens.operators.joins import lookup_join, prefilter_by_batch_keys
from forgelens.store.scratch import MaterializedResult, materialize, save

# Each iteration saves a layer of only the decreased estimates. Beyond this many, they are compacted.
_MAX_LAYERS = 8


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and its exact ``core`` number.

    The core number is the largest k such that the node is in a subgraph of minimum degree k.
    Estimates start at the degree and only decrease. After the first iteration, only the neighbours
    of updated nodes are recomputed, and only their edges are shuffled.
    """
    arcs = symmetrize_edges(edges)
    layers = [materialize(compute_degrees(edges).withColumn("core", F.col("degree")))]
    updates = _fallen(arcs, layers[0])
    while updates.count:
        layers.append(updates.rows)
        if len(layers) > _MAX_LAYERS:
            layers = [
                materialize(_min_core_estimates(reduce(DataFrame.unionByName, layers)))
            ]
        affected_nodes = _select_neighbours(
            prefilter_by_batch_keys(arcs, updates.rows, ["node"], updates.count)
        )
        with save(
            prefilter_by_batch_keys(
                arcs, affected_nodes, ["node"], updates.metrics["arcs"]
            )
        ) as affected_arcs:
            required_nodes = _select_neighbours(affected_arcs.rows).unionByName(
                affected_arcs.rows.select("node")
            )
            all_estimates = reduce(DataFrame.unionByName, layers)
            estimates = _min_core_estimates(
                prefilter_by_batch_keys(
                    all_estimates, required_nodes, ["node"], 2 * affected_arcs.count
                )
            )
            updates = _fallen(affected_arcs.rows, estimates)
    return _min_core_estimates(reduce(DataFrame.unionByName, layers))


def _select_neighbours(arcs: DataFrame) -> DataFrame:
    return arcs.select(F.col("neighbour").alias("node"))


def _min_core_estimates(estimates: DataFrame) -> DataFrame:
    return estimates.groupBy("node", "degree").agg(F.min("core").alias("core"))


def _fallen(arcs: DataFrame, estimates: DataFrame) -> MaterializedResult:
    """Return the nodes whose estimate decreases to the h-index of their neighbours' estimates.

    Each window partition has one row per distinct estimate, so its size is bounded by roughly the
    square root of the edge count.
    """
    neighbour_estimates = estimates.select(
        F.col("node").alias("neighbour"), F.col("core").alias("estimate")
    )
    highest_first = Window.partitionBy("node").orderBy(F.desc("estimate"))
    updates = (
        lookup_join(arcs, neighbour_estimates, "neighbour")
        .groupBy("node", "estimate")
        .agg(F.count("*").alias("neighbours"))
        .withColumn("at_least", F.sum("neighbours").over(highest_first))
        .groupBy("node")
        .agg(F.max(F.least("estimate", "at_least")).alias("supported"))
        .join(estimates, "node")
        .filter(F.col("supported") < F.col("core"))
        .select("node", "degree", F.col("supported").alias("core"))
    )
    return save(updates, arcs=F.sum("degree"))
