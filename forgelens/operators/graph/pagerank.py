"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.operators.joins import lookup_join
from forgelens.store.scratch import materialize, save

# Iterations within one job reuse a single shuffle of the links.
_ITERATIONS_PER_JOB = 5


def pagerank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the ``score`` of each ``node`` in ``links`` (``source``, ``target``, ``weight``).

    Scores start uniform and always sum to 1. Teleport mass, including the whole score of a dangling
    node, is pooled and redistributed evenly. The pool is modelled as a virtual node with a null ID,
    so each iteration is just a join and a sum, with no total to collect on the driver.
    """
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("total"))
    factor = (damping * F.col("weight") / F.col("total")).alias("factor")
    link_transitions = materialize(
        lookup_join(links, out_weights, "source").select("source", "target", factor)
    )
    endpoints = F.array(
        F.struct(F.col("source").alias("target"), F.lit(1 - damping).alias("pooled")),
        F.struct("target", F.lit(1.0).alias("pooled")),
    )
    nodes = save(
        link_transitions.select(F.inline(endpoints))
        .groupBy("target")
        .agg(F.min("pooled").alias("pooled"))
    )
    from_pool = nodes.rows.select(
        "target", F.lit(1 / max(nodes.count, 1)).alias("factor")
    )
    to_nodes = link_transitions.unionByName(from_pool, allowMissingColumns=True)
    # Compute the pool's mass in the same iteration as the scores it derives from, so it does not lag.
    to_pool = (
        lookup_join(to_nodes, nodes.rows, "target")
        .groupBy("source")
        .agg(F.sum(F.col("factor") * F.col("pooled")).alias("factor"))
    )
    with save(to_nodes.unionByName(to_pool, allowMissingColumns=True)) as transitions:
        # The pool's outgoing factors are the uniform initial scores.
        initial_scores = transitions.rows.filter(F.col("source").isNull()).select(
            "target", "factor"
        )
        state = save(initial_scores.toDF("node", "score"))
        for completed in range(0, iterations, _ITERATIONS_PER_JOB):
            scores = state.rows
            for _ in range(min(_ITERATIONS_PER_JOB, iterations - completed)):
                scores = _propagate_scores(transitions.rows, scores)
            with state:
                state = save(scores)
    return state.rows.dropna(subset="node")


def _propagate_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    return (
        lookup_join(transitions, scores.withColumnRenamed("node", "source"), "source")
        .groupBy(F.col("target").alias("node"))
        .agg(F.sum(F.col("score") * F.col("factor")).alias("score"))
    )
