"""Resolve each node's root ancestor by pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.numbers import zero_if_null
from forgelens.operators.joins import lookup_join
from forgelens.store.scratch import MaterializedResult, save


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to rows of ``node`` and its single ``parent``.

    Both are null for a node whose ancestors lead into a cycle. Each iteration doubles the distance
    traversed. If an iteration resolves no new nodes, only cycles remain and the loop stops.
    """
    state = _save_state(
        parents.select(
            "node",
            "parent",
            F.col("parent").alias("ancestor"),
            F.lit(1).cast("bigint").alias("depth"),
            F.lit(False).alias("rooted"),
        )
    )
    while state.metrics["searching"]:
        with state as previous:
            state = _save_state(_jump_pointers(previous.rows))
        if state.metrics == previous.metrics:
            break
    is_rooted = F.col("rooted")
    return state.rows.select(
        "node",
        "parent",
        F.when(is_rooted, F.col("ancestor")).alias("root"),
        F.when(is_rooted, F.col("depth")).alias("depth"),
    )


def _save_state(state: DataFrame) -> MaterializedResult:
    return save(state, searching=F.count_if(~F.col("rooted")))


def _jump_pointers(state: DataFrame) -> DataFrame:
    next_pointers = state.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "depth", "rooted").alias("next"),
    )
    advanced = lookup_join(
        state.filter(~F.col("rooted")), next_pointers, "ancestor", "left"
    ).select(
        "node",
        "parent",
        F.coalesce("next.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + zero_if_null("next.depth")).alias("depth"),
        F.coalesce("next.rooted", F.lit(True)).alias("rooted"),
    )
    return state.filter("rooted").unionByName(advanced)
