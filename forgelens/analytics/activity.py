"""Overall activity metrics, broken down by bot and human accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.text import null_if_empty
from forgelens.functions.utc import utc_day

_DIMENSIONS = ("activity_day", "event_type", "is_bot")


def activity_rollup(events: DataFrame) -> DataFrame:
    """Count events, actors and repositories by UTC day, event type and bot flag, with all subtotals.

    Rolled-up dimensions are null. A plain cube with two distinct counts would shuffle each event
    24 times. Instead, each actor and repository is pre-aggregated at the finest grain and its rows
    are co-located in one partition, so its subtotals need no further shuffle.
    """
    actor = null_if_empty("actor_login")
    repo = F.col("repo_id")
    null_value = F.lit(None)
    entities = F.array(
        F.struct(actor.alias("actor"), null_value.alias("repo")),
        F.struct(null_value.alias("actor"), repo.alias("repo")),
    )
    entity_counts = (
        events.withColumn("activity_day", utc_day("created_at"))
        .select(*_DIMENSIONS, F.inline(entities))
        .groupBy(*_DIMENSIONS, "actor", "repo")
        .agg(F.count("repo").alias("events"))
        .repartition("actor", "repo")
    )
    for dimension in _DIMENSIONS:
        entity_counts = entity_counts.withColumn(
            dimension, F.explode(F.array(dimension, null_value))
        )
    return (
        entity_counts.groupBy(*_DIMENSIONS, "actor", "repo")
        .agg(F.sum("events").alias("events"))
        .groupBy(*_DIMENSIONS)
        .agg(
            F.sum("events").alias("event_count"),
            F.count("actor").alias("actors"),
            F.count("repo").alias("repos"),
        )
    )
