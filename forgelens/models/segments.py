"""Cluster developers into working styles by their event type distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.models.event_mix import SHARE_COLUMNS, event_share_aggregates
from forgelens.models.kmeans import (
    fit_centres,
    nearest_centroid,
    squared_distances,
    weighted_mean,
)
from forgelens.models.results import ModelResult, log_and_build_result
from forgelens.store.scratch import materialize, save


def developer_segments(
    events: DataFrame, segments: int = 6, min_events: int = 5
) -> ModelResult:
    """Assign each developer a k-means ``segment`` and compute the distance to its centroid.

    Identical profiles are fitted as one weighted point. The quality metrics list each segment's
    size and mean profile.
    """
    profiles = materialize(
        events.filter(~F.col("is_bot") & (F.col("actor_login") != ""))
        .groupBy("actor_login")
        .agg(F.count("*").alias("event_count"), *event_share_aggregates())
        .filter(F.col("event_count") >= min_events)
    )
    with save(
        profiles.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("weight"))
    ) as points:
        segment = nearest_centroid(
            SHARE_COLUMNS, fit_centres(points.rows, SHARE_COLUMNS, max(segments, 1))
        )
        means = (weighted_mean(share).alias(share) for share in SHARE_COLUMNS)
        by_segment = points.rows.groupBy(segment.alias("segment"))
        summaries = sorted(
            by_segment.agg(F.sum("weight").alias("developers"), *means).collect()
        )

    distances = squared_distances(
        SHARE_COLUMNS, [[row[share] for share in SHARE_COLUMNS] for row in summaries]
    )
    segment_ids = F.lit([row.segment for row in summaries]).cast("array<int>")
    distance = F.sqrt(F.map_from_arrays(segment_ids, distances)[F.col("segment")])
    assignments = profiles.withColumn("segment", segment).select(
        "actor_login", "event_count", "segment", distance.alias("centre_distance")
    )
    return log_and_build_result(
        "segment", assignments, {"segments": [row.asDict() for row in summaries]}
    )
