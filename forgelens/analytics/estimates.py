"""Approximate metrics from fixed-size sketches, which are built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.analytics.pull_requests import compute_pull_request_milestones
from forgelens.functions.utc import SECOND, to_micros, micros_between, utc_day
from forgelens.operators.joins import lookup_join
from forgelens.store.scratch import materialize
from forgelens.tables import Table

# Merge sketches in batches first, so that no single task receives every sketch of a large scan.
_SKETCHES_PER_TASK = 1000

DAILY_ACTOR_SKETCHES = Table(
    "daily_actor_sketches",
    """event_type string NOT NULL, activity_day date NOT NULL, event_count bigint NOT NULL,
    actors binary NOT NULL""",
    key=("event_type", "activity_day"),
)


def build_daily_actor_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of actors for each event type and UTC day.

    At the default precision, a sketch uses at most 16 KB and has a standard error of 0.8%.
    """
    return (
        events.filter(F.col("actor_login") != "")
        .groupBy("event_type", utc_day("created_at").alias("activity_day"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg("actor_login", precision).alias("actors"),
        )
    )


def estimate_active_developers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct actors per event type from the daily sketches."""
    cumulative_window = Window.partitionBy("event_type").orderBy("activity_day")
    return sketches.select(
        "event_type",
        "activity_day",
        "event_count",
        F.hll_sketch_estimate("actors").alias("daily_actors"),
        F.hll_sketch_estimate(F.hll_union_agg("actors").over(cumulative_window)).alias(
            "actors_to_date"
        ),
    )


def estimate_merge_time_quantiles(
    events: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 pull request open-to-merge time for each language.

    Each estimate is an observed duration with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = (50, 90, 99)
    seconds_to_merge = micros_between("opened_at", "merged_at") / to_micros(SECOND)
    quantiles = F.percentile_approx(
        seconds_to_merge, [p / 100 for p in percentiles], accuracy
    )
    return (
        compute_pull_request_milestones(events)
        .filter(F.col("language").isNotNull() & (seconds_to_merge >= 0))
        .groupBy("language")
        .agg(
            F.count("*").alias("pull_requests"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    events: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the actors and repositories with more than ``share`` of all events, in a single pass.

    The count error is less than ``error`` times the total number of events, so values less than
    ``error`` below ``share`` may be returned as false positives.
    """
    if not 0 < error < share:
        raise ValueError(
            f"error must lie between 0 and the share {share}, not at {error}"
        )
    threshold = share - error / 2
    top_k = math.ceil(1 / (share - error))
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    num_counters = max(math.ceil(3.5 / (error / 2)), top_k)
    dimensions = {
        "actor": F.col("actor_login"),
        "repo": F.col("repo_id").cast("string"),
    }
    sketches = (
        F.call_function("approx_top_k_accumulate", column, F.lit(num_counters)).alias(
            name
        )
        for name, column in dimensions.items()
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"))
    top_items = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k))
    return (
        events.withColumn(
            "bundle", F.floor(F.spark_partition_id() / _SKETCHES_PER_TASK)
        )
        .groupBy("bundle")
        .agg(F.count("*").alias("events"), *sketches)
        .unpivot("events", list(dimensions), "dimension", "sketch")
        .groupBy("dimension")
        .agg(F.sum("events").alias("events"), top_items.alias("top"))
        .select(
            "dimension", "events", F.inline("top").alias("hitter", "estimated_events")
        )
        .filter(F.col("estimated_events") > threshold * F.col("events"))
        .drop("events")
    )


def estimate_network_reach(contributions: DataFrame, precision: int = 11) -> DataFrame:
    """Estimate the number of other logins within one and two hops of each login.

    HyperLogLog sketches of logins are propagated between repositories and their contributors
    (Boldi, Rosa and Vigna, 2011). At the default precision, a sketch uses at most 2 KB and has a
    standard error of 2.3%.
    """
    edges = materialize(contributions.select("actor_login", "repo_id").distinct())
    sketch_union = F.hll_union_agg("logins").alias("logins")
    # Hash logins first, because HLL sketches ignore empty strings.
    contributor_sketches = edges.groupBy("repo_id").agg(
        F.hll_sketch_agg(F.xxhash64("actor_login"), precision).alias("logins")
    )
    one_hop = materialize(
        lookup_join(edges, contributor_sketches, "repo_id")
        .groupBy("actor_login")
        .agg(F.count("*").alias("repos"), sketch_union)
    )
    repo_neighborhoods = (
        lookup_join(edges, one_hop, "actor_login").groupBy("repo_id").agg(sketch_union)
    )
    two_hops = (
        lookup_join(edges, repo_neighborhoods, "repo_id")
        .groupBy("actor_login")
        .agg(sketch_union)
    )

    neighbor_count = F.greatest(F.hll_sketch_estimate("logins") - 1, F.lit(0))
    return (
        one_hop.select("actor_login", "repos", neighbor_count.alias("within_one_hop"))
        .join(
            two_hops.select("actor_login", neighbor_count.alias("within_two_hops")),
            "actor_login",
        )
        .withColumn("within_two_hops", F.greatest("within_one_hop", "within_two_hops"))
    )
