"""Per-developer metrics for activity volume and consistency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.analytics.pull_requests import (
    PULL_REQUEST_KEY,
    filter_numbered_pull_request_events,
)
from forgelens.functions.numbers import floor_div, zero_if_null
from forgelens.functions.utc import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    period_number,
)
from forgelens.operators.ranking import first_per_key
from forgelens.tables import Table
from forgelens.vocabulary import OPENED, PULL_REQUEST, PUSH

PROFILES = Table(
    "developer_profiles",
    """login string NOT NULL, event_count bigint NOT NULL, pushes bigint NOT NULL,
    last_active timestamp, prs_authored bigint NOT NULL, prs_merged bigint NOT NULL,
    top_language string, commits_pushed bigint NOT NULL, repos_contributed bigint NOT NULL""",
    key=("login",),
)


def build_developer_profiles(
    events: DataFrame, commits: DataFrame, contributions: DataFrame
) -> DataFrame:
    """Summarize activity, pull requests, commits and top language for each actor or PR author."""
    activity_stats = events.groupBy(F.col("actor_login").alias("login")).agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_type") == PUSH).alias("pushes"),
        F.max("created_at").alias("last_active"),
    )
    authored_events = events.withColumnRenamed("pr_author_login", "login").dropna(
        subset="login"
    )
    pr_number = F.when(F.col("event_type") == PULL_REQUEST, F.col("pr_number"))
    pr_stats = (
        authored_events.withColumn("pr_number", pr_number)
        .groupBy("login", *PULL_REQUEST_KEY)
        .agg(F.bool_or("pr_merged").alias("merged"))
        .groupBy("login")
        .agg(
            F.count("pr_number").alias("prs_authored"),
            F.count(F.when(F.col("merged"), F.col("pr_number"))).alias("prs_merged"),
        )
    )
    language_counts = (
        filter_numbered_pull_request_events(authored_events)
        .filter(F.col("pr_merged") & F.col("pr_language").isNotNull())
        .groupBy("login", F.col("pr_language").alias("top_language"))
        .count()
    )
    top_languages = first_per_key(
        language_counts, ["login"], [F.desc("count"), "top_language"]
    )
    commit_counts = commits.groupBy(F.col("pusher_login").alias("login")).agg(
        F.count("*").alias("commits_pushed")
    )
    repo_counts = contributions.groupBy(F.col("actor_login").alias("login")).agg(
        F.count_distinct("repo_id").alias("repos_contributed")
    )
    return (
        activity_stats.join(pr_stats, "login", "full")
        .filter(F.col("login") != "")
        .join(top_languages.drop("count"), "login", "left")
        .join(commit_counts, "login", "left")
        .join(repo_counts, "login", "left")
        .fillna(0)
    )


def compute_sustained_activity(events: DataFrame) -> DataFrame:
    """Measure how evenly each non-bot login's pushes and opened pull requests are spread over time.

    Contributions are pre-aggregated by second and then by hour, so a window partition holds at most
    the seconds of one hour or the active hours of one login.
    """
    is_pr_opened = (F.col("event_type") == PULL_REQUEST) & (
        F.col("pr_action") == OPENED
    )
    is_human = ~F.col("is_bot") & (F.col("actor_login") != "")
    activity_by_second = (
        events.filter(is_human & ((F.col("event_type") == PUSH) | is_pr_opened))
        .groupBy("actor_login", period_number("created_at", SECOND).alias("second"))
        .agg(
            F.count("*").alias("contributions"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .withColumn("hour", period_number("first_at", HOUR))
    )
    hour_window = Window.partitionBy("actor_login", "hour").orderBy("second")
    activity_by_hour = (
        activity_by_second.withColumn(
            "gap", micros_between(F.lag("last_at").over(hour_window), "first_at")
        )
        .groupBy("actor_login", "hour")
        .agg(
            F.sum("contributions").alias("contributions"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("gap").alias("gap"),
        )
        .withColumn("day", period_number("first_at", DAY))
    )

    login_window = Window.partitionBy("actor_login").orderBy("hour")
    gap_before = micros_between(F.lag("last_at").over(login_window), "first_at")
    day = F.col("day")
    is_streak_start = F.coalesce(day - F.lag(day).over(login_window) > 1, F.lit(True))
    total = F.sum("contributions")
    longest_gap = floor_div(zero_if_null(F.max("gap")), to_micros(SECOND))
    return (
        activity_by_hour.withColumns(
            {
                "gap": F.greatest("gap", gap_before),
                "streak_start": F.when(is_streak_start, day),
            }
        )
        .withColumn("streak", day - F.max("streak_start").over(login_window) + 1)
        .groupBy("actor_login")
        .agg(
            total.alias("contributions"),
            F.count_distinct(day).alias("active_days"),
            F.max("streak").alias("longest_streak_days"),
            F.when(total > 1, longest_gap).alias("longest_gap_seconds"),
            (F.max("contributions") / total).alias("busiest_hour_share"),
        )
    )
