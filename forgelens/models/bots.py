"""Behaviour-based bot detection, for bots that cannot be identified by their login."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.utc import HOUR, period_number
from forgelens.models.classifier import classify
from forgelens.models.event_mix import SHARE_COLUMNS, event_share_aggregates
from forgelens.models.results import ModelResult
from forgelens.vocabulary import CLOSED, ISSUE, RELEASE

_HOLDOUT_BUCKETS = 4


def build_behaviour_features(events_df: DataFrame, min_events: int) -> DataFrame:
    """Return the ``flagged`` label and features of each account with at least ``min_events``.

    No feature depends on the label, the text of a login or the value of an id.
    """
    account_events_df = events_df.filter(F.col("actor_login") != "")
    event_count = F.count("*")
    share_conditions = {
        "closing_share": F.col("pr_action") == CLOSED,
        "reporting_share": F.col("event_type") == ISSUE,
        "releasing_share": F.col("event_type") == RELEASE,
    }
    shares_df = account_events_df.groupBy("actor_login").agg(
        F.bool_or("is_bot").alias("flagged"),
        event_count.alias("events"),
        *(
            (F.count_if(condition) / event_count).alias(name)
            for name, condition in share_conditions.items()
        ),
        *event_share_aggregates(),
    )
    distinct_counts_df = account_events_df.groupBy("actor_login").agg(
        F.log(F.count_distinct("repo_id")).alias("log_repos"),
        F.log(F.count_distinct(period_number("created_at", HOUR))).alias(
            "log_active_hours"
        ),
    )
    # Take square roots: whether an activity occurs at all matters more than a slightly higher share.
    sqrt_shares = {name: F.sqrt(name) for name in (*SHARE_COLUMNS, *share_conditions)}
    return (
        shares_df.filter(F.col("events") >= min_events)
        .join(distinct_counts_df, "actor_login")
        .withColumns({**sqrt_shares, "log_events": F.log("events")})
        .drop("events")
    )


def score_bots(events_df: DataFrame, min_events: int = 5) -> ModelResult:
    """Compute a ``bot_score`` for each account, using the login-based bot flag as the label.

    A quarter of the accounts, selected by a hash of the login, is held out for evaluation.
    """
    accounts_df = build_behaviour_features(events_df, min_events)
    feature_cols = [
        name for name in accounts_df.columns if name not in ("actor_login", "flagged")
    ]
    is_held_out = F.pmod(F.xxhash64("actor_login"), F.lit(_HOLDOUT_BUCKETS)) == 0
    return classify(
        accounts_df.withColumn("held_out", is_held_out),
        feature_cols,
        "flagged",
        "bot_score",
    )
