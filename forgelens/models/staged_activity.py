"""Score accounts for staged (artificially inflated) activity, so that recruiters can discount it.

The score is unsupervised and combines interpretable signals; ``screening`` learns weights for the
same signals from reviewed accounts. Each signal is a smoothed ratio from 0 to 1, the fraction of:

``trivial_self_merges``
    merged pull requests that were merged by their author and change only a few lines
``rushed_merges``
    merged pull requests that were merged, by anyone, within minutes of being opened
``repeated_messages``
    commit pairs with the same message, ignoring numbers
``recycled_commits``
    pushed commits that the account has pushed before
``empty_pushes``
    pushes without commits
``clockwork_timing``
    push intervals of a minute or more that are about as long as the previous interval
``push_bursts``
    push intervals shorter than a minute
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.analytics.pull_requests import (
    PULL_REQUEST_KEY,
    filter_merge_events,
    build_pull_request_lifecycle,
)
from forgelens.functions.json_values import Json, with_json
from forgelens.functions.numbers import floor_div, zero_if_null
from forgelens.functions.utc import DAY, SECOND
from forgelens.store.scratch import materialize
from forgelens.vocabulary import PUSH

# The score each signal produces on its own when its value is 1.
SIGNAL_WEIGHTS = {
    "trivial_self_merges": 0.9,
    "rushed_merges": 0.8,
    "repeated_messages": 0.7,
    "recycled_commits": 0.5,
    "empty_pushes": 0.5,
    "clockwork_timing": 0.9,
    "push_bursts": 0.7,
}

# Pseudocount added to each denominator, so that a few suspicious events cannot give a high score.
SMOOTHING_COUNT = 5

MAX_TRIVIAL_LINES = 5
RUSHED_MERGE_SECONDS = 240
BURST_SECONDS = 60
# Two intervals count as equal if they differ by less than this fraction of the later one.
REGULAR_INTERVAL_TOLERANCE = 0.02


def score_staged_activity(
    events: DataFrame, commits: DataFrame, min_events: int = 5
) -> DataFrame:
    """Return each account's signals, its ``score`` from 0 to 1 and its strongest signal.

    Only accounts with at least ``min_events`` events are included. Known bots are scored too, and
    flagged by ``is_bot``.
    """
    events_with_actor = events.filter(F.col("actor_login") != "")
    accounts = (
        events_with_actor.groupBy("actor_login")
        .agg(F.count("*").alias("event_count"), F.bool_or("is_bot").alias("is_bot"))
        .filter(F.col("event_count") >= min_events)
    )
    pushes = materialize(_extract_pushes(events_with_actor))
    for signal_df in (
        _score_trivial_self_merges(events),
        _score_rushed_merges(events),
        _score_repeated_messages(pushes),
        _score_recycled_commits(commits),
        _score_empty_pushes(pushes),
        _score_push_timing(pushes),
    ):
        accounts = accounts.join(signal_df, "actor_login", "left")

    weighted_signals = {
        name: weight * F.col(name) for name, weight in SIGNAL_WEIGHTS.items()
    }
    # Combine signals with a noisy-OR: one strong signal is enough, and weak ones accumulate.
    score = 1 - reduce(mul, (1 - signal for signal in weighted_signals.values()))
    strongest = F.greatest(
        *(
            F.struct(signal.alias("sign"), F.lit(name).alias("name"))
            for name, signal in weighted_signals.items()
        )
    )
    return accounts.fillna(0.0, list(SIGNAL_WEIGHTS)).withColumns(
        {"score": score, "main_sign": F.when(score > 0, strongest["name"])}
    )


def _smoothed_ratio(suspicious_count: Column, total: Column, name: str) -> Column:
    return (suspicious_count / (total + SMOOTHING_COUNT)).alias(name)


def _extract_pushes(events: DataFrame) -> DataFrame:
    """Return each push's time, with the ``sha`` and hashed ``message`` of each of its commits."""

    def hash_message(commit: Column) -> Column:
        normalized_message = F.regexp_replace(commit["message"], r"\d+", "0")
        return commit.withField(
            "message",
            F.when(normalized_message.isNotNull(), F.xxhash64(normalized_message)),
        )

    payload_commits = Json("payload")["commits"].read(
        "array<struct<sha string, message string>>"
    )
    parsed = with_json(
        events.filter(F.col("event_type") == PUSH), "payload", "raw_payload"
    )
    return parsed.select(
        "actor_login",
        F.unix_seconds("created_at").alias("second"),
        F.transform(payload_commits, hash_message).alias("commits"),
    )


def _score_trivial_self_merges(events: DataFrame) -> DataFrame:
    is_self_merge = F.col("actor_login") == F.col("pr_author_login")
    pull_request = Json("payload")["pull_request"]
    lines_changed = F.try_add(
        pull_request["additions"].integer(),
        zero_if_null(pull_request["deletions"].integer()),
    )
    return (
        with_json(
            filter_merge_events(events),
            "payload",
            F.when(is_self_merge, F.col("raw_payload")),
        )
        .groupBy("pr_author_login", *PULL_REQUEST_KEY)
        .agg(F.bool_or(lines_changed <= MAX_TRIVIAL_LINES).alias("trivial"))
        .groupBy(F.col("pr_author_login").alias("actor_login"))
        .agg(
            _smoothed_ratio(F.count_if("trivial"), F.count("*"), "trivial_self_merges")
        )
    )


def _score_rushed_merges(events: DataFrame) -> DataFrame:
    rushed_count = F.count_if(F.col("seconds_to_merge") < RUSHED_MERGE_SECONDS)
    by_author = build_pull_request_lifecycle(events).groupBy(
        F.col("author").alias("actor_login")
    )
    return by_author.agg(
        _smoothed_ratio(rushed_count, F.count("seconds_to_merge"), "rushed_merges")
    )


def _score_repeated_messages(pushes: DataFrame) -> DataFrame:
    """Score matching commit pairs, not repeats, since any active committer repeats a message."""
    uses = F.col("uses")
    avg_duplicates_per_commit = F.sum(uses * (uses - 1.0)) / F.sum(uses)
    return (
        pushes.select("actor_login", F.inline("commits"))
        .dropna(subset="message")
        .groupBy("actor_login", "message")
        .agg(
            (F.count_distinct("sha") + F.count_if(F.col("sha").isNull())).alias("uses")
        )
        .groupBy("actor_login")
        .agg(
            _smoothed_ratio(avg_duplicates_per_commit, F.sum(uses), "repeated_messages")
        )
    )


def _score_recycled_commits(commits: DataFrame) -> DataFrame:
    duplicate_count = F.count("sha") - F.count_distinct("sha")
    by_pusher = commits.groupBy(F.col("pusher_login").alias("actor_login"))
    return by_pusher.agg(
        _smoothed_ratio(duplicate_count, F.count("sha"), "recycled_commits")
    )


def _score_empty_pushes(pushes: DataFrame) -> DataFrame:
    empty_count = F.count_if(F.array_size("commits") == 0)
    return pushes.groupBy("actor_login").agg(
        _smoothed_ratio(empty_count, F.count("*"), "empty_pushes")
    )


def _score_push_timing(pushes: DataFrame) -> DataFrame:
    """Score push intervals per day over distinct seconds, which bounds each window partition."""
    second = F.col("second")
    day_window = Window.partitionBy(
        "actor_login", floor_div(second, DAY // SECOND)
    ).orderBy(second)
    prev_interval = second - F.lag(second).over(day_window)
    next_interval = F.lead(second).over(day_window) - second
    relative_change = F.when(
        next_interval >= BURST_SECONDS,
        F.abs(next_interval - prev_interval) / next_interval,
    )
    regular_count = F.count_if(F.col("change") < REGULAR_INTERVAL_TOLERANCE)
    burst_count = F.count_if(F.col("pause") < BURST_SECONDS)
    return (
        pushes.select("actor_login", "second")
        .distinct()
        .withColumns({"pause": next_interval, "change": relative_change})
        .groupBy("actor_login")
        .agg(
            _smoothed_ratio(regular_count, F.count("change"), "clockwork_timing"),
            _smoothed_ratio(burst_count, F.count("pause"), "push_bursts"),
        )
    )
