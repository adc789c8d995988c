"""Screen accounts for staged activity with a classifier trained on reviewed candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.models.classifier import classify
from forgelens.models.event_mix import SHARE_COLUMNS, event_share_aggregates
from forgelens.models.results import ModelResult
from forgelens.models.staged_activity import SIGNAL_WEIGHTS, score_staged_activity
from forgelens.operators.joins import lookup_join
from forgelens.store.scratch import materialize

STAGED, GENUINE = "staged", "genuine"

_HOLDOUT_BUCKETS = 4


def label_reviewed_accounts(reviews: DataFrame, accounts: DataFrame) -> DataFrame:
    """Label each ``actor_login`` with ``reviewed_as_staged`` by majority vote, dropping ties.

    Only staged and genuine verdicts count. Review logins are entered by hand, so one with no exact
    match falls back to a trimmed, case-insensitive match, provided that match is unique.
    """
    verdict, normalized_login = (
        F.lower(F.trim(name)) for name in ("verdict", "actor_login")
    )
    vote_margins = reviews.groupBy("actor_login").agg(
        (F.count_if(verdict == STAGED) - F.count_if(verdict == GENUINE)).alias("lead")
    )
    unambiguous_logins = (
        accounts.groupBy(normalized_login.alias("folded"))
        .agg(F.when(F.count("*") == 1, F.min("actor_login")).alias("actor_login"))
        .dropna()
    )
    unmatched = vote_margins.join(accounts, "actor_login", "left_anti")
    normalized_unmatched = unmatched.select(normalized_login.alias("folded"), "lead")
    return (
        vote_margins.join(accounts, "actor_login", "left_semi")
        .unionByName(
            lookup_join(normalized_unmatched, unambiguous_logins, "folded").drop(
                "folded"
            )
        )
        .groupBy("actor_login")
        .agg((F.nullif(F.sum("lead"), F.lit(0)) > 0).alias("reviewed_as_staged"))
        .dropna()
    )


def screen_candidates(
    events: DataFrame, commits: DataFrame, reviews: DataFrame
) -> ModelResult:
    """Train on the reviews and return each account's ``staged_probability`` and ``main_sign``.

    A quarter of the labelled accounts, selected by login hash, is marked ``held_out`` for
    evaluation. Both ``held_out`` and ``reviewed_as_staged`` are null for unlabelled accounts.
    """
    signals = materialize(score_staged_activity(events, commits, min_events=1))
    is_held_out = F.pmod(F.xxhash64("actor_login"), F.lit(_HOLDOUT_BUCKETS)) == 0
    labels = label_reviewed_accounts(reviews, signals).withColumn(
        "held_out", is_held_out
    )
    # Take square roots because a signal's presence matters more than a small increase in strength.
    features = {name: F.sqrt(name) for name in (*SIGNAL_WEIGHTS, *SHARE_COLUMNS)}
    examples = (
        signals.join(
            events.groupBy("actor_login").agg(*event_share_aggregates()), "actor_login"
        )
        .join(labels, "actor_login", "left")
        .withColumns(features)
    )
    output_columns = (
        "actor_login",
        "event_count",
        "reviewed_as_staged",
        "held_out",
        "main_sign",
    )
    dataset = examples.select(*output_columns, *features)
    return classify(dataset, list(features), "reviewed_as_staged", "staged_probability")
