"""Predict whether a pull request will be merged, from the data available when it is opened."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.analytics.pull_requests import (
    PULL_REQUEST_KEY,
    first_event_where,
    filter_numbered_pull_request_events,
)
from forgelens.functions.hours import as_utc
from forgelens.functions.json_values import Json, with_json
from forgelens.models.classifier import classify
from forgelens.models.results import ModelResult
from forgelens.vocabulary import CLOSED, OPENED

# Values of ``author_association`` for people who belong to the project.
_INSIDER_ASSOCIATIONS = ("OWNER", "MEMBER", "COLLABORATOR")


def _extract_opening_features(pull_request: Json) -> dict[str, Column]:
    """Extract features from the opening event's payload.

    Missing values default to zero, and ``size_unknown`` flags a missing size.
    """
    sizes = {
        name: pull_request[name].integer()
        for name in ("additions", "deletions", "changed_files")
    }
    association = pull_request["author_association"].string()
    flags = {
        "size_unknown": sizes["additions"].isNull(),
        "is_draft": pull_request["draft"].boolean(),
        "by_insider": association.isin(*_INSIDER_ASSOCIATIONS),
        "by_past_contributor": association == "CONTRIBUTOR",
    }
    return {
        **{
            f"log_{name}": F.log1p(F.greatest(size, F.lit(0)))
            for name, size in sizes.items()
        },
        **{name: F.when(flag, 1.0).otherwise(0.0) for name, flag in flags.items()},
    }


def predict_merge_probabilities(
    events_df: DataFrame, holdout_start: datetime
) -> ModelResult:
    """Predict a ``merge_probability`` for each pull request that was both opened and closed.

    The model is trained on those opened before ``holdout_start`` and evaluated on the rest.
    """
    is_opening = F.col("pr_action") == OPENED
    features = _extract_opening_features(Json("payload")["pull_request"])
    opening_event = first_event_where(is_opening, *features)
    pr_events_df = filter_numbered_pull_request_events(events_df)
    examples_df = (
        with_json(pr_events_df, "payload", F.when(is_opening, F.col("raw_payload")))
        .withColumns(features)
        .groupBy(*PULL_REQUEST_KEY)
        .agg(
            (F.count_if("pr_merged") > 0).alias("was_merged"),
            F.bool_or(F.col("pr_action") == CLOSED).alias("was_closed"),
            opening_event.alias("opening"),
        )
        .filter(F.col("was_closed") & F.col("opening").isNotNull())
        .select(
            *PULL_REQUEST_KEY,
            "was_merged",
            (F.col("opening.created_at") >= F.lit(as_utc(holdout_start))).alias(
                "held_out"
            ),
            *(f"opening.{name}" for name in features),
        )
    )
    return classify(examples_df, list(features), "was_merged", "merge_probability")
