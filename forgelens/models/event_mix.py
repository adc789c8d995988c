"""An account's distribution of event types, as shares that sum to 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelens.vocabulary import (
    FORK,
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PUSH,
    REVIEW,
    STAR,
)

_EVENT_TYPES_BY_SHARE = {
    "push_share": (PUSH,),
    "pull_request_share": (PULL_REQUEST,),
    "review_share": (REVIEW,),
    "issue_share": (ISSUE, ISSUE_COMMENT),
    "interest_share": (STAR, FORK),
}

SHARE_COLUMNS = (*_EVENT_TYPES_BY_SHARE, "other_share")


def event_share_aggregates() -> list[Column]:
    """Return one aggregate expression over events for each column in ``SHARE_COLUMNS``."""
    event_type = F.col("event_type")
    conditions = [event_type.isin(*types) for types in _EVENT_TYPES_BY_SHARE.values()]
    conditions.append(
        ~event_type.isin(
            [name for types in _EVENT_TYPES_BY_SHARE.values() for name in types]
        )
    )
    return [
        (F.count_if(c) / F.count("*")).alias(name)
        for name, c in zip(SHARE_COLUMNS, conditions)
    ]
