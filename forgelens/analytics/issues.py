"""Time to first response for new issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.json_values import Json, with_json
from forgelens.functions.utc import whole_seconds_between
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_key
from forgelens.vocabulary import ISSUE, ISSUE_COMMENT, OPENED

_ISSUE_KEY = ["repo_id", "issue_number"]
_EVENT_ORDER = ["created_at", "event_id"]


def _get_issue_events(events: DataFrame, event_type: str) -> DataFrame:
    parsed = with_json(
        events.filter(F.col("event_type") == event_type), "payload", "raw_payload"
    )
    issue_events = parsed.withColumn(
        "issue_number", Json("payload")["issue.number"].integer()
    )
    return issue_events.filter(F.col("issue_number").isNotNull())


def compute_issue_first_response(events: DataFrame) -> DataFrame:
    """Return each opened issue with its first responder and response time, if any.

    Comments by bots and by the issue's author do not count as responses.
    """
    opened_events = _get_issue_events(events, ISSUE).filter(
        Json("payload")["action"].string() == OPENED
    )
    issues = first_per_key(opened_events, _ISSUE_KEY, _EVENT_ORDER).select(
        *_ISSUE_KEY,
        F.col("created_at").alias("opened_at"),
        F.col("actor_login").alias("opened_by"),
    )
    commenter = F.col("actor_login")
    comments = _get_issue_events(
        events.filter(~F.col("is_bot") & (commenter != "")), ISSUE_COMMENT
    )
    is_response = (F.col("created_at") >= F.col("opened_at")) & (
        commenter != F.col("opened_by")
    )
    responses = lookup_join(comments, issues, _ISSUE_KEY, condition=is_response)
    first_responses = first_per_key(responses, _ISSUE_KEY, _EVENT_ORDER).select(
        *_ISSUE_KEY,
        commenter.alias("responder"),
        whole_seconds_between("opened_at", "created_at").alias("response_seconds"),
    )
    return issues.join(first_responses, _ISSUE_KEY, "left")
