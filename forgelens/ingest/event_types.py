"""Built-in event handlers."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelens import vocabulary
from forgelens.functions.json_values import Json, may_not_be_string, parse_integer
from forgelens.functions.text import null_if_empty
from forgelens.ingest.handlers import (
    PAYLOAD_COMMITS_SCHEMA,
    Handler,
    HandlerRegistry,
    Payload,
    build_commit_list,
    build_contribution_list,
)


def _field(payload: Payload, path: str) -> Column:
    return reduce(lambda value, key: value[key], path.split("."), payload.fields)


def _string_field(payload: Payload, path: str) -> Column:
    text = _field(payload, path)
    return F.when(~may_not_be_string(text), text).when(
        payload.json[path].is_string(), text
    )


def _is_truthy_non_object(value: Json) -> Column:
    """Check whether an expected object has another JSON type. Falsy values count as missing."""
    return ~value.is_object() & value.is_truthy()


def _find_invalid_push_path(payload: Payload) -> Column:
    parsed_commits = payload.fields["commits"]
    commits_json = payload.json["commits"]
    is_truthy_scalar = (
        commits_json.kind().isin("boolean", "number") & commits_json.is_truthy()
    )
    has_null_author = F.exists(parsed_commits, lambda commit: commit["author"].isNull())
    has_invalid_author = F.exists(
        commits_json.elements(),
        lambda commit: _is_truthy_non_object(Json(commit)["author"]),
    )
    return F.coalesce(
        F.when(parsed_commits.isNull() & is_truthy_scalar, "commits"),
        F.when(has_null_author & has_invalid_author, "commits.author"),
    )


def _extract_push_commits(payload: Payload) -> Column:
    return build_commit_list(
        payload.fields["commits"], payload.json["forced"].is_truthy()
    )


def _find_invalid_pull_request_path(payload: Payload) -> Column:
    paths = ("pull_request", "pull_request.base", "pull_request.base.repo")
    invalid_paths = (
        F.when(_is_truthy_non_object(payload.json[path]), path) for path in paths
    )
    return F.when(_field(payload, paths[-1]).isNull(), F.coalesce(*invalid_paths))


def _extract_pull_request_author(payload: Payload) -> Column:
    """Return the pull request author's login. The event's actor may be the user who closed it."""
    return null_if_empty(_string_field(payload, "pull_request.user.login"))


def _extract_pull_request_columns(payload: Payload) -> dict[str, Column]:
    action = _string_field(payload, "action")
    merged = payload.json["pull_request.merged"]
    base_repo_id = parse_integer(_field(payload, "pull_request.base.repo.id"))
    return {
        "pr_number": parse_integer(_field(payload, "pull_request.number"), "int"),
        "pr_author_login": _extract_pull_request_author(payload),
        "pr_action": action,
        "pr_merged": F.when(action == vocabulary.CLOSED, merged.is_truthy()),
        "pr_language": null_if_empty(
            _string_field(payload, "pull_request.base.repo.language")
        ),
        "pr_base_repo_id": F.nullif(base_repo_id, F.lit(0)),
    }


PUSH_HANDLER = Handler(
    "push",
    schema=f"commits {PAYLOAD_COMMITS_SCHEMA}",
    commits=_extract_push_commits,
    contributions=lambda _: build_contribution_list(
        F.col("actor_login"), vocabulary.COMMIT_AUTHOR
    ),
    bad_path=_find_invalid_push_path,
)

PULL_REQUEST_HANDLER = Handler(
    "pull_request",
    schema="""action string, pull_request struct<number string, user struct<login string>,
        base struct<repo struct<id string, language string>>>""",
    columns=_extract_pull_request_columns,
    contributions=lambda payload: build_contribution_list(
        _extract_pull_request_author(payload), vocabulary.PR_AUTHOR
    ),
    bad_path=_find_invalid_pull_request_path,
)

FORK_HANDLER = Handler(
    "fork",
    columns=lambda payload: {
        "fork_forkee_repo_id": payload.json["forkee.id"].identifier()
    },
)

BUILT_IN_HANDLERS = HandlerRegistry(
    {
        vocabulary.PUSH: PUSH_HANDLER,
        vocabulary.PULL_REQUEST: PULL_REQUEST_HANDLER,
        vocabulary.STAR: Handler("star"),
        vocabulary.FORK: FORK_HANDLER,
        vocabulary.ISSUE: Handler("issue"),
        vocabulary.ISSUE_COMMENT: Handler("issue_comment"),
        vocabulary.CREATE: Handler("create"),
        vocabulary.DELETE: Handler("delete"),
        vocabulary.RELEASE: Handler("release"),
    },
    fallback=Handler("unknown"),
)
