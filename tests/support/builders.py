"""Builders for test input rows. All logins, names, emails and payloads are synthetic."""

import gzip
import json
from datetime import UTC, datetime, timedelta
from itertools import count

START = datetime(2024, 1, 15, tzinfo=UTC)

_id_counter = count(1)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def make_envelope(
    event_id="1", event_type="WatchEvent", payload=None, login="ana", **overrides
) -> dict:
    return {
        "id": event_id,
        "type": event_type,
        "created_at": "2024-01-15T00:30:00Z",
        "actor": {"id": 1, "login": login},
        "repo": {"id": 100, "name": "org/app"},
        "payload": payload or {},
        **overrides,
    }


def make_push_payload(*shas, **extra) -> dict:
    author = {"name": "Ana", "email": "ana@example.org"}
    return {"commits": [{"sha": sha, "author": author} for sha in shas], **extra}


def make_pull_request_payload(
    action="closed", author="bo", language="Go", **extra
) -> dict:
    base = {"repo": {"id": 100, "language": language}}
    pull_request = {
        "number": 7,
        "user": {"login": author},
        "merged": True,
        "base": base,
        **extra,
    }
    return {"action": action, "pull_request": pull_request}


def gzip_lines(*lines) -> bytes:
    serialized = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return gzip.compress("\n".join(serialized).encode(), mtime=0)


def make_fetch(fetch_id, hour, body, feed_id=1, **overrides) -> dict:
    file_hour = at(hours=hour)
    return {
        "fetch_id": fetch_id,
        "feed_id": feed_id,
        "filename": f"{file_hour.date()}-{file_hour.hour}.json.gz",
        "fetched_at": at(hours=hour + 1, seconds=fetch_id),
        "http_status": 200,
        "content_length": len(body) if body else None,
        "body": body,
        **overrides,
    }


def make_raw_event(
    arrival_no, event_id, event_type="WatchEvent", payload=None, **overrides
) -> dict:
    return {
        "arrival_no": arrival_no,
        "source_hour": START,
        "event_id": event_id,
        "event_type": event_type,
        "created_at": at(minutes=30),
        "actor_id": 1,
        "actor_login": "ana",
        "repo_id": 100,
        "repo_name": "org/app",
        "payload": payload if isinstance(payload, str) else json.dumps(payload or {}),
        **overrides,
    }


def make_event(event_type="PushEvent", payload=None, **overrides) -> dict:
    return {
        "event_id": f"stored-{next(_id_counter)}",
        "event_type": event_type,
        "created_at": START,
        "actor_login": "ana",
        "is_bot": False,
        "repo_id": 100,
        "repo_name": "org/app",
        "raw_payload": json.dumps(payload or {}),
        **overrides,
    }


def make_merged_pr_event(author, language="Go", **overrides) -> dict:
    defaults = {"pr_action": "closed", "pr_merged": True, "pr_language": language}
    return make_event(
        "PullRequestEvent", pr_author_login=author, **{**defaults, **overrides}
    )


def make_commit(author="Ana", pusher="ana", **overrides) -> dict:
    commit_id = next(_id_counter)
    return {
        "commit_id": commit_id,
        "event_id": f"push-{commit_id}",
        "repo_id": 100,
        "repo_name": "org/app",
        "pusher_login": pusher,
        "author_name": author,
        "author_email": author and f"{author.lower()}@example.org",
        "sha": f"sha-{commit_id}",
        "forced": False,
        "pushed_at": START,
        **overrides,
    }


def make_contribution(login, repo_id, kind="pr_author", **overrides) -> dict:
    return {
        "actor_login": login,
        "repo_id": repo_id,
        "repo_name": f"org/r{repo_id}",
        "contribution_type": kind,
        "first_contributed": START,
        **overrides,
    }


def make_funnel_event(login, event_type, occurred_at, **overrides) -> dict:
    return {
        "actor_login": login,
        "repo_id": 100,
        "repo_name": "org/app",
        "event_type": event_type,
        "occurred_at": occurred_at,
        "pr_action": "opened" if event_type == "PullRequestEvent" else None,
        **overrides,
    }
