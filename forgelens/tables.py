"""Names, schemas and keys of the ingestion tables and stored tables."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``key`` lists the columns that identify a row. In an ``upserted`` table, the latest rows written
    for a key replace the earlier ones; all other tables are append-only.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    upserted: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Ingestion tables: events pending load, as files, JSON lines or validated records.

FILE_FETCHES = Table(
    "file_fetches",
    """fetch_id bigint NOT NULL, feed_id bigint NOT NULL, filename string NOT NULL,
    fetched_at timestamp NOT NULL, http_status int NOT NULL, content_length bigint, body binary""",
    key=("fetch_id",),
)

FEED_LINES = Table(
    "feed_lines",
    "line_id bigint NOT NULL, source_hour timestamp NOT NULL, line string NOT NULL",
    key=("line_id",),
)

RAW_EVENTS = Table(
    "raw_events",
    """arrival_no bigint NOT NULL, source_hour timestamp NOT NULL, event_id string NOT NULL,
    event_type string NOT NULL, created_at timestamp NOT NULL, actor_id bigint,
    actor_login string NOT NULL, repo_id bigint NOT NULL, repo_name string NOT NULL,
    payload string NOT NULL""",
    key=("arrival_no",),
)

# Activity tables: the four tables read by analytics queries.

EVENTS = Table(
    "stored_events",
    """event_id string NOT NULL, event_type string NOT NULL, created_at timestamp NOT NULL,
    actor_login string NOT NULL, actor_id bigint, is_bot boolean NOT NULL,
    repo_id bigint NOT NULL, repo_name string NOT NULL,
    pr_number int, pr_author_login string, pr_action string, pr_merged boolean,
    pr_language string, pr_base_repo_id bigint, fork_forkee_repo_id bigint,
    raw_payload string NOT NULL""",
    key=("event_id",),
)

# ``commit_id`` increases in arrival order. ``commit_pos``, the position in the push, distinguishes
# commits without a SHA; it is null in rows migrated from a table that did not record it.
COMMITS = Table(
    "push_commits",
    """commit_id bigint NOT NULL, event_id string NOT NULL, repo_id bigint NOT NULL,
    repo_name string NOT NULL, pusher_login string NOT NULL, author_name string,
    author_email string, sha string, forced boolean NOT NULL, pushed_at timestamp NOT NULL,
    commit_pos int""",
    key=("event_id", "sha"),
)

CONTRIBUTIONS = Table(
    "actor_repo_contributions",
    """actor_login string NOT NULL, repo_id bigint NOT NULL, repo_name string NOT NULL,
    contribution_type string NOT NULL, first_contributed timestamp NOT NULL""",
    key=("actor_login", "repo_id", "contribution_type"),
)

FUNNEL = Table(
    "funnel_events",
    """actor_login string NOT NULL, repo_id bigint NOT NULL, repo_name string NOT NULL,
    event_type string NOT NULL, occurred_at timestamp NOT NULL, pr_action string""",
    key=("actor_login", "repo_id", "event_type", "occurred_at"),
)

# Loader metadata tables.

MANIFEST = Table(
    "loaded_files",
    """feed_id bigint NOT NULL, filename string NOT NULL, sim_hour timestamp NOT NULL,
    ingested_at timestamp NOT NULL, event_count int NOT NULL, status string NOT NULL""",
    key=("feed_id", "filename"),
    upserted=True,
)

# A feed has no gaps from ``first_hour``, the start of its first window, to the watermark ``mark``.
FEED_WATERMARKS = Table(
    "feed_marks",
    "feed_id bigint NOT NULL, mark timestamp, first_hour timestamp",
    key=("feed_id",),
)

# Lines not loaded from a file have a null fetch ID, feed ID and filename; ``line_no`` is the line ID.
QUARANTINE = Table(
    "rejected_lines",
    """fetch_id bigint, feed_id bigint, filename string, line_no bigint NOT NULL,
    line_hash bigint NOT NULL, source_hour timestamp, reject_reason string NOT NULL,
    line string NOT NULL""",
    key=("fetch_id", "line_no", "line_hash"),
)

# One row per file delivery. Totals are cumulative in load order, including the current delivery.
HISTORY = Table(
    "load_history",
    """fetch_id bigint NOT NULL, feed_id bigint NOT NULL, filename string NOT NULL,
    fetched_at timestamp NOT NULL, event_count bigint NOT NULL, total_files bigint NOT NULL,
    total_damaged_files bigint NOT NULL, total_json_errors bigint NOT NULL,
    total_validation_errors bigint NOT NULL, total_unknown_types bigint NOT NULL,
    total_shape_errors bigint NOT NULL, total_events bigint NOT NULL,
    total_commits bigint NOT NULL, total_inserted_events bigint NOT NULL""",
    key=("fetch_id", "feed_id", "filename", "fetched_at"),
)

# Screening tables: job candidates' activity history and the verdicts of human reviewers.

SCREENED_EVENTS = replace(EVENTS, name="screened_events")
SCREENED_COMMITS = replace(COMMITS, name="screened_commits")

ACCOUNT_REVIEWS = Table(
    "account_reviews",
    """review_id bigint NOT NULL, actor_login string NOT NULL, reviewed_at timestamp NOT NULL,
    verdict string""",
    key=("review_id",),
)

INGESTION_TABLES = (FILE_FETCHES, FEED_LINES, RAW_EVENTS)
ACTIVITY_TABLES = (EVENTS, COMMITS, CONTRIBUTIONS, FUNNEL)
LOADER_TABLES = (MANIFEST, FEED_WATERMARKS, QUARANTINE, HISTORY)
SCREENING_TABLES = (SCREENED_EVENTS, SCREENED_COMMITS, ACCOUNT_REVIEWS)
