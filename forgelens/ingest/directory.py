"""An incrementally maintained table of each repository's current name and activity range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.ingest.loader import DEFAULT_LOADER, Loader
from forgelens.store.versions import Store
from forgelens.tables import EVENTS, Table

# ``named_by`` is the id of the latest event, which supplies ``repo_name``.
REPO_DIRECTORY = Table(
    "repo_directory",
    """repo_id bigint NOT NULL, repo_name string NOT NULL, first_seen timestamp NOT NULL,
    last_seen timestamp NOT NULL, event_count bigint NOT NULL, named_by string NOT NULL""",
    key=("repo_id",),
    upserted=True,
)


def _to_directory_entries(events: DataFrame) -> DataFrame:
    return events.select(
        "repo_id",
        "repo_name",
        F.col("created_at").alias("first_seen"),
        F.col("created_at").alias("last_seen"),
        F.lit(1).cast("bigint").alias("event_count"),
        F.col("event_id").alias("named_by"),
    )


def _merge_directory_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one entry per repository.

    The name is chosen by event time, so a late-arriving older event cannot revert a rename.
    """
    return (
        entries.groupBy("repo_id")
        .agg(
            F.max(F.struct("last_seen", "named_by", "repo_name")).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("event_count").alias("event_count"),
        )
        .select("repo_id", "latest.*", "first_seen", "event_count")
    )


def build_directory(store: Store) -> None:
    """Rebuild the directory from all stored events."""
    with store.change() as change:
        change.replace(
            REPO_DIRECTORY,
            _merge_directory_entries(_to_directory_entries(change.read(EVENTS))),
        )


def load_and_update_directory(
    store: Store, raw_events: DataFrame, loader: Loader = DEFAULT_LOADER
) -> None:
    """Load a batch and upsert the affected repositories into the directory.

    Only newly inserted events are counted, so replaying a batch is idempotent.
    """
    with store.change() as change:
        loader.load_events(change, raw_events)
        inserted_events = change.snapshot().added_since(change.base, EVENTS)
        new_entries = _merge_directory_entries(_to_directory_entries(inserted_events))
        existing_entries = change.read(REPO_DIRECTORY).join(
            new_entries, "repo_id", "left_semi"
        )
        change.upsert(
            REPO_DIRECTORY,
            _merge_directory_entries(existing_entries.unionByName(new_entries)),
        )


def classify_directory_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` directory with each repository marked inserted, updated or unchanged."""
    previous_count = F.col("earlier_count")
    outcome = (
        F.when(previous_count.isNull(), "inserted")
        .when(previous_count == F.col("event_count"), "unchanged")
        .otherwise("updated")
    )
    before_counts = before.select(
        "repo_id", F.col("event_count").alias("earlier_count")
    )
    classified_df = after.join(before_counts, "repo_id", "left").withColumn(
        "outcome", outcome
    )
    return classified_df.drop("named_by", "earlier_count")
