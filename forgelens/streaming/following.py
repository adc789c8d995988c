"""Incremental ingestion from a directory where truncated or corrupt hourly files get replaced.

Spark's file source reads each path only once, so a rate stream is used purely as a polling
trigger. Each trigger lists the directory and loads the files that are not yet fully ingested and
have a new size or modification time. Progress is committed with the data, so a restart needs no
other state.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelens.functions.hours import DEFAULT_WINDOW, HourWindow, filename_to_hour
from forgelens.functions.numbers import zero_if_null
from forgelens.ingest.envelope import filter_accepted
from forgelens.ingest.loader import DEFAULT_LOADER, Loader
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import top_overall
from forgelens.sources.archives import FILE_KEY, HTTP_OK
from forgelens.sources.gzip_text import DONE
from forgelens.sources.hour_files import list_hour_files, with_bodies
from forgelens.store.parallel import run_concurrently
from forgelens.store.scratch import MaterializedResult, materialize, save, scratch_scope
from forgelens.store.snapshot import Snapshot
from forgelens.store.versions import Change, Store
from forgelens.streaming.loading import FILES_PER_BATCH, LAST_BATCH_PROPERTY
from forgelens.tables import MANIFEST, Table

FILE_VERSIONS = Table(
    "file_versions",
    """fetch_id bigint NOT NULL, feed_id bigint NOT NULL, filename string NOT NULL,
    length bigint NOT NULL, modified_at timestamp, status string NOT NULL""",
    key=("fetch_id",),
)

# Covers only files whose first version was incomplete, to track the events replacements recover.
REPLACED_FILE_EVENTS = Table(
    "replaced_file_events",
    """feed_id bigint NOT NULL, filename string NOT NULL, event_id string NOT NULL,
    is_replacement boolean NOT NULL""",
)

# Each load has a fixed overhead of dozens of jobs, so small files are batched up to these limits.
MAX_BATCH_BYTES = 1 << 30
MAX_BATCH_FILES = 100_000

_LAST_FETCH_ID_PROPERTY = "last_followed_fetch_id"


@dataclass(frozen=True)
class FolderWatcher:
    """Polls ``location`` and loads new or replaced hourly files within ``window`` into a store.

    A backlog is loaded oldest first, in separately committed batches of ``files_per_batch`` files.
    If that is unset, a batch holds ``FILES_PER_BATCH`` files, or more if they are small.
    """

    location: str
    window: HourWindow = DEFAULT_WINDOW
    loader: Loader = DEFAULT_LOADER
    feed_id: int = 0
    files_per_batch: int | None = None

    def start(self, store: Store, interval: str | None = None) -> StreamingQuery:
        """Poll every ``interval`` until stopped, or load the backlog and stop if it is unset."""
        rate_stream = store.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return (
            rate_stream.writeStream.foreachBatch(
                lambda _batch_df, _batch_id: self.catch_up(store)
            )
            .option(
                "checkpointLocation",
                store.folder.url_of(f"_streams/folder_{self.feed_id}"),
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self, store: Store) -> None:
        """List the directory once, then load pending files in batches until a batch is not full."""
        with scratch_scope():
            listing_df = list_hour_files(store.spark, self.location, self.feed_id)
            candidates_df = materialize(
                listing_df.filter(self.window.has_file(F.col("filename")))
            )
            while True:
                with scratch_scope(), store.change() as change:
                    batch_files = save(
                        self._next_batch(self._due(change, candidates_df))
                    )
                    if batch_files.count:
                        self._load(change, batch_files)
                if batch_files.count < (self.files_per_batch or FILES_PER_BATCH):
                    return

    def _due(self, change: Change, candidates_df: DataFrame) -> DataFrame:
        completed_df = change.snapshot().read(
            MANIFEST, lambda df: df.filter(F.col("status") == DONE)
        )
        version_key = [*FILE_KEY, "length", "modified_at"]
        versions_df = change.read(FILE_VERSIONS)
        incomplete_df = candidates_df.join(completed_df, list(FILE_KEY), "left_anti")
        pending_df = lookup_join(
            incomplete_df, versions_df.select(version_key), version_key, "left_anti"
        )
        seen_files_df = versions_df.select(
            *FILE_KEY, F.lit(True).alias("is_replacement")
        ).distinct()
        return pending_df.join(seen_files_df, list(FILE_KEY), "left").fillna(
            False, ["is_replacement"]
        )

    def _next_batch(self, pending_df: DataFrame) -> DataFrame:
        """Return the oldest pending files that fit in one batch, with a ``rank`` column."""
        oldest_first = [filename_to_hour(F.col("filename")), "feed_id", "path"]
        if self.files_per_batch:
            return top_overall(pending_df, oldest_first, self.files_per_batch)
        within_size_limit = (
            F.sum("length").over(Window.orderBy("rank")) <= MAX_BATCH_BYTES
        )
        in_batch = (F.col("rank") <= FILES_PER_BATCH) | within_size_limit
        oldest_df = top_overall(pending_df, oldest_first, MAX_BATCH_FILES)
        return oldest_df.withColumn("taken", in_batch).filter("taken").drop("taken")

    def _load(self, change: Change, batch_files: MaterializedResult) -> None:
        spark = change.base.spark
        last_fetch_id = change.properties.get(_LAST_FETCH_ID_PROPERTY, 0)
        change.properties[_LAST_FETCH_ID_PROPERTY] = last_fetch_id + batch_files.count
        files_df = batch_files.rows.withColumn(
            "fetch_id", F.col("rank") + last_fetch_id
        ).drop("rank")
        with self.loader.stage_files(_to_fetches(files_df)) as batch:
            lines_df = batch.rows.join(
                F.broadcast(files_df.drop(*FILE_KEY)), "fetch_id"
            )
            versions_df = lines_df.filter(F.col("line_no").isNull()).select(
                FILE_VERSIONS.columns
            )
            needs_tracking = F.col("is_replacement") | (F.col("status") != DONE)
            events_df = (
                filter_accepted(lines_df)
                .filter(needs_tracking)
                .select(REPLACED_FILE_EVENTS.columns)
            )
            writes = {
                "report": lambda: self.loader.write_files(change, batch, self.window),
                "versions": lambda: change.append(FILE_VERSIONS, versions_df),
                "events": lambda: change.append(REPLACED_FILE_EVENTS, events_df),
            }
            change.properties[LAST_BATCH_PROPERTY] = asdict(
                run_concurrently(spark, writes)["report"]
            )


def _to_fetches(files_df: DataFrame) -> DataFrame:
    """Convert a batch of files to fetch records for the loader."""
    bodies_df = with_bodies(files_df)
    fetched_at = F.coalesce("modified_at", F.current_timestamp())
    return bodies_df.withColumns(
        {"fetched_at": fetched_at, "http_status": F.lit(HTTP_OK)}
    )


def build_recovery_report(snapshot: Snapshot) -> DataFrame:
    """Return each watched file's ``first_status``, current status and ``recovered_events``.

    Recovered events are those present in a replacement but not in the file's first version.
    """
    first_status = F.min_by("status", "fetch_id").alias("first_status")
    recovered_df = (
        snapshot.read(REPLACED_FILE_EVENTS)
        .groupBy(*FILE_KEY, "event_id")
        .agg(F.bool_and("is_replacement").alias("only_later"))
        .groupBy(*FILE_KEY)
        .agg(F.count_if("only_later").alias("recovered"))
    )
    return (
        snapshot.read(FILE_VERSIONS)
        .groupBy(*FILE_KEY)
        .agg(first_status)
        .join(snapshot.read(MANIFEST), list(FILE_KEY))
        .join(recovered_df, list(FILE_KEY), "left")
        .withColumn("recovered_events", zero_if_null("recovered"))
        .select(*FILE_KEY, "first_status", "status", "event_count", "recovered_events")
    )
