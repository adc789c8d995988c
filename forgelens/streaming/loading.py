"""The loader as a stream."""

from dataclasses import asdict, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from forgelens.functions.hours import DEFAULT_WINDOW, HourWindow
from forgelens.ingest.loader import DEFAULT_LOADER, Loader
from forgelens.store.versions import Change, Store
from forgelens.streaming.jobs import StreamJob
from forgelens.streaming.replay import DEFAULT_NUM_BATCHES, iter_incremental_streams
from forgelens.tables import COMMITS, EVENTS

# The store's property that holds the counters of the latest batch. Every version keeps its own.
LAST_BATCH_PROPERTY = "last_batch"

# A backlog is cut into batches of this many files, so that a failure costs no more than one.
FILES_PER_BATCH = 1000


def file_loading(
    window: HourWindow = DEFAULT_WINDOW,
    loader: Loader = DEFAULT_LOADER,
    name: str = "file_loading",
) -> StreamJob:
    """Loads a stream of fetches. The store ends up as after one load of them all."""

    def apply(change: Change, fetches: DataFrame) -> None:
        change.properties[LAST_BATCH_PROPERTY] = asdict(
            loader.load_files(change, fetches, window)
        )

    return StreamJob(name, apply)


def line_loading(loader: Loader = DEFAULT_LOADER) -> StreamJob:
    """Loads a stream of JSON lines."""

    def apply(change: Change, feed_lines: DataFrame) -> None:
        change.properties[LAST_BATCH_PROPERTY] = asdict(
            loader.load_lines(change, feed_lines)
        )

    return StreamJob("line_loading", apply)


class PlannedStop(RuntimeError):
    """Ends a stream in the middle of a batch, on purpose."""


def simulate_failure_and_restart(
    feed_lines: DataFrame, store: Store, batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Load the lines as a stream that fails once between table writes and is started again.

    It shows that recovery works on the store's file system: the result is that of a clean run.
    """

    def stop_half_way(change: Change, lines: DataFrame) -> None:
        Loader(tables=(EVENTS, COMMITS)).load_lines(change, lines)
        raise PlannedStop("events and commits are written, the other tables are not")

    job = line_loading()
    for number, source in enumerate(
        iter_incremental_streams(feed_lines, "line_id", batches)
    ):
        if number == batches // 2:
            try:
                replace(job, apply=stop_half_way).drain(source, store)
            except StreamingQueryException as error:
                if PlannedStop.__name__ not in str(error):
                    raise
        job.drain(source, store)
