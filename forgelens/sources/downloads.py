"""Download hourly files by name from an HTTP server that has no directory listing."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.sources import http_get
from forgelens.sources.hour_files import compute_fetch_id
from forgelens.store.scratch import materialize

cloudpickle.register_pickle_by_value(http_get)

_FETCH_SCHEMA = """fetch_id bigint, feed_id bigint, filename string, fetched_at timestamp,
    http_status int, content_length bigint, body binary"""


def download(
    pending_files: DataFrame,
    base_url: str,
    connections: int = 16,
    timeout: float = 120,
    pauses: Sequence[float] = (5, 10, 20),
) -> DataFrame:
    """Download each ``feed_id`` and ``filename`` in ``pending_files`` and return a fetches table.

    ``{feed_id}`` in the URL is replaced with the feed ID. Requests run on the executors, up to
    ``connections`` at a time, and server or connection errors are retried with the backoff delays
    in ``pauses`` (in seconds). Files that are not fully downloaded remain pending. Responses are
    materialized so that later actions do not repeat the requests.
    """
    feed_url = F.replace(
        F.lit(base_url), F.lit("{feed_id}"), F.col("feed_id").cast("string")
    )
    requests = pending_files.select(
        compute_fetch_id(F.col("filename"), F.col("feed_id")).alias("fetch_id"),
        "feed_id",
        "filename",
        F.concat(F.rtrim(feed_url, F.lit("/")), F.lit("/"), "filename").alias("url"),
    )
    fetch_batches = partial(http_get.get_batches, timeout=timeout, pauses=tuple(pauses))
    return materialize(
        requests.repartition(connections).mapInArrow(fetch_batches, _FETCH_SCHEMA)
    )
