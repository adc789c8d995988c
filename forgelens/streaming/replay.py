"""Replay a stored table through a streaming job to backfill the job's tables."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.sources import file_writing
from forgelens.sources.archives import FILE_KEY
from forgelens.sources.hour_files import FEED_FOLDER_PREFIX
from forgelens.store.files import Folder
from forgelens.store.scratch import TemporaryFolder, save
from forgelens.store.versions import Store
from forgelens.streaming.jobs import StreamJob

cloudpickle.register_pickle_by_value(file_writing)

DEFAULT_NUM_BATCHES = 3


def iter_incremental_streams(
    df: DataFrame, order_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Yield a streaming DataFrame ``num_batches`` times, appending the next range of rows each time.

    ``order_col`` must be a non-null numeric or timestamp column. Its ranges are of similar size and
    cover every row. Each range is written in parallel and may span any number of files.
    """
    spark = df.sparkSession
    order_key = F.col(order_col).cast("bigint")
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = df.agg(F.percentile_approx(order_key, fractions, 1000)).first()[0] or []
    with TemporaryFolder(spark, "replay") as source_dir:
        for lower_bound, upper_bound in pairwise([None, *quantiles[:-1], None]):
            batch_df = df if lower_bound is None else df.filter(order_key > lower_bound)
            batch_df = (
                batch_df
                if upper_bound is None
                else batch_df.filter(order_key <= upper_bound)
            )
            batch_df.write.mode("append").parquet(source_dir)
            yield spark.readStream.schema(df.schema).parquet(source_dir)


def replay(
    df: DataFrame,
    order_col: str,
    job: StreamJob,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Store:
    """Run the job over all rows into a new store, stopping and resuming it between batches."""
    store = Store(df.sparkSession)
    for source in iter_incremental_streams(df, order_col, num_batches):
        job.drain(source, store)
    return store


def replay_file_deliveries(files: DataFrame) -> Iterator[str]:
    """Repeatedly yield a directory of hourly files, writing each file's next delivery beforehand.

    Executors write the files under the shared scratch directory, which PyArrow must be able to access.
    """
    spark = files.sparkSession
    delivery_window = Window.partitionBy(*FILE_KEY).orderBy("fetch_id")
    versioned_df = files.select(
        "fetch_id", F.row_number().over(delivery_window).alias("version")
    )
    relative_path = F.concat(
        F.lit(FEED_FOLDER_PREFIX), "feed_id", F.lit("/"), "filename"
    ).alias("name")
    versions = save(versioned_df, last=F.max("version"))
    with versions, TemporaryFolder(spark, "hours") as source_dir:
        write_partition = partial(
            file_writing.write_files, folder_url=Folder(spark, source_dir).url
        )
        for version in range(1, (versions.metrics["last"] or 0) + 1):
            fetch_ids_df = versions.rows.filter(F.col("version") == version)
            contents_df = files.join(fetch_ids_df, "fetch_id", "left_semi").select(
                relative_path, "body"
            )
            contents_df.mapInArrow(write_partition, "name string").write.format(
                "noop"
            ).mode("append").save()
            yield source_dir
