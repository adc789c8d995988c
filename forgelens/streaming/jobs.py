"""Streaming writes to a store with exactly-once semantics.

These jobs set no watermark because late events must never be dropped. State is kept in store
tables or in RocksDB, never on the executor heap.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forgelens.session import overridden
from forgelens.store.scratch import scratch_scope
from forgelens.store.versions import Change, Store

ApplyBatch = Callable[[Change, DataFrame], object]

# State store defaults, applied unless already set on the session.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to a store.

    ``prepare`` transforms the stream and may be stateful. ``apply`` writes one micro-batch of the
    result. Progress is checkpointed under ``name``, so each source needs a unique name.

    Each state partition adds overhead to every micro-batch, so the default is one per core. The
    count is fixed on the first run; set ``state_partitions`` if the cluster is expected to grow.
    """

    name: str
    apply: ApplyBatch
    prepare: Callable[[DataFrame], DataFrame] | None = None
    output_mode: str = "append"
    state_partitions: int | None = None

    def start(
        self, source: DataFrame, store: Store, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if unset."""
        stream = self.prepare(source) if self.prepare else source
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self._apply_once(store, batch_df, batch_id)
            )
            .option("checkpointLocation", store.folder.url_of(f"_streams/{self.name}"))
            .trigger(**trigger)
        )
        with overridden(source.sparkSession, self._settings(source.sparkSession)):
            return writer.start()

    def drain(self, source: DataFrame, store: Store) -> None:
        """Resume from the checkpoint and block until all available input is processed."""
        self.start(source, store).awaitTermination()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        if not self.prepare:
            return {}
        defaults = {
            k: v for k, v in _STATE_SETTINGS.items() if spark.conf.get(k, None) is None
        }
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        return {**defaults, "spark.sql.shuffle.partitions": str(num_partitions)}

    def _apply_once(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, committing its ID with the data to detect replays.

        Batch IDs restart with a new checkpoint directory, so the query ID is stored as well.
        """
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        progress = {"query_id": query_id, "batch_id": batch_id}
        with scratch_scope(), store.change() as change:
            if change.properties.get(f"stream:{self.name}") == progress:
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            self.apply(change, batch_df)
            change.properties[f"stream:{self.name}"] = progress
