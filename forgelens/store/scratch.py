"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor, and has a true size from which Spark decides
whether it is small enough to broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from forgelens.store.files import Folder
from forgelens.store.parquet import WriteResult, write_measured

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/forgelens/{label}-{uuid4().hex}"


class TemporaryFolder:
    """A unique scratch directory, deleted on exit when used as a context manager.

    All deletes in the library go through this class, so it can only delete paths it created.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._path = new_scratch_path(spark, label)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        parent, _, name = self._path.rpartition("/")
        Folder(self._spark, parent).remove(name)

    def remove_at_exit(self) -> None:
        parent, _, name = self._path.rpartition("/")
        Folder(self._spark, parent).remove_at_exit(name)

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


@dataclass(frozen=True)
class MaterializedResult(WriteResult):
    """A materialized intermediate result, deleted on exit when used as a context manager."""

    folder: TemporaryFolder

    def discard(self) -> None:
        """Delete the underlying files. The rows cannot be read afterwards."""
        self.folder.remove()

    def __enter__(self) -> MaterializedResult:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def save(rows: DataFrame, /, **metrics: Column) -> MaterializedResult:
    """Eagerly write ``rows`` to scratch storage, collecting the row count and any named metrics.

    Unless discarded earlier, the files are deleted when the enclosing ``scratch_scope`` exits, or
    at application exit if there is no scope.
    """
    folder = TemporaryFolder(rows.sparkSession, "rows")
    if scope := _SCOPE.get():
        scope.enter_context(folder)
    result = write_measured(rows, folder.path, metrics)
    if not scope:
        folder.remove_at_exit()
    return MaterializedResult(
        result.path, result.rows, result.count, result.metrics, folder
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, to avoid recomputation on reuse."""
    return save(rows).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all results materialized inside the block when it exits.

    A DataFrame may depend on those files, so consume or write it before the block exits.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield
