import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from forgelens.sources.datasets import read_table, create_working_copy
from forgelens.store.parallel import run_concurrently
from forgelens.store.scratch import save, new_scratch_path, scratch_scope
from forgelens.tables import Table
from tests.support.frames import assert_rows, make_df, write_table

NOTES = Table("notes", "id bigint NOT NULL, text string", key=("id",))
COPIES = replace(NOTES, name="copies")
UPSERTED_NOTES = replace(NOTES, name="latest", upserted=True)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES, rows)


def test_working_copy_does_not_modify_source(spark, notes, tmp_path):
    write_table(tmp_path, NOTES, [(1, "a")])
    working_copy = create_working_copy(spark, str(tmp_path), NOTES)
    with working_copy.change() as txn:
        txn.append(NOTES, notes((2, "b")))
    assert_rows(working_copy.read(NOTES), [(1, "a"), (2, "b")])
    assert [path.name for path in tmp_path.iterdir()] == ["notes.parquet"]
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), COPIES)


def test_scratch_scope_cleans_up_files_saved_by_worker_threads(spark, notes):
    outer = save(notes((1, "a")))
    with scratch_scope():
        inner = run_concurrently(
            spark, {"inner": lambda: save(outer.rows, top=F.max("id"))}
        )["inner"]
        assert (inner.count, inner.metrics) == (1, {"top": 1})
        assert Path(inner.path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert Path(outer.path).exists() and not Path(inner.path).exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
