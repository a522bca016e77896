"""Run folders and the disk-persisted reuse of a DataFrame."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from shoplens.workspace import in_small_batches, new_run_dir, reused


def test_reused_is_released_after_a_failed_write(spark):
    df = spark.range(100)
    with pytest.raises(RuntimeError):
        with reused(df) as kept:
            assert kept.storageLevel == StorageLevel.DISK_ONLY
            assert kept.count() == 100
            raise RuntimeError("made-up failure of a write for the test")
    assert df.storageLevel == StorageLevel.NONE


def test_run_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    # the session's setting wins; the context's folder is the fallback
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert a != b
    assert a.startswith(root.rstrip("/")) and "/shoplens/job-" in a


def test_python_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    found = texts.transform(in_small_batches).mapInArrow(sizes, "n long, size long").collect()
    assert sum(r["n"] for r in found) == 400
    assert max(r["size"] for r in found) < 5_000_000
