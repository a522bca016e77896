"""Where jobs put checkpoints and the tables they write.

Everything goes under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.  Only when a session has none
(a bare local session) is a folder under the SQL warehouse chosen and
registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{checkpoint_root(spark)}/shoplens/{job}-{uuid.uuid4().hex[:12]}"


def input_batch(data_dir: str) -> str:
    """A name for the input in ``data_dir``: the same for every run over it."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that no later step
    computes it again and lost executors cost nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose rows Python workers get in batches of some 4 MB.

    Spark's own limit is a number of rows, so the memory of a batch, of which
    executor and worker hold several copies, would grow with the texts in it.
    The limit holds for the session; one that it already names stays.
    """
    spark = df.sparkSession
    if not spark.conf.get(ARROW_BYTES, None):
        spark.conf.set(ARROW_BYTES, str(4 << 20))
    return df


@contextmanager
def reused(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` on executor disks while several writes read it, so its
    input is scanned and parsed once; released when the block ends.

    Disk only: it spills nothing to memory and survives any size.  Blocks
    lost with an executor are recomputed from the plan.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()
