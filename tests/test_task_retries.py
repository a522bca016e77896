"""Jobs survive failed tasks: every task's first attempt fails once, Spark
retries it, and the written table equals a run without failures (no rows
lost or written twice by the failed attempts).

Runs in its own process, because task retries need a session started with
a retry count (``local[4,2]``) and a process holds one Spark session.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = r"""
import json, os, sys
from pyspark import TaskContext
from pyspark.sql import SparkSession, functions as F, types as T

data_dir, out_dir = sys.argv[1], sys.argv[2]
spark = (SparkSession.builder.master("local[4,2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", f"{out_dir}/warehouse").getOrCreate())
spark.sparkContext.setLogLevel("OFF")

from shoplens import schemas
from shoplens.operators import activity
from shoplens.sources import sinks, tables

failures = f"{out_dir}/failures"
os.makedirs(failures, exist_ok=True)

def _fail_first_attempt(_):
    # made-up failure: the first attempt of every task dies once
    ctx = TaskContext.get()
    if ctx.attemptNumber() == 0:
        open(f"{failures}/{ctx.stageId()}-{ctx.partitionId()}", "w").close()
        raise RuntimeError("made-up task failure for the test")
    return True

# Nondeterministic, so the filter after the aggregate is not pushed below it
# and also fails tasks of the stage after the shuffle.
fail_first_attempt = F.udf(_fail_first_attempt, T.BooleanType()).asNondeterministic()

def rebuild(flaky, path):
    msgs = tables.topic_messages(tables.read_table(spark, data_dir, "app_log_messages"), "app_startup")
    if flaky:
        msgs = msgs.where(fail_first_attempt(F.col("value")))
    first = activity.first_startup_per_day(activity.valid_launches(activity.parse_startups(msgs)))
    if flaky:
        first = first.where(fail_first_attempt(F.col("mid")))
    sinks.overwrite_partitions(first, path, ["log_date"], cluster_by=["log_date", "mid"])
    rows = sinks.read_served(spark, path, schemas.FIRST_STARTUP).collect()
    return sorted(json.dumps(r.asDict(), sort_keys=True) for r in rows)

clean = rebuild(False, f"{out_dir}/clean")
retried = rebuild(True, f"{out_dir}/retried")
print(json.dumps({"rows": len(clean), "same": clean == retried,
                  "failed_tasks": len(os.listdir(failures))}))
"""


def test_rebuild_survives_failed_tasks(tmp_path):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(filter(None, [str(ROOT), os.environ.get("PYTHONPATH")])))
    done = subprocess.run([sys.executable, "-c", SCRIPT, data_dir, str(tmp_path)],
                          capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert result["rows"] > 0
    assert result["failed_tasks"] > 1  # tasks before and after the shuffle failed once
    assert result["same"]
