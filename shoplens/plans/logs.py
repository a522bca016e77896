"""Collector ingest jobs over captured requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import logs
from shoplens.sources import sinks, tables
from shoplens.workspace import input_batch, new_run_dir


# The archive is written clustered by folder and then request, so a busy day
# is split over several tasks and each task writes into few folders.
ARCHIVE_CLUSTER = ["log_date", "log_type", "request_id"]
TOPIC_CLUSTER = ["topic", "log_date", "request_id"]


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request, stamped and routed or rejected (not written)."""
    return logs.ingest(logs.distinct_requests(tables.read_table(spark, data_dir, "log_requests")))


def ingested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured row, replayed copies included, stamped and routed or
    rejected.  Copies give equal rows, so a job with narrow output drops
    them after projecting, and its shuffle carries no request bodies."""
    return logs.ingest(tables.read_table(spark, data_dir, "log_requests"))


def request_log_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL-decoded log text of each distinct request."""
    requests = logs.distinct_requests(tables.read_table(spark, data_dir, "log_requests"))
    return logs.request_logs(requests)


def stamp_receive_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logs with ts set to the receive time in epoch milliseconds."""
    return ingested(spark, data_dir).where(F.col("is_object")).select("request_id", "value")


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic of each valid log."""
    return ingested_rows(spark, data_dir).where(F.col("is_object")) \
        .select("request_id", "topic").distinct()


def tag_log_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collected log line tagged startup or event."""
    return logs.tag_log_type(ingested(spark, data_dir))


def log_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per receive day and reason."""
    rejected = ingested_rows(spark, data_dir).where(F.col("reject_reason").isNotNull()) \
        .select("request_id", "log_date", "reject_reason").distinct()
    return logs.log_reject_report(rejected)


def write_ingest_outputs(spark: SparkSession, result_path: str, out_dir: str, batch: str) -> None:
    """From a written ingest result, write the archive, the topics and the
    quarantine.  Reading the written result (not recomputing the parse)
    keeps the three writes consistent and cuts the lineage."""
    result = sinks.read_served(spark, result_path, schemas.STORED_REQUESTS)
    valid = result.where(F.col("reject_reason").isNull())
    sinks.write_archive(valid, f"{out_dir}/archive", batch, cluster_by=ARCHIVE_CLUSTER)
    sinks.write_topic_files(valid, f"{out_dir}/topics", batch, cluster_by=TOPIC_CLUSTER)
    sinks.write_quarantine(result.where(F.col("reject_reason").isNotNull()), f"{out_dir}/quarantine", batch)


def log_ingest_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     batch: str | None = None) -> DataFrame:
    """Ingest captured requests in one batch.

    Writes ``out_dir/result`` (every request with its outcome),
    ``out_dir/archive`` (one JSON line per valid log, by log_date and
    log_type), ``out_dir/topics`` (valid logs per topic, unkeyed) and
    ``out_dir/quarantine`` (rejected requests with bodies and reasons).
    Returns this batch's result read back.

    ``batch`` names the input, by default after ``data_dir``.  Ingesting a
    batch again replaces its own output only, so several batches of a day can
    share ``out_dir``, whatever is retried.
    """
    out_dir, batch = out_dir or new_run_dir(spark, "log-ingest"), batch or input_batch(data_dir)
    result = ingested(spark, data_dir).select(*logs.STORED_COLUMNS)
    path = f"{out_dir}/result/batch={batch}"
    result.write.mode("overwrite").parquet(path)
    write_ingest_outputs(spark, path, out_dir, batch)
    return sinks.read_served(spark, path, schemas.INGESTED_REQUESTS)


def _stamped_once(spark: SparkSession, data_dir: str, out_dir: str, batch: str) -> DataFrame:
    """Valid logs, written before they are sorted into folders: the sort samples
    its input first, which would stamp every log twice."""
    path = f"{out_dir}/stamped/batch={batch}"
    ingested(spark, data_dir).where(F.col("reject_reason").isNull()).select(*logs.STORED_COLUMNS) \
        .write.mode("overwrite").parquet(path)
    return sinks.read_served(spark, path, schemas.STORED_REQUESTS)


def raw_log_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    batch: str | None = None) -> DataFrame:
    """Archive every stamped log as a JSON line by receive date and type;
    returns the archive read back.  ``batch`` as in ``log_ingest_batch``."""
    out_dir, batch = out_dir or new_run_dir(spark, "log-archive"), batch or input_batch(data_dir)
    valid = _stamped_once(spark, data_dir, out_dir, batch)
    sinks.write_archive(valid, f"{out_dir}/archive", batch, cluster_by=ARCHIVE_CLUSTER)
    return sinks.read_archive(spark, f"{out_dir}/archive")


def topic_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               batch: str | None = None) -> DataFrame:
    """Publish routed logs to their topics as text files; returns both
    topics read back.  ``batch`` as in ``log_ingest_batch``."""
    out_dir, batch = out_dir or new_run_dir(spark, "log-topics"), batch or input_batch(data_dir)
    valid = _stamped_once(spark, data_dir, out_dir, batch)
    sinks.write_topic_files(valid, f"{out_dir}/topics", batch, cluster_by=TOPIC_CLUSTER)
    return sinks.read_topic_files(spark, f"{out_dir}/topics")


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their names.  Used to check the jobs.

# Distinct requests with their decoded log, JSON check, route and day.
REQUEST_LOGS_CTE = r"""
WITH req AS (
    SELECT DISTINCT request_id, received_at, body FROM log_requests
), decoded AS (
    SELECT request_id, received_at,
        CASE WHEN regexp_matches(body, '(^|&)log(=|&|$)')
             THEN url_decode(replace(regexp_extract(body, '(^|&)log(=([^&]*))?(&|$)', 3), '+', ' '))
        END AS log
    FROM req
), obj AS (
    SELECT *, coalesce(try(json_type(log)) = 'OBJECT', false) AS is_obj FROM decoded
), routed AS (
    SELECT *,
        is_obj AND coalesce(try(json_type(log, '$.type')) = 'VARCHAR'
                            AND try(json_extract_string(log, '$.type')) = 'startup', false) AS is_startup,
        strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS log_date,
        CASE WHEN log IS NULL THEN 'no_log' WHEN NOT is_obj THEN 'invalid_json' END AS reject_reason
    FROM obj
)
"""

REQUEST_LOGS_SQL = REQUEST_LOGS_CTE + "SELECT request_id, received_at, log FROM routed"

LOG_TOPICS_SQL = REQUEST_LOGS_CTE + """
SELECT request_id, CASE WHEN is_startup THEN 'app_startup' ELSE 'app_event' END AS topic
FROM routed WHERE is_obj
"""

LOG_LINE_TYPES_SQL = REQUEST_LOGS_CTE + """
SELECT request_id, log, CASE WHEN is_startup THEN 'startup' ELSE 'event' END AS log_type
FROM routed WHERE log IS NOT NULL
"""

REJECTED_REQUESTS_PER_DAY_SQL = REQUEST_LOGS_CTE + """
SELECT log_date, reject_reason, count(*) AS rejected
FROM routed WHERE reject_reason IS NOT NULL GROUP BY log_date, reject_reason
"""
