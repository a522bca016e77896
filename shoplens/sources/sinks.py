"""Sinks: topics as files, the raw log archive, quarantines and
date-partitioned serving tables.

Batch writers that rebuild a table overwrite only the partitions present
in their input (dynamic partition overwrite), so re-running a job on the
same input leaves the same table.  Streaming writers use Spark's file sink,
whose commit log makes each micro-batch land exactly once across restarts.
Where copies of a row may come at any later time, ``append_once`` uses the
written table itself as the memory of what is there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens import schemas
from shoplens.functions import time as ft
from shoplens.sources.tables import MESSAGE_COLUMNS, MESSAGE_KEY
from shoplens.workspace import reused

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("log_date", T.StringType()),
    T.StructField("log_type", T.StringType()),
])

TOPIC_FILES_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
])


def clustered(df: DataFrame, cluster_by: list[str] | None) -> DataFrame:
    """Range-partition ``df`` on ``cluster_by`` before a partitioned write.

    Without it every task writes a file into every partition folder it
    holds rows for (tasks x dates files).  Range partitioning on (partition
    column, key) gives each task a contiguous slice, so a date is split over
    as many files as its size needs and a task touches one or two dates.
    """
    return df.repartitionByRange(*cluster_by) if cluster_by else df


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         fmt: str = "parquet", options: dict | None = None,
                         cluster_by: list[str] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df``; others keep their content."""
    (
        clustered(df, cluster_by).write.format(fmt)
        .options(**(options or {}))
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(*partition_by)
        .save(path)
    )


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet", cluster_by: list[str] | None = None) -> None:
    writer = clustered(df, cluster_by).write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_once(rows: DataFrame, path: str, schema: T.StructType, key: list[str], partition_by: list[str]) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet.

    ``partition_by`` must follow from the row, so that copies share their
    partition: only the partitions that ``rows`` touch are read, and nothing
    has to be remembered elsewhere, however late a copy or an original comes.
    A batch that is replayed after a failure, even one whose files were partly
    committed, adds only what is missing.  The table exists afterwards, even
    without rows.
    """
    value = lambda c: F.coalesce(F.col(c), F.lit(""))
    with reused(rows.dropDuplicates(key)) as new:
        stored = read_served_if_present(rows.sparkSession, path, schema)
        if stored is not None:
            touched = new.select(*partition_by).distinct().collect()
            if not touched:
                return
            for c in partition_by:
                stored = stored.where(value(c).isin(*{r[c] or "" for r in touched}))
            new = new.join(stored.select(*key), key, "left_anti")
        append_table(new, path, partition_by, cluster_by=[*partition_by, key[-1]])


def read_served(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a served table back with its declared schema, so partition values
    stay text ('09', not 9)."""
    return spark.read.format(fmt).schema(schema).load(path)


def read_served_if_present(spark: SparkSession, path: str, schema: T.StructType,
                           fmt: str = "parquet") -> DataFrame | None:
    """``read_served``, or None when nothing was ever written at ``path``."""
    try:
        return read_served(spark, path, schema, fmt)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_archive(logs: DataFrame, path: str, batch: str, cluster_by: list[str] | None = None) -> None:
    """Raw log archive: one JSON log per line, folders by log_date, log_type
    and the input batch the logs came in.

    Every row is a line, so two requests with the same text give two lines.
    A repeated run replaces only what its own batch wrote, so it leaves the
    same archive, and other batches of the same day stay.
    ``cluster_by`` (columns of ``logs``, starting with log_date and
    log_type) range-partitions the rows first, so each task writes into one
    or two folders instead of all of them.
    """
    of_batch = clustered(logs, cluster_by).select("value", "log_date", "log_type", F.lit(batch).alias("batch"))
    overwrite_partitions(of_batch, path, ["log_date", "log_type", "batch"], fmt="text")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).text(path).select("log_date", "log_type", "value")


def write_topic_files(messages: DataFrame, path: str, batch: str, cluster_by: list[str] | None = None) -> None:
    """Publish logs, unkeyed, as text files in a folder per topic, log_date and
    input batch.  A repeated run replaces only its own batch's folders, so it
    publishes no log twice and other batches of the same day stay."""
    of_batch = clustered(messages, cluster_by).select("value", "topic", "log_date", F.lit(batch).alias("batch"))
    overwrite_partitions(of_batch, path, ["topic", "log_date", "batch"], fmt="text")


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC_FILES_SCHEMA).text(path).select("topic", "value")


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, value) rows, unkeyed, to Kafka (needs the connector)."""
    messages.select("topic", F.col("value").cast("string")).write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers).save()


def write_quarantine(rejected: DataFrame, path: str, batch: str) -> None:
    """Rejected input of a batch run kept whole, with its reason, for
    inspection or replay.  A rerun replaces the rejects of its own input batch
    and keeps others."""
    rejected.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def write_message_quarantine(rejected: DataFrame, path: str) -> None:
    """Rejected topic messages kept whole, with their reason, by the UTC date
    they were published.  A rerun replaces the dates it covers and keeps others."""
    dated = rejected.withColumn("publish_date", ft.utc_day_of(F.col("published_at")))
    overwrite_partitions(dated, path, ["publish_date"])


def append_rejected_messages(rejected: DataFrame, path: str) -> None:
    """Add rejected topic messages, each once, to a quarantine laid out as
    ``write_message_quarantine`` does."""
    dated = rejected.select(*MESSAGE_COLUMNS, "reject_reason", ft.utc_day_of(F.col("published_at")).alias("publish_date"))
    append_once(dated, path, schemas.REJECTED_MESSAGES, MESSAGE_KEY, ["publish_date"])


def write_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Write typed topic messages to ``out_dir/records`` and, from there, the
    rejected ones to ``out_dir/quarantine``; returns the records read back."""
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    written = records.sparkSession.read.schema(records.schema).parquet(f"{out_dir}/records")
    rejected = written.where(F.col("reject_reason").isNotNull())
    write_message_quarantine(rejected.select(*MESSAGE_COLUMNS, "reject_reason"), f"{out_dir}/quarantine")
    return written


def stream_files(stream: DataFrame, path: str, checkpoint: str,
                 partition_by: list[str] | None = None, fmt: str = "parquet",
                 options: dict | None = None, available_now: bool = True,
                 processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start an exactly-once file sink for ``stream``.

    With ``available_now`` the query processes what is there and stops
    (backfill, tests); otherwise it triggers every ``processing_time``.
    """
    writer = (
        stream.writeStream.format(fmt)
        .options(**(options or {}))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path)


def stream_batches(stream: DataFrame, write: Callable[[DataFrame], None], checkpoint: str, mode: str = "append",
                   available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
    """Start a query that hands each micro-batch of ``stream`` to ``write``.

    A batch comes again when the query stopped before it was finished, so
    ``write`` must leave the same table however often it gets the same rows.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(lambda batch, _: write(batch)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
