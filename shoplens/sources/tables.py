"""Declared-schema readers for the input tables, in batch and as streams.

A table lives in a folder as ``<name>.parquet`` (a file or a folder of
files).  Readers never infer a schema, and they project and filter lazily
so Catalyst pushes column pruning and predicates into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import time as ft

# Columns of one topic message; rows equal in (topic, partition, offset)
# are redelivered copies of one message and equal in every column.
MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "value", "published_at"]
# A topic message's identity; redelivered copies share it.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a stream of arriving Parquet files.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch.  A Kafka deployment reads topics with ``topic_stream``.
    """
    # a glob path reads a table stored as one file and one stored as a folder
    # of part files alike; a stream cannot be given a plain file
    path = table_path(data_dir, name)
    return stream_folder(spark, f"{path[:-1]}[{path[-1]}]", name, max_files_per_trigger)


def stream_folder(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``path`` for input table ``name``."""
    reader = spark.readStream.schema(schemas.INPUT_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic and keep the message text and position.

    With no checkpointed position the stream starts at the newest offset;
    after a restart it resumes from the offsets in its checkpoint.
    ``max_offsets_per_trigger`` bounds a micro-batch, so the first batch
    after a long stop does not take everything published meanwhile.  Needs
    the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("published_at"),
    )


def distinct_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message.  Redelivered copies are equal in every column,
    so a hash distinct over the kept columns removes them without a sort."""
    return messages.select(*(columns or MESSAGE_COLUMNS)).distinct()


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic (the filter reaches the Parquet scan)."""
    return messages.where(F.col("topic") == F.lit(topic))


def topic_source(spark: SparkSession, data_dir: str, topic: str = "app_startup",
                 table: str = "app_log_messages") -> DataFrame:
    """One row per distinct message of ``topic``: position, text, publish time."""
    msgs = topic_messages(read_table(spark, data_dir, table), topic)
    return distinct_messages(msgs)


def change_log_source(entries: DataFrame, database: str = "shop",
                      table: str = "order_info") -> DataFrame:
    """Change entries of one database table, one row per entry_id.

    Transaction markers carry an empty table name and so drop out here.
    Re-read entries are exact copies, so a distinct removes them.  For a
    stream use ``streaming.jobs.change_log_stream``, whose copy removal keeps
    bounded state.
    """
    kept = entries.where(
        (F.col("database_name") == F.lit(database)) & (F.col("table_name") == F.lit(table))
    )
    return kept.select(
        "entry_id", "log_file", "log_position", "executed_at",
        "entry_type", "event_type", "rows",
    ).distinct()


def warehouse_day_scan(sales: DataFrame, day: str) -> DataFrame:
    """One day's rows of the sale-detail table, as stored.

    The equality on ``dt`` prunes partitions of a dt-partitioned table and
    is pushed into the Parquet scan of a flat one.  Repeated rows stay.
    """
    ft.check_day(day)
    return sales.where(F.col("dt") == F.lit(day))
