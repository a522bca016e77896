"""Topic messages kept for good, each once, however late its copies come.

Copy removal by a watermark forgets a message after some time, and keeping all
positions as streaming state would grow for ever.  Here the table itself is the
memory.  Copies of a message share its publish time and so its partition of the
table: each micro-batch reads the positions stored in the partitions it touches
and appends only messages that are not there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens import schemas
from shoplens.functions import time as ft
from shoplens.sources import sinks, tables
from shoplens.workspace import new_run_dir

def append_new_messages(messages: DataFrame, path: str) -> None:
    """Append the messages that the history at ``path`` does not hold yet."""
    dated = messages.select(*tables.MESSAGE_COLUMNS, ft.utc_day_of(F.col("published_at")).alias("publish_date"))
    sinks.append_once(dated, path, schemas.TOPIC_HISTORY, tables.MESSAGE_KEY, ["topic", "publish_date"])


def start_topic_history(messages: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Store a stream of topic messages in a table partitioned by topic and publish date."""
    return sinks.stream_batches(messages, lambda batch: append_new_messages(batch, table_dir), checkpoint_dir,
                                available_now=available_now, processing_time=processing_time)


def topic_subscription(spark: SparkSession, folder: str, topic: str, state_dir: str,
                       starting: str = "latest", max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic whose messages land as Parquet files in ``folder``.

    As with a broker, a new subscription starts after the newest offset of
    every partition (``starting="earliest"``: with the first message).  Where
    it started is kept in ``state_dir``, so a restarted query, which resumes
    from its own checkpoint, never falls back to older messages.
    """
    messages = tables.topic_messages(
        tables.stream_folder(spark, folder, "app_log_messages", max_files_per_trigger), topic)
    if starting == "earliest":
        return messages
    path, schema = f"{state_dir.rstrip('/')}/start", "kafka_partition int, start bigint"
    if sinks.read_served_if_present(spark, path, schema) is None:
        landed = tables.topic_messages(spark.read.schema(schemas.TOPIC_MESSAGES).parquet(folder), topic)
        landed.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("start")).write.parquet(path)
    # one row for each partition of the topic
    positions = F.broadcast(sinks.read_served(spark, path, schema))
    return messages.join(positions, "kafka_partition", "left") \
        .where(F.col("start").isNull() | (F.col("kafka_offset") > F.col("start"))).select(*messages.columns)


def topic_history_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every message of the startup, event and order topics until caught
    up; return the history table."""
    out_dir = out_dir or new_run_dir(spark, "topic-history")
    messages = tables.stream_table(spark, data_dir, "app_log_messages") \
        .unionByName(tables.stream_table(spark, data_dir, "order_messages"))
    start_topic_history(messages, f"{out_dir}/table", f"{out_dir}/_checkpoint").awaitTermination()
    return sinks.read_served(spark, f"{out_dir}/table", schemas.TOPIC_HISTORY) \
        .select(*tables.MESSAGE_COLUMNS, "publish_date")


# DuckDB statement of the history, over the topic tables registered as views.
TOPIC_HISTORY_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, value, published_at,
       strftime(published_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS publish_date
FROM (SELECT * FROM app_log_messages UNION ALL SELECT * FROM order_messages)
"""
