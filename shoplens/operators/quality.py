"""Data-quality reports over the topics: rejects and redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reject_counts(typed_messages: DataFrame) -> DataFrame:
    """(topic, reject_reason, rejected, messages) over distinct messages.

    ``typed_messages`` has topic, kafka_partition, kafka_offset and
    reject_reason (null for valid ones).  The per-topic total is a window
    over the handful of aggregated rows, not over the messages.
    """
    msgs = typed_messages.select("topic", "kafka_partition", "kafka_offset", "reject_reason").distinct()
    counts = msgs.groupBy("topic", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    per_topic = Window.partitionBy("topic")
    return (
        counts.withColumn("messages", F.sum("rejected").over(per_topic))
        .where(F.col("reject_reason").isNotNull())
        .select("topic", "reject_reason", "rejected", "messages")
    )


def delivery_duplicate_report(*message_tables: DataFrame) -> DataFrame:
    """(topic, rows, messages, redelivered) per topic: table rows against
    distinct (partition, offset) positions."""
    rows = None
    for t in message_tables:
        part = t.select("topic", "kafka_partition", "kafka_offset")
        rows = part if rows is None else rows.unionByName(part)
    per_position = rows.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return per_position.groupBy("topic").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
    )
