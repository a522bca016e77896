"""Streaming jobs: collector ingest, daily active devices, order capture,
new orders and running dashboard counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens import schemas
from shoplens.functions import time as ft
from shoplens.operators import activity, cdc, logs, orders
from shoplens.sources import sinks, tables
from shoplens.workspace import new_run_dir, reused

# Per-day state is released once event time is over 26 hours past it: longer
# than the longest local day (25 hours), so a device is never emitted twice
# for one day while its day can still receive launches.
DAILY_STATE_DELAY = "26 hours 1 millisecond"
# The change-log stream keeps an entry's id for this long to drop re-read copies.
REREAD_DELAY = "7 days"


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk)
    unless the session already names a state store.  The choice is saved in
    each query's checkpoint, so restarts keep the store they began with."""
    if not spark.conf.get(STATE_STORE_PROVIDER, None):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _ckpt(checkpoint_dir: str, name: str) -> str:
    return f"{checkpoint_dir.rstrip('/')}/{name}"


# -- daily active devices -----------------------------------------------------

def _first_of_batch(*keys: str) -> Column:
    """True for the first row with these ``keys`` in each batch of rows that
    Spark hands to Python (10,000 rows by default)."""
    def first(*values: pd.Series) -> pd.Series:
        return ~pd.concat(values, axis=1).duplicated()

    # depends on the batch, so Spark must not evaluate it before copies are dropped
    return F.pandas_udf(first, T.BooleanType()).asNondeterministic()(*keys)


def daily_active_flow(messages: DataFrame, tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """(first launches, rejected messages) of a stream of startup messages.

    Copies of a message and later launches of a (log_date, mid) pair are
    dropped with state released 26 hours of event time later.  The first
    launch to arrive wins, which need not be the earliest; launches more
    than 26 hours behind the newest event time are dropped as late.
    ``filter_in`` and ``filter_out`` observations count rows entering and
    leaving the seen-device filter in each micro-batch.  Rejected messages
    still hold redelivered copies.

    Before the launches are sent to the tasks that keep the pairs, each batch
    of rows is thinned to one launch per pair.  So a device with a large share
    of all launches sends few of them to the one task that keeps its pair, and
    this needs no state.
    """
    parsed = activity.parse_startups(messages)
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select(*tables.MESSAGE_COLUMNS, "reject_reason")
    valid = activity.valid_launches(parsed, tz).withWatermark("event_time", DAILY_STATE_DELAY)
    one_per_message = valid.dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"])
    entering = one_per_message.observe("filter_in", F.count(F.lit(1)).alias("rows_in"))
    first = entering.where(_first_of_batch("log_date", "mid")).dropDuplicatesWithinWatermark(["log_date", "mid"])
    leaving = first.observe("filter_out", F.count(F.lit(1)).alias("rows_out"))
    return leaving.select(*schemas.FIRST_STARTUP_COLUMNS), rejected


def start_daily_active(messages: DataFrame, table_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, tz: str = "UTC", available_now: bool = True,
                       processing_time: str = "5 seconds") -> list[StreamingQuery]:
    """Append first launches to a log_date-partitioned serving table and
    rejected messages, once each, to a quarantine."""
    use_rocksdb_state(messages.sparkSession)
    first, rejected = daily_active_flow(messages, tz)
    return [
        sinks.stream_files(first, table_dir, _ckpt(checkpoint_dir, "table"), ["log_date"],
                           available_now=available_now, processing_time=processing_time),
        sinks.stream_batches(rejected, lambda batch: sinks.append_rejected_messages(batch, quarantine_dir),
                             _ckpt(checkpoint_dir, "quarantine"), available_now=available_now,
                             processing_time=processing_time),
    ]


FILTER_COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in ("batch_id", "rows_in", "rows_out", "rows_late")])


def filter_counts(query: StreamingQuery, every_seconds: float = 1) -> list[tuple[int, int, int, int]]:
    """Wait for ``query`` to end; return (batch_id, rows_in, rows_out,
    rows_late) of its seen-device filter for every micro-batch of this run.

    ``rows_in`` counts all valid launches, those dropped as late included.  A
    query keeps only its last progress reports (100 by default), so they are
    gathered while it runs, more often than that many batches can pass.
    """
    found: dict[int, tuple[int, int, int, int]] = {}
    running = True
    while running:
        running = not query.awaitTermination(every_seconds)
        for p in query.recentProgress:
            observed = p.observedMetrics or {}
            count = lambda name, column: int(observed[name][column] or 0) if name in observed else 0
            late = sum(int(s.numRowsDroppedByWatermark or 0) for s in p.stateOperators)
            row = (p.batchId, count("filter_in", "rows_in") + late, count("filter_out", "rows_out"), late)
            # a trigger without data reports its batch again, with nothing in it
            found[p.batchId] = max(found.get(p.batchId, row), row)
    return [found[i] for i in sorted(found)]


def startup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.topic_messages(tables.stream_table(spark, data_dir, "app_log_messages"), "app_startup")


def run_daily_active(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Run the daily-active stream over the startup topic until caught up, and
    add its filter's counts per micro-batch to ``out_dir/filter_counts``."""
    table, quarantine = start_daily_active(startup_stream(spark, data_dir), f"{out_dir}/table",
                                           f"{out_dir}/quarantine", f"{out_dir}/_checkpoints")
    counts = spark.createDataFrame(filter_counts(table), FILTER_COUNTS)
    counts.coalesce(1).write.mode("append").parquet(f"{out_dir}/filter_counts")
    _run([quarantine])


def daily_active_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily-active stream over the startup topic until caught up;
    return the serving table read back.  ``out_dir/filter_counts`` tells how
    many launches were dropped as late."""
    out_dir = out_dir or new_run_dir(spark, "daily-active-stream")
    run_daily_active(spark, data_dir, out_dir)
    return sinks.read_served(spark, f"{out_dir}/table", schemas.FIRST_STARTUP) \
        .select(*schemas.FIRST_STARTUP_COLUMNS)


def startup_filter_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily-active stream and report (rows_in, rows_out, rows_late)
    of its seen-device filter, summed over the micro-batches of all runs into
    ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "startup-filter-counts")
    run_daily_active(spark, data_dir, out_dir)
    counts = spark.read.schema(FILTER_COUNTS).parquet(f"{out_dir}/filter_counts")
    return counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows_in", "rows_out", "rows_late")))


# -- running counts -------------------------------------------------------------

def _replace_touched_keys(path: str, keys: list[str]):
    """Micro-batch writer for running counts partitioned by ``keys``.

    A micro-batch emits the full current value of every key it changed, one
    row per key, and those rows replace their keys' partitions.  The table
    keeps one row per key however many batches run, and a batch replayed
    after a restart writes the same rows again.
    """
    def write(batch: DataFrame) -> None:
        sinks.overwrite_partitions(batch, path, keys)
    return write


# Running-count tables as written: values, then the key partition columns.
DAU_COUNTS = T.StructType([
    T.StructField("dau", T.LongType()), T.StructField("log_date", T.StringType()),
])
ORDER_AMOUNTS = T.StructType([
    T.StructField("orders", T.LongType()), T.StructField("amount", T.DoubleType()),
    T.StructField("create_date", T.StringType()), T.StructField("create_hour", T.StringType()),
])


def running_counts(spark: SparkSession, path: str, schema: T.StructType,
                   columns: list[str]) -> DataFrame:
    """A running-count table read back, key text kept as written; empty if
    no batch has written yet."""
    table = sinks.read_served_if_present(spark, path, schema)
    if table is None:
        table = spark.createDataFrame([], schema)
    return table.select(*columns)


def start_dau_counts(served_first_launches: DataFrame, counts_dir: str, checkpoint_dir: str,
                     available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
    """Running device count per UTC day over a stream of recorded first
    launches (the serving table read as a stream), kept in ``counts_dir``
    partitioned by log_date.  Day windows align to UTC; each day's state is
    released 26 hours after the day ends."""
    use_rocksdb_state(served_first_launches.sparkSession)
    counted = (
        served_first_launches.withColumn("event_time", F.timestamp_millis("ts"))
        .withWatermark("event_time", DAILY_STATE_DELAY)
        .groupBy(F.window("event_time", "1 day"), "log_date")
        .agg(F.count(F.lit(1)).alias("dau"))
        .select("log_date", "dau")
    )
    return sinks.stream_batches(counted, _replace_touched_keys(counts_dir, ["log_date"]), checkpoint_dir,
                                "update", available_now, processing_time)


def stream_dau_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily-active stream, then running per-day counts over its table."""
    out_dir = out_dir or new_run_dir(spark, "dau-counts")
    _run(start_daily_active(startup_stream(spark, data_dir), f"{out_dir}/table",
                            f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/daily"))
    served = spark.readStream.schema(schemas.FIRST_STARTUP).parquet(f"{out_dir}/table")
    _run([start_dau_counts(served, f"{out_dir}/counts", f"{out_dir}/_checkpoints/counts")])
    return running_counts(spark, f"{out_dir}/counts", DAU_COUNTS, ["log_date", "dau"])


# -- orders ---------------------------------------------------------------------

def append_new_orders(messages: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Add the valid orders among ``messages`` to the order table and the
    rejected messages to the quarantine, each message once.

    An order sent in two messages gives two rows.  The messages are parsed
    once for both.
    """
    with reused(orders.served_fields(orders.type_orders(messages))) as typed:
        sinks.append_once(orders.order_time_buckets(typed), table_dir, schemas.ORDER_TABLE,
                          ["kafka_partition", "kafka_offset"], ["create_date"])
        sinks.append_rejected_messages(typed.where(F.col("reject_reason").isNotNull()), quarantine_dir)


def start_new_orders(messages: DataFrame, table_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, available_now: bool = True,
                     processing_time: str = "5 seconds") -> StreamingQuery:
    """Append valid orders to a create_date-partitioned table; quarantine the
    rest.  No message is too late, and no copy is added, however late it comes."""
    return sinks.stream_batches(messages, lambda batch: append_new_orders(batch, table_dir, quarantine_dir),
                                checkpoint_dir, available_now=available_now, processing_time=processing_time)


def order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.topic_messages(tables.stream_table(spark, data_dir, "order_messages"), "order_new")


def new_orders_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the new-order stream until caught up; return the order table."""
    out_dir = out_dir or new_run_dir(spark, "new-orders-stream")
    _run([start_new_orders(order_stream(spark, data_dir), f"{out_dir}/table",
                           f"{out_dir}/quarantine", f"{out_dir}/_checkpoints")])
    return sinks.read_served(spark, f"{out_dir}/table", schemas.ORDER_TABLE) \
        .select(*schemas.ORDER_TABLE_COLUMNS)


def start_order_amounts(served_orders: DataFrame, counts_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
    """Running order count and exact amount per creation date and hour over
    a stream of served orders, kept in ``counts_dir`` partitioned by date
    and hour.  No watermark: a late order still counts in its own bucket;
    state is one row per hour bucket."""
    use_rocksdb_state(served_orders.sparkSession)
    amount = F.col("total_amount").cast("decimal(30,8)")
    counted = served_orders.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"), orders.cents(F.sum(amount)).alias("amount"))
    return sinks.stream_batches(counted, _replace_touched_keys(counts_dir, ["create_date", "create_hour"]), checkpoint_dir,
                                "update", available_now, processing_time)


def stream_order_amount_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New-order stream, then running hourly amounts over its table."""
    out_dir = out_dir or new_run_dir(spark, "order-amounts")
    _run([start_new_orders(order_stream(spark, data_dir), f"{out_dir}/table",
                           f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/orders")])
    served = spark.readStream.schema(schemas.ORDER_TABLE).parquet(f"{out_dir}/table")
    _run([start_order_amounts(served, f"{out_dir}/counts", f"{out_dir}/_checkpoints/amounts")])
    return running_counts(spark, f"{out_dir}/counts", ORDER_AMOUNTS,
                          ["create_date", "create_hour", "orders", "amount"])


def change_log_stream(entries: DataFrame, database: str = "shop", table: str = "order_info") -> DataFrame:
    """The stream form of ``tables.change_log_source``: change entries of one
    database table, one row per entry_id.

    Re-read entries are exact copies and entries arrive in execution order,
    so copies are dropped with state kept REREAD_DELAY of execution time
    instead of for every entry ever seen.
    """
    kept = entries.where(
        (F.col("database_name") == F.lit(database)) & (F.col("table_name") == F.lit(table)))
    deduped = kept.withWatermark("executed_at", REREAD_DELAY).dropDuplicatesWithinWatermark(["entry_id"])
    return deduped.select("entry_id", "log_file", "log_position", "executed_at",
                          "entry_type", "event_type", "rows")


def publish_new_orders(entries: DataFrame, topic_dir: str, database: str = "shop", table: str = "order_info") -> None:
    """Publish one order document per row that ``entries`` insert, unless the
    order topic holds it already; re-read entries keep their execution date."""
    kept = cdc.insert_entries(entries, database, table) \
        .select("entry_id", "rows", ft.utc_day_of(F.col("executed_at")).alias("entry_date"))
    docs = cdc.cdc_documents(cdc.cdc_rows(kept, "entry_date"), "entry_date").withColumn("topic", F.lit("order_new"))
    sinks.append_once(docs, topic_dir, schemas.CAPTURED_ORDERS, ["entry_id", "row_pos"], ["topic", "entry_date"])


def start_order_capture(entries: DataFrame, topic_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
    """Publish each inserted order, unkeyed, to the order topic (files
    partitioned by topic and entry date, keeping the entry position with each
    message)."""
    return sinks.stream_batches(entries, lambda batch: publish_new_orders(batch, topic_dir), checkpoint_dir,
                                available_now=available_now, processing_time=processing_time)


def order_capture_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run order capture until caught up; return the published messages."""
    out_dir = out_dir or new_run_dir(spark, "order-capture")
    entries = tables.stream_table(spark, data_dir, "change_entries")
    _run([start_order_capture(entries, f"{out_dir}/topics", f"{out_dir}/_checkpoints/capture")])
    return sinks.read_served(spark, f"{out_dir}/topics", schemas.CAPTURED_ORDERS).select("entry_id", "row_pos", "value")


# -- collector ingest -------------------------------------------------------------

def start_log_ingest(requests: DataFrame, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True, processing_time: str = "5 seconds") -> StreamingQuery:
    """Stage one of the streaming ingest: write each request's outcome to
    ``out_dir/result``, partitioned by log_date.  A replayed request shares
    request_id and receive time, so it is found there and adds nothing."""
    def write(batch: DataFrame) -> None:
        sinks.append_once(logs.ingest(batch).select(*logs.STORED_COLUMNS), f"{out_dir}/result",
                          schemas.STORED_REQUESTS, ["request_id"], ["log_date"])

    return sinks.stream_batches(requests, write, _ckpt(checkpoint_dir, "result"),
                                available_now=available_now, processing_time=processing_time)


def start_ingest_outputs(spark: SparkSession, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str = "5 seconds") -> list[StreamingQuery]:
    """Stage two: from the result table, the archive (text by log_date and
    log_type), the topics (text by topic and log_date) and the quarantine."""
    result = spark.readStream.schema(schemas.STORED_REQUESTS).parquet(f"{out_dir}/result")
    # the same folders as the batch ingest writes, so both can share them
    valid = result.where(F.col("reject_reason").isNull()).withColumn("batch", F.lit("stream"))
    opts = dict(available_now=available_now, processing_time=processing_time)
    return [
        sinks.stream_files(valid.select("value", "log_date", "log_type", "batch"), f"{out_dir}/archive",
                           _ckpt(checkpoint_dir, "archive"), ["log_date", "log_type", "batch"], fmt="text", **opts),
        sinks.stream_files(valid.select("value", "topic", "log_date", "batch"), f"{out_dir}/topics",
                           _ckpt(checkpoint_dir, "topics"), ["topic", "log_date", "batch"], fmt="text", **opts),
        sinks.stream_files(result.where(F.col("reject_reason").isNotNull()), f"{out_dir}/quarantine",
                           _ckpt(checkpoint_dir, "quarantine"), **opts),
    ]


def log_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming ingest until caught up; return the result table."""
    out_dir = out_dir or new_run_dir(spark, "log-ingest-stream")
    requests = tables.stream_table(spark, data_dir, "log_requests")
    _run([start_log_ingest(requests, out_dir, f"{out_dir}/_checkpoints")])
    _run(start_ingest_outputs(spark, out_dir, f"{out_dir}/_checkpoints"))
    return sinks.read_served(spark, f"{out_dir}/result", schemas.INGESTED_REQUESTS).select(*logs.INGEST_COLUMNS)


# -- serving table ----------------------------------------------------------------

def serving_table_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Hand the first-launch rows to the serving-table sink in micro-batches
    (one staged log_date file per batch), then restart from the checkpoint;
    return the table read back."""
    out_dir = out_dir or new_run_dir(spark, "serving-table")
    first = activity.first_startup_per_day(
        activity.valid_launches(activity.parse_startups(
            tables.topic_messages(tables.read_table(spark, data_dir, "app_log_messages"), "app_startup"))))
    sinks.clustered(first, ["log_date", "mid"]).write.mode("overwrite") \
        .partitionBy("log_date").parquet(f"{out_dir}/staged")
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        staged = spark.readStream.schema(schemas.FIRST_STARTUP).option("maxFilesPerTrigger", 4) \
            .parquet(f"{out_dir}/staged")
        _run([sinks.stream_files(staged, f"{out_dir}/table", f"{out_dir}/_checkpoints/table",
                                 ["log_date"], fmt=fmt, options=options)])
    return sinks.read_served(spark, f"{out_dir}/table", schemas.FIRST_STARTUP, fmt=fmt) \
        .select(*schemas.FIRST_STARTUP_COLUMNS)
