"""Change-capture jobs over the database change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import time as ft
from shoplens.operators import cdc, orders
from shoplens.sources import sinks, tables
from shoplens.workspace import input_batch, new_run_dir

# Parts of the mirrored order table; a merge rewrites only those with changes.
MIRROR_PARTS = 64

CDC_ORDER_COLUMNS = [
    "entry_id", "row_pos", "id", "user_id", "province_id", "total_amount", "order_status",
    "payment_way", "create_time", "create_date", "create_hour", "create_hour_minute",
    "reject_reason",
]


def change_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "change_entries")


def change_log_source(spark: SparkSession, data_dir: str, database: str = "shop",
                      table: str = "order_info") -> DataFrame:
    """Change entries of one database table, one row per entry."""
    return tables.change_log_source(change_entries(spark, data_dir), database, table)


def cdc_inserts(spark: SparkSession, data_dir: str, database: str = "shop",
                table: str = "order_info") -> DataFrame:
    """Entries that insert rows into the order table, with their row counts."""
    return cdc.cdc_inserts(change_entries(spark, data_dir), database, table)


def cdc_rows(spark: SparkSession, data_dir: str, database: str = "shop",
             table: str = "order_info") -> DataFrame:
    """One row per inserted after-image."""
    kept = cdc.insert_entries(change_entries(spark, data_dir), database, table) \
        .select("entry_id", "rows").distinct()
    return cdc.cdc_rows(kept)


def cdc_documents(spark: SparkSession, data_dir: str, database: str = "shop",
                  table: str = "order_info") -> DataFrame:
    """Each inserted order as a camelCase JSON document."""
    return cdc.order_documents(change_entries(spark, data_dir), database, table)


def cdc_orders(spark: SparkSession, data_dir: str, database: str = "shop",
               table: str = "order_info") -> DataFrame:
    """Capture followed by the order job's typing and bucketing, in one plan.
    Rejected rows keep their document in ``value``."""
    docs = cdc.order_documents(change_entries(spark, data_dir), database, table)
    typed = orders.with_create_buckets(orders.type_orders(docs))
    valid = F.col("reject_reason").isNull()
    buckets = ("create_date", "create_hour", "create_hour_minute")
    return typed.select(*[F.when(valid, F.col(c)).alias(c) if c in buckets else F.col(c)
                          for c in CDC_ORDER_COLUMNS], F.when(~valid, F.col("value")).alias("value"))


def cdc_orders_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     batch: str | None = None) -> DataFrame:
    """Rebuild typed orders straight from change entries.

    Writes ``out_dir/result`` (valid and rejected rows), ``out_dir/table``
    (valid orders partitioned by create_date) and ``out_dir/quarantine``.
    Returns this batch's result read back.  ``batch`` names the input, by
    default after ``data_dir``; a rerun replaces only what its own batch wrote.
    """
    out_dir, batch = out_dir or new_run_dir(spark, "cdc-orders"), batch or input_batch(data_dir)
    path = f"{out_dir}/result/batch={batch}"
    cdc_orders(spark, data_dir).write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    valid = result.where(F.col("reject_reason").isNull()).drop("reject_reason", "value")
    sinks.overwrite_partitions(valid.withColumn("batch", F.lit(batch)), f"{out_dir}/table", ["create_date", "batch"],
                               cluster_by=["create_date", "entry_id", "row_pos"])
    sinks.write_quarantine(result.where(F.col("reject_reason").isNotNull()), f"{out_dir}/quarantine", batch)
    return result.select(*CDC_ORDER_COLUMNS)


def order_table_mirror(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       batch: str | None = None) -> DataFrame:
    """Keep a current copy of the order table by applying its change log.

    ``out_dir/table`` keeps the last change of every order, deletes included,
    in MIRROR_PARTS parts by id.  Each run merges the entries of ``data_dir``
    into the parts they touch.  The change with the largest position wins, so
    entries may come in any number of runs, repeatedly and out of order, and a
    deleted order never comes back.  Changes without an id go to
    ``out_dir/quarantine``.  Returns the orders that exist.
    """
    out_dir, batch = out_dir or new_run_dir(spark, "order-mirror"), batch or input_batch(data_dir)
    changes = cdc.order_changes(change_entries(spark, data_dir))
    lost = F.coalesce(F.col("id"), F.lit("")) == ""
    sinks.write_quarantine(changes.where(lost).distinct(), f"{out_dir}/quarantine", batch)

    part = F.pmod(F.xxhash64("id"), F.lit(MIRROR_PARTS)).cast("int")
    latest = cdc.latest_changes(changes.where(~lost)).withColumn("part", part)
    path, staged = f"{out_dir}/table", f"{new_run_dir(spark, 'order-mirror-merge')}/merged"
    saved = sinks.read_served_if_present(spark, path, schemas.ORDER_MIRROR)
    if saved is not None:
        # new changes are written first: they say which parts have to be read
        latest.write.parquet(f"{staged}-new")
        latest = spark.read.schema(schemas.ORDER_MIRROR).parquet(f"{staged}-new")
        touched = [r.part for r in latest.select("part").distinct().collect()]
        old = saved.where(F.col("part").isin(touched))
        latest = cdc.latest_changes(old.drop("part").unionByName(latest.drop("part"))).withColumn("part", part)
    latest.write.parquet(staged)  # a table cannot be replaced while it is read
    sinks.overwrite_partitions(spark.read.schema(schemas.ORDER_MIRROR).parquet(staged), path, ["part"],
                               cluster_by=["part", "id"])
    return current_orders(spark, path)


def current_orders(spark: SparkSession, mirror_path: str) -> DataFrame:
    """The orders that exist, from the table that ``order_table_mirror`` keeps."""
    table = sinks.read_served(spark, mirror_path, schemas.ORDER_MIRROR)
    return table.where("event_type <> 'DELETE'").select(*schemas.ORDER_ROW_COLUMNS, "entry_id")


def order_history_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        batch: str | None = None) -> DataFrame:
    """Keep every state of every order with the time it held.

    ``out_dir/table`` holds all changes by the UTC date they happened, deletes
    included.  A run adds the entries of ``data_dir`` that are not there yet,
    in any order, and rewrites only the dates where a state is new or ends at
    another time than before.  Changes without an id go to
    ``out_dir/quarantine``.  Returns the states.
    """
    out_dir, batch = out_dir or new_run_dir(spark, "order-history"), batch or input_batch(data_dir)
    changes = cdc.order_changes(change_entries(spark, data_dir), ["id", *schemas.ORDER_STATE_FIELDS],
                                of_entry=("executed_at",)).withColumnRenamed("executed_at", "valid_from")
    lost = F.coalesce(F.col("id"), F.lit("")) == ""
    sinks.write_quarantine(changes.where(lost).distinct(), f"{out_dir}/quarantine", batch)

    path, staged = f"{out_dir}/table", new_run_dir(spark, "order-history-merge")
    key = ["id", "entry_id", "row_pos"]
    new = changes.where(~lost).dropDuplicates(key).withColumn("change_date", ft.utc_day_of(F.col("valid_from")))
    saved = sinks.read_served_if_present(spark, path, schemas.ORDER_HISTORY)
    if saved is None:
        table = cdc.with_valid_to(new)
    else:
        new.write.parquet(f"{staged}/new")
        new = spark.read.parquet(f"{staged}/new")
        ids = new.select("id").distinct()
        known = saved.join(ids, "id", "left_semi")
        ends = known.select(*key, F.col("valid_to").alias("ended"), F.lit(True).alias("known"))
        states = cdc.with_valid_to(known.drop("valid_to").unionByName(new.join(known, key, "left_anti")))
        states.join(ends, key, "left").write.parquet(f"{staged}/states")
        states = spark.read.parquet(f"{staged}/states")
        differs = F.col("known").isNull() | ~F.col("valid_to").eqNullSafe(F.col("ended"))
        dates = [r.change_date for r in states.where(differs).select("change_date").distinct().collect()]
        of_dates = F.col("change_date").isin(dates)
        table = states.where(of_dates).drop("ended", "known").unionByName(
            saved.where(of_dates).join(ids, "id", "left_anti"))
    table.write.parquet(f"{staged}/table")  # a table cannot be replaced while it is read
    sinks.overwrite_partitions(spark.read.schema(schemas.ORDER_HISTORY).parquet(f"{staged}/table"), path,
                               ["change_date"], cluster_by=["change_date", "id"])
    return sinks.read_served(spark, path, schemas.ORDER_HISTORY).where("event_type <> 'DELETE'") \
        .select(*key, "valid_from", "valid_to", *schemas.ORDER_STATE_FIELDS)


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their gross amount per creation day and latest status, which
    shows how much of a day's amount was cancelled later.

    Orders and amounts are those inserted; only the status comes from the last
    insert or update of the same id.  Deleted orders stay, so amounts stay gross.
    """
    entries = change_entries(spark, data_dir)
    changes = cdc.order_changes(entries, ["id", "order_status"]).where("event_type <> 'DELETE'")
    latest = cdc.latest_changes(changes).select("id", "order_status")
    inserted = orders.valid_orders(orders.type_orders(cdc.order_documents(entries))) \
        .select("id", "create_date", "amount")
    return inserted.join(latest, "id", "left").groupBy("create_date", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), orders.cents(F.sum("amount")).alias("amount"))


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their names.  Used to check the jobs.

ORDER_INSERT_ENTRIES_SQL = """
SELECT DISTINCT entry_id, log_file, log_position, executed_at, len(rows)::INTEGER AS row_count
FROM change_entries
WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = 'order_info'
  AND event_type = 'INSERT' AND len(rows) > 0
"""

# Every change of an order row; its columns as a map from name to text.
ORDER_CHANGES_CTE = """
WITH entries AS (
    SELECT DISTINCT entry_id, event_type, rows FROM change_entries
    WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = 'order_info'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
), images AS (
    SELECT entry_id, event_type, unnest(rows) AS cols, generate_subscripts(rows, 1) - 1 AS row_pos FROM entries
), changes AS (
    SELECT entry_id, event_type, row_pos,
        map_from_entries([(c.name, c.value) FOR c IN cols]) AS v FROM images
)
"""

CURRENT_ORDERS_SQL = ORDER_CHANGES_CTE + """
SELECT """ + ", ".join(f"v['{c}'] AS {c}" for c in schemas.ORDER_ROW_COLUMNS) + """, entry_id
FROM (SELECT *, row_number() OVER (PARTITION BY v['id'] ORDER BY entry_id DESC, row_pos DESC) AS nth FROM changes)
WHERE nth = 1 AND event_type <> 'DELETE' AND coalesce(v['id'], '') <> ''
"""

ORDER_STATES_SQL = """
WITH entries AS (
    SELECT DISTINCT entry_id, event_type, executed_at, rows FROM change_entries
    WHERE entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = 'order_info'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
), images AS (
    SELECT entry_id, event_type, executed_at, unnest(rows) AS cols,
        (generate_subscripts(rows, 1) - 1)::INTEGER AS row_pos FROM entries
), changes AS (
    SELECT *, map_from_entries([(c.name, c.value) FOR c IN cols]) AS v FROM images
), states AS (
    SELECT *, lead(executed_at) OVER (PARTITION BY v['id'] ORDER BY entry_id, row_pos) AS valid_to FROM changes
)
SELECT v['id'] AS id, entry_id, row_pos, executed_at AS valid_from, valid_to,
    """ + ", ".join(f"v['{c}'] AS {c}" for c in schemas.ORDER_STATE_FIELDS) + """
FROM states WHERE event_type <> 'DELETE' AND coalesce(v['id'], '') <> ''
"""

ORDERS_PER_DAY_AND_STATUS_SQL = ORDER_CHANGES_CTE + r""", latest AS (
    SELECT v['id'] AS id, v['order_status'] AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY v['id'] ORDER BY entry_id DESC, row_pos DESC) AS nth
          FROM changes WHERE event_type <> 'DELETE')
    WHERE nth = 1
), inserted AS (
    SELECT v['id'] AS id, substr(v['create_time'], 1, 10) AS create_date,
        try_cast(v['total_amount'] AS DECIMAL(30, 8)) AS amount
    FROM changes WHERE event_type = 'INSERT' AND coalesce(v['id'], '') <> ''
      AND regexp_full_match(v['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
      AND regexp_full_match(v['total_amount'], '[+-]?[0-9]+(\.[0-9]+)?')
)
SELECT create_date, order_status, count(*) AS orders, round(sum(amount), 2)::DOUBLE AS amount
FROM inserted LEFT JOIN latest USING (id) GROUP BY create_date, order_status
"""
