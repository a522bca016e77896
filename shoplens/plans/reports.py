"""Dashboard report jobs and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import time as ft
from shoplens.operators import orders, quality, reports
from shoplens.plans import DEFAULT_DAY, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from shoplens.plans import activity as activity_jobs
from shoplens.plans import orders as order_jobs
from shoplens.sources import sinks, tables
from shoplens.workspace import new_run_dir


def daily_totals(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Active devices, new devices and order amount for one day."""
    return reports.daily_totals(activity_jobs.launches(spark, data_dir),
                                order_jobs.valid_orders(spark, data_dir), day)


def dau_hours_vs_yesterday(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices by first-launch hour for a day beside the day before."""
    return reports.dau_hours_vs_yesterday(activity_jobs.launches(spark, data_dir), day)


def new_device_hours_vs_yesterday(spark: SparkSession, data_dir: str,
                                  day: str = DEFAULT_DAY) -> DataFrame:
    """New devices by hour of first-ever launch for a day beside the day before."""
    return reports.new_device_hours_vs_yesterday(activity_jobs.launches(spark, data_dir), day)


def order_count_hours_vs_yesterday(spark: SparkSession, data_dir: str,
                                   day: str = DEFAULT_DAY) -> DataFrame:
    """Orders by creation hour for a day beside the day before."""
    return reports.order_count_hours_vs_yesterday(order_jobs.valid_orders(spark, data_dir), day)


def hours_vs_yesterday(spark: SparkSession, data_dir: str, metric: str = "dau",
                       day: str = DEFAULT_DAY) -> DataFrame:
    """The hourly chart named by ``metric`` ('dau', 'new_mid', 'totalAmount'
    or 'orderCount', any case) for a day beside the day before.  An unknown
    id or a malformed day raises ValueError before any data is read."""
    ft.check_day(day)
    if reports.hourly_chart_input(metric) == "launches":
        rows = activity_jobs.launches(spark, data_dir)
    else:
        rows = order_jobs.valid_orders(spark, data_dir)
    return reports.hours_vs_yesterday(metric, rows, day)


def daily_reports_backfill(spark: SparkSession, data_dir: str, first_day: str = DEFAULT_FIRST_DAY,
                           last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """The three tiles for every day of a range."""
    return reports.daily_reports_backfill(
        spark, activity_jobs.launches(spark, data_dir), order_jobs.valid_orders(spark, data_dir),
        first_day, last_day,
    )


# -- the same reports over the served tables --------------------------------------
#
# A deployment refreshes the dashboard from the tables the batch rebuilds and
# the streams keep (the daily-active table partitioned by log_date, the order
# table partitioned by create_date), not from the raw topic history: a
# one-day figure then reads one or two date partitions and parses no JSON.

def served_daily_totals(spark: SparkSession, daily_active_dir: str, order_table_dir: str,
                        new_devices_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The day's three tiles, each from one partition of a served table: the
    daily-active table, the new devices by date (``activity.write_new_devices``)
    and the order table."""
    ft.check_day(day)
    active = sinks.read_served(spark, daily_active_dir, schemas.FIRST_STARTUP).where(F.col("log_date") == F.lit(day))
    new = sinks.read_served(spark, new_devices_dir, schemas.NEW_DEVICES).where(F.col("first_date") == F.lit(day))
    placed = sinks.read_served(spark, order_table_dir, schemas.ORDER_TABLE)
    values = [active.agg(F.count(F.lit(1)).cast("double").alias("value")), new.agg(F.count(F.lit(1)).cast("double").alias("value")),
              orders.order_amount_total(placed, day).select(F.col("amount").alias("value"))]
    tiles = [value.select(F.lit(key).alias("id"), F.lit(name).alias("name"), "value")
             for (key, name), value in zip(reports.TILES, values)]
    return tiles[0].unionByName(tiles[1]).unionByName(tiles[2])


def refreshed_daily_totals(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                           out_dir: str | None = None) -> DataFrame:
    """Build the served tables from the whole topic history, then read the
    day's tiles from them as a dashboard refresh does."""
    out_dir = out_dir or new_run_dir(spark, "served")
    activity_jobs.daily_active_batch(spark, data_dir, out_dir=f"{out_dir}/daily_active")
    order_jobs.orders_batch_rebuild(spark, data_dir, out_dir=f"{out_dir}/orders")
    activity_jobs.write_new_devices(spark, f"{out_dir}/daily_active/table", f"{out_dir}/new_devices")
    return served_daily_totals(spark, f"{out_dir}/daily_active/table", f"{out_dir}/orders/table", f"{out_dir}/new_devices", day)


def served_dau_hours_vs_yesterday(spark: SparkSession, daily_active_dir: str,
                                  day: str = DEFAULT_DAY) -> DataFrame:
    """First-launch hours for a day beside the day before, from two log_date
    partitions of the daily-active table."""
    first = sinks.read_served(spark, daily_active_dir, schemas.FIRST_STARTUP)
    return reports.dau_hours_vs_yesterday(first, day)


def served_amount_hours_vs_yesterday(spark: SparkSession, order_table_dir: str,
                                     day: str = DEFAULT_DAY) -> DataFrame:
    """Order amount per creation hour for a day beside the day before, from
    two create_date partitions of the order table."""
    placed = sinks.read_served(spark, order_table_dir, schemas.ORDER_TABLE)
    return orders.amount_hours_vs_yesterday(placed, day)


def message_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected startup and order messages per topic and reason."""
    startups = activity_jobs.parsed_startups(spark, data_dir).select(
        "topic", "kafka_partition", "kafka_offset", "reject_reason")
    placed = order_jobs.typed_orders(spark, data_dir).select(
        "topic", "kafka_partition", "kafka_offset", "reject_reason")
    return quality.reject_counts(startups.unionByName(placed))


def delivery_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct messages for every topic."""
    return quality.delivery_duplicate_report(
        tables.read_table(spark, data_dir, "app_log_messages"),
        tables.read_table(spark, data_dir, "order_messages"),
    )


def topic_source(spark: SparkSession, data_dir: str, topic: str = "app_startup") -> DataFrame:
    """One topic's distinct messages, as a consumer reads them."""
    table = "order_messages" if topic == order_jobs.ORDER_TOPIC else "app_log_messages"
    return tables.topic_source(spark, data_dir, topic, table).select(
        "topic", "kafka_partition", "kafka_offset", "value", "published_at")



# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their names.  Used to check the jobs.

_BOTH_CTE = "WITH " + activity_jobs.STARTUP_LAUNCHES_VIEWS + ", " + order_jobs.ORDER_RECORDS_VIEWS

DAY_TILES_SQL = _BOTH_CTE + """
SELECT 'dau' AS id, 'Active devices' AS name,
       (SELECT count(DISTINCT mid) FROM launches WHERE log_date = '2024-03-01')::DOUBLE AS value
UNION ALL
SELECT 'new_mid', 'New devices',
       (SELECT count(*) FROM first_ever WHERE log_date = '2024-03-01')::DOUBLE
UNION ALL
SELECT 'totalAmount', 'Order amount',
       (SELECT coalesce(round(sum(amount), 2)::DOUBLE, 0.0) FROM valid_orders
        WHERE create_date = '2024-03-01')
"""

FIRST_LAUNCH_HOURS_VS_DAY_BEFORE_SQL = activity_jobs.STARTUP_LAUNCHES_CTE + """
SELECT log_hour AS hour,
       sum(CASE WHEN log_date = '2024-03-01' THEN 1 END)::BIGINT AS today,
       sum(CASE WHEN log_date = '2024-02-29' THEN 1 END)::BIGINT AS yesterday
FROM first_rows WHERE log_date IN ('2024-03-01', '2024-02-29') GROUP BY log_hour
"""

DAY_TILES_PER_DAY_SQL = _BOTH_CTE + """
, days AS (
    SELECT strftime(d, '%Y-%m-%d') AS report_date
    FROM generate_series(DATE '2024-02-19', DATE '2024-03-19', INTERVAL 1 DAY) t(d)
), dau AS (
    SELECT log_date, count(DISTINCT mid) AS v FROM launches GROUP BY log_date
), fresh AS (
    SELECT log_date, count(*) AS v FROM first_ever GROUP BY log_date
), amt AS (
    SELECT create_date, round(sum(amount), 2)::DOUBLE AS v FROM valid_orders GROUP BY create_date
)
SELECT report_date, 'dau' AS id, 'Active devices' AS name, coalesce(dau.v, 0)::DOUBLE AS value
FROM days LEFT JOIN dau ON dau.log_date = report_date
UNION ALL
SELECT report_date, 'new_mid', 'New devices', coalesce(fresh.v, 0)::DOUBLE
FROM days LEFT JOIN fresh ON fresh.log_date = report_date
UNION ALL
SELECT report_date, 'totalAmount', 'Order amount', coalesce(amt.v, 0.0)
FROM days LEFT JOIN amt ON amt.create_date = report_date
"""

REJECTED_MESSAGES_PER_TOPIC_SQL = _BOTH_CTE + """
, all_msgs AS (
    SELECT 'app_startup' AS topic, reject_reason FROM records
    UNION ALL SELECT 'order_new', reject_reason FROM order_recs
)
SELECT topic, reject_reason, count(*) AS rejected,
       (SELECT count(*) FROM all_msgs b WHERE b.topic = a.topic) AS messages
FROM all_msgs a WHERE reject_reason IS NOT NULL GROUP BY topic, reject_reason
"""

REDELIVERY_PER_TOPIC_SQL = """
WITH positions AS (
    SELECT topic, kafka_partition, kafka_offset FROM app_log_messages
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM order_messages
)
SELECT topic, count(*) AS rows, count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
       count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS redelivered
FROM positions GROUP BY topic
"""

STARTUP_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, value, published_at
FROM app_log_messages WHERE topic = 'app_startup'
"""

NEW_DEVICE_HOURS_VS_DAY_BEFORE_SQL = activity_jobs.STARTUP_LAUNCHES_CTE + """
, first_hours AS (
    SELECT mid, strftime(epoch_ms(min(ts)), '%Y-%m-%d') AS log_date,
           strftime(epoch_ms(min(ts)), '%H') AS log_hour
    FROM launches GROUP BY mid
)
SELECT log_hour AS hour,
       sum(CASE WHEN log_date = '2024-03-01' THEN 1 END)::BIGINT AS today,
       sum(CASE WHEN log_date = '2024-02-29' THEN 1 END)::BIGINT AS yesterday
FROM first_hours WHERE log_date IN ('2024-03-01', '2024-02-29') GROUP BY log_hour
"""

ORDER_COUNT_HOURS_VS_DAY_BEFORE_SQL = order_jobs.ORDER_RECORDS_CTE + """
SELECT create_hour AS hour,
       sum(CASE WHEN create_date = '2024-03-01' THEN 1 END)::BIGINT AS today,
       sum(CASE WHEN create_date = '2024-02-29' THEN 1 END)::BIGINT AS yesterday
FROM valid_orders WHERE create_date IN ('2024-03-01', '2024-02-29') GROUP BY create_hour
"""
