"""What devices and users do after their first launch: actions, returns, purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import time as ft
from shoplens.operators import actions, activity, groups, orders, visits
from shoplens.plans import activity as activity_jobs
from shoplens.plans import orders as order_jobs
from shoplens.sources import sinks, tables
from shoplens.workspace import new_run_dir, reused


def parsed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event messages, copies included."""
    messages = tables.topic_messages(tables.read_table(spark, data_dir, "app_log_messages"), activity_jobs.EVENT_TOPIC)
    return actions.parse_actions(messages.select(*tables.MESSAGE_COLUMNS))


def action_table_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the table of in-app actions, each with the channel and app
    version of the launch it followed.

    Writes ``out_dir/table`` partitioned by log_date, replacing the dates
    present, and ``out_dir/quarantine`` with rejected event messages.  Returns
    the table read back.
    """
    out_dir = out_dir or new_run_dir(spark, "actions")
    rejected = F.col("reject_reason").isNotNull()
    fields = [c for c in schemas.ACTION_COLUMNS if c not in ("log_date", "launch_ts", "ch", "vs")]
    narrow = parsed_actions(spark, data_dir).select(
        "topic", "published_at", *fields, F.when(rejected, F.col("value")).alias("value"), "reject_reason")
    launches = activity_jobs.launches(spark, data_dir).select("mid", "ts", "kafka_partition", "kafka_offset", "ch", "vs")
    with reused(narrow) as typed, reused(launches) as started:
        valid = typed.where(~rejected).select(*fields).distinct()
        joined = actions.with_last_launch(valid, started)
        dated = joined.withColumn("log_date", ft.day_label(ft.utc_wall_clock_from_millis(F.col("ts"))))
        sinks.overwrite_partitions(dated, f"{out_dir}/table", ["log_date"], cluster_by=["log_date", "kafka_offset"])
        sinks.write_message_quarantine(
            typed.where(rejected).select(*tables.MESSAGE_COLUMNS, "reject_reason").distinct(), f"{out_dir}/quarantine")
    return sinks.read_served(spark, f"{out_dir}/table", schemas.ACTION_TABLE).select(*schemas.ACTION_COLUMNS)


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the devices that were new on each date came back on each later one.

    Everything derives from one row per device and day, so a device that
    launches very often weighs no more than others.
    """
    days = activity_jobs.launches(spark, data_dir).select("mid", "log_date").distinct()
    cohort = days.withColumn("first_date", F.min("log_date").over(Window.partitionBy("mid")))
    after = F.datediff(F.to_date("log_date"), F.to_date("first_date"))
    counted = cohort.groupBy("first_date", after.alias("days_after")).agg(F.count(F.lit(1)).alias("devices"))
    new = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(Window.partitionBy("first_date"))
    return counted.withColumn("new_devices", new).withColumn("retention", F.col("devices") / F.col("new_devices"))


def daily_user_conversion(spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Users per local day who launched the app, and how many of them clicked an
    item, filled the cart or ordered that day.

    The three sources are reduced to flags per user and day before they meet,
    so nothing is joined and repeated messages change nothing.
    """
    launched = activity_jobs.launches(spark, data_dir, tz).select("log_date", "uid", F.lit("launched").alias("act"))
    acts = F.when(F.col("evid") == "clickItem", "clicked").when(F.col("evid") == "addCart", "carted")
    acted = activity.with_time_labels(parsed_actions(spark, data_dir).where("reject_reason is null"), tz) \
        .select("log_date", "uid", acts.alias("act")).where("act is not null")
    ordered = order_jobs.valid_orders(spark, data_dir).select(
        F.col("create_date").alias("log_date"), F.col("user_id").alias("uid"), F.lit("ordered").alias("act"))
    names = ["launched", "clicked", "carted", "ordered"]
    users = (launched.unionByName(acted).unionByName(ordered).where("uid <> ''").groupBy(F.col("log_date").alias("local_date"), "uid")
             .agg(*(F.max(F.col("act") == name).cast("int").alias(name) for name in names)).where("launched = 1"))
    return users.groupBy("local_date").agg(*(F.sum(name).alias(name) for name in names))


def visit_table_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        gap_minutes: int = 30) -> DataFrame:
    """Rebuild the table of visits, the launches and actions of a device with no
    longer pause than ``gap_minutes``: ``out_dir/table``, partitioned by the
    date a visit began.  A rerun replaces the dates it covers."""
    out_dir = out_dir or new_run_dir(spark, "visits")
    acted = parsed_actions(spark, data_dir).where("reject_reason is null and mid <> ''")
    found = visits.visits(activity_jobs.launches(spark, data_dir), acted, gap_minutes)
    sinks.overwrite_partitions(found, f"{out_dir}/table", ["log_date"], cluster_by=["log_date", "mid"])
    return sinks.read_served(spark, f"{out_dir}/table", schemas.VISITS).select(*schemas.VISITS.names)


def device_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that belong together because chains of shared user accounts
    connect them, so that people can be counted instead of devices."""
    used = activity_jobs.launches(spark, data_dir).select("mid", F.when(F.col("uid") != "", F.col("uid")).alias("uid"))
    return groups.grouped_by_shared(used, "mid", "uid") \
        .withColumnsRenamed({"members": "devices", "values": "accounts"})


def channel_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that each app channel brought, and what they ordered.

    A user's channel is that of the first launch with the user's id.  Launches
    and orders are reduced to one row per user before they meet.
    """
    first = F.min(F.struct("ts", "kafka_partition", "kafka_offset", "ch")).alias("first")
    users = activity_jobs.launches(spark, data_dir).where("uid <> ''").groupBy("uid").agg(first) \
        .select("uid", "first.ch")
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    bought = orders.distinct_order_messages(order_jobs.valid_orders(spark, data_dir), "user_id") \
        .groupBy(user.alias("uid")).agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    return users.join(bought, "uid", "full").groupBy("ch").agg(
        F.count("uid").alias("users"), F.count(F.when(F.col("orders") > 0, F.col("uid"))).alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(orders.cents(F.sum("amount")), F.lit(0.0)).alias("amount"))


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their names.  Used to check the jobs.

ACTIONS_VIEWS = r"""
event_msgs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, value FROM app_log_messages WHERE topic = 'app_event'
), actions AS (
    SELECT kafka_partition, kafka_offset, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, * EXCLUDE (kafka_partition, kafka_offset)
    FROM (SELECT kafka_partition, kafka_offset,
        json_extract_string(value, '$.type') AS log_type, json_extract_string(value, '$.mid') AS mid,
        json_extract_string(value, '$.uid') AS uid, json_extract_string(value, '$.os') AS os,
        json_extract_string(value, '$.appid') AS appid, json_extract_string(value, '$.area') AS area,
        json_extract_string(value, '$.evid') AS evid,
        CASE WHEN json_type(value, '$.pgid') IN ('BIGINT', 'UBIGINT') THEN try_cast(value->>'$.pgid' AS BIGINT) END AS pgid,
        CASE WHEN json_type(value, '$.npgid') IN ('BIGINT', 'UBIGINT') THEN try_cast(value->>'$.npgid' AS BIGINT) END AS npgid,
        CASE WHEN json_type(value, '$.itemid') IN ('BIGINT', 'UBIGINT') THEN try_cast(value->>'$.itemid' AS BIGINT) END AS itemid,
        CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN try_cast(value->>'$.ts' AS BIGINT) END AS ts
        FROM (SELECT kafka_partition, kafka_offset,
              CASE WHEN coalesce(try(json_type(value)) = 'OBJECT', false) THEN value ELSE '{}' END AS value FROM event_msgs))
    WHERE ts BETWEEN -62135596800000 AND 253402300799999
)
"""

ACTIONS_WITH_LAUNCH_SQL = activity_jobs.STARTUP_LAUNCHES_CTE + ", " + ACTIONS_VIEWS + r""", starts AS (
    SELECT mid, ts AS launch_ts, ch, vs FROM (
        SELECT *, row_number() OVER (PARTITION BY mid, ts ORDER BY kafka_partition, kafka_offset) AS nth FROM launches)
    WHERE nth = 1
)
SELECT a.*, s.launch_ts, s.ch, s.vs
FROM actions a ASOF LEFT JOIN starts s ON a.mid = s.mid AND a.ts >= s.launch_ts
"""

RETURNING_DEVICES_SQL = activity_jobs.STARTUP_LAUNCHES_CTE + r""", days AS (
    SELECT DISTINCT mid, log_date FROM launches
), cohorts AS (
    SELECT mid, min(log_date) AS first_date FROM days GROUP BY mid
), sizes AS (
    SELECT first_date, count(*) AS new_devices FROM cohorts GROUP BY first_date
)
SELECT first_date, date_diff('day', first_date::DATE, log_date::DATE)::INTEGER AS days_after, count(*) AS devices,
       new_devices, count(*) / new_devices AS retention
FROM days JOIN cohorts USING (mid) JOIN sizes USING (first_date) GROUP BY first_date, days_after, new_devices
"""

CONVERTED_USERS_PER_DAY_SQL = "WITH " + activity_jobs.STARTUP_LAUNCHES_VIEWS + ", " + order_jobs.ORDER_RECORDS_VIEWS + ", " \
    + ACTIONS_VIEWS + r""", users AS (
    SELECT DISTINCT strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d') AS local_date, uid
    FROM launches WHERE uid <> ''
), acts AS (
    SELECT DISTINCT strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%Y-%m-%d') AS local_date, uid, evid AS act FROM actions
    UNION SELECT create_date, user_id, 'order' FROM valid_orders
)
SELECT local_date, count(DISTINCT uid) AS launched, count(DISTINCT CASE WHEN act = 'clickItem' THEN uid END) AS clicked,
       count(DISTINCT CASE WHEN act = 'addCart' THEN uid END) AS carted, count(DISTINCT CASE WHEN act = 'order' THEN uid END) AS ordered
FROM users LEFT JOIN acts USING (local_date, uid) GROUP BY local_date
"""

VISITS_SQL = "WITH " + activity_jobs.STARTUP_LAUNCHES_VIEWS + ", " + ACTIONS_VIEWS + r""", steps AS (
    SELECT mid, ts, kafka_partition, kafka_offset, 1 AS launch, NULL::BIGINT AS pgid, ch, vs FROM launches
    UNION ALL
    SELECT mid, ts, kafka_partition, kafka_offset, 0, pgid, NULL, NULL FROM actions WHERE mid <> ''
), gaps AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000, true)::INTEGER AS starts FROM steps
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY mid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM gaps
), found AS (
    SELECT mid, min(ts) AS visit_start, max(ts) AS visit_end, sum(launch)::BIGINT AS launches,
        sum(1 - launch)::BIGINT AS actions, count(DISTINCT pgid) AS pages,
        min({'ts': ts, 'p': kafka_partition, 'o': kafka_offset, 'ch': ch, 'vs': vs}) FILTER (launch = 1) AS first
    FROM numbered GROUP BY mid, visit
)
SELECT mid, visit_start, visit_end, strftime(epoch_ms(visit_start), '%Y-%m-%d') AS log_date, launches, actions, pages,
       first.ch AS ch, first.vs AS vs
FROM found
"""

USERS_AND_ORDERS_PER_CHANNEL_SQL = "WITH " + activity_jobs.STARTUP_LAUNCHES_VIEWS + ", " + order_jobs.ORDER_RECORDS_VIEWS + r""", brought AS (
    SELECT uid, ch FROM (
        SELECT uid, ch, row_number() OVER (PARTITION BY uid ORDER BY ts, kafka_partition, kafka_offset) AS nth
        FROM launches WHERE uid <> '')
    WHERE nth = 1
), bought AS (
    SELECT nullif(user_id, '') AS uid, count(*) AS orders, sum(amount) AS amount FROM valid_orders GROUP BY 1
)
SELECT ch, count(coalesce(b.uid, o.uid)) AS users, count(o.uid) AS buyers, coalesce(sum(orders), 0)::BIGINT AS orders,
       coalesce(round(sum(amount), 2), 0)::DOUBLE AS amount
FROM brought b FULL JOIN bought o ON b.uid = o.uid GROUP BY ch
"""
