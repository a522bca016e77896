"""Daily-active jobs over the startup topic and the saved seen sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import activity, metrics
from shoplens.plans import DEFAULT_DAY
from shoplens.sources import sinks, tables
from shoplens.workspace import new_run_dir, reused

STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"


def startup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the startup topic, copies included."""
    return tables.topic_messages(tables.read_table(spark, data_dir, "app_log_messages"), STARTUP_TOPIC)


def parsed_startups(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    msgs = startup_messages(spark, data_dir)
    if distinct:
        msgs = tables.distinct_messages(msgs)
    return activity.parse_startups(msgs)


def typed_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed startup messages narrowed to what the rebuild writes: the typed
    fields of every message, and the raw text only of rejected ones."""
    parsed = parsed_startups(spark, data_dir)
    rejected = F.col("reject_reason").isNotNull()
    return parsed.select(
        "topic", "kafka_partition", "kafka_offset", "published_at",
        F.when(rejected, F.col("value")).alias("value"),
        "mid", "uid", "os", "appid", "area", "ch", "vs", "ts", "reject_reason",
    )


def launches(spark: SparkSession, data_dir: str, tz: str = "UTC", distinct: bool = False) -> DataFrame:
    """Valid launches labelled in zone ``tz``.  Copies are kept unless
    ``distinct``: minimums and distinct counts do not need them removed."""
    return activity.valid_launches(parsed_startups(spark, data_dir, distinct), tz)


def startup_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed startup messages with reject reasons, one row per message.

    Written to ``out_dir/records`` and read back; ``out_dir/quarantine`` keeps
    the rejected messages with their text."""
    out_dir = out_dir or new_run_dir(spark, "startup-records")
    parsed = parsed_startups(spark, data_dir, distinct=True)
    return sinks.write_records(parsed, out_dir).select(*activity.STARTUP_RECORD_COLUMNS)


def startup_time_buckets(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Valid launches with instant, date, hour and hour:minute labels, one
    per message.  Copies are dropped after parsing, on the output columns,
    so the shuffle carries no raw JSON."""
    return activity.startup_time_buckets(parsed_startups(spark, data_dir), tz).distinct()


def first_startup_per_day(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Each device's earliest launch of each day: the daily-active table."""
    return activity.first_startup_per_day(launches(spark, data_dir, tz), tz)


def records_for_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Daily-active rows of one day."""
    return metrics.records_for_day(first_startup_per_day(spark, data_dir), day)


def unseen_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch messages whose device is not yet in the seen set of their date."""
    seen = tables.read_table(spark, data_dir, "device_day_seen")
    columns = ["kafka_partition", "kafka_offset", "log_date", "mid", "ts", "log_hour"]
    one_per_message = launches(spark, data_dir).select(*columns).distinct()
    return activity.unseen_startups(one_per_message, seen).select(*columns)


def active_device_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved seen sets plus every device-day launched; written partitioned by
    log_date for the next run, and returned as written."""
    out_dir = out_dir or new_run_dir(spark, "seen-sets")
    seen = tables.read_table(spark, data_dir, "device_day_seen")
    updated = activity.active_device_set(seen, launches(spark, data_dir))
    sinks.overwrite_partitions(updated, out_dir, ["log_date"], cluster_by=["log_date", "mid"])
    return sinks.read_served(spark, out_dir, schemas.DEVICE_DAY_SEEN).select("log_date", "mid")


def events_by_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event messages per day and action, late ones on the day of their ts."""
    messages = tables.topic_messages(tables.read_table(spark, data_dir, "app_log_messages"), EVENT_TOPIC)
    return activity.events_by_type_daily(messages)


def dau_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return metrics.dau_total(launches(spark, data_dir), day)


def dau_by_hour(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return metrics.dau_by_hour(launches(spark, data_dir), day)


def new_device_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return metrics.new_device_total(launches(spark, data_dir), day)


def late_startup_report(spark: SparkSession, data_dir: str, late_after_hours: int = 26) -> DataFrame:
    return metrics.late_startup_report(launches(spark, data_dir), late_after_hours)


def dau_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dau_daily_series(launches(spark, data_dir))


def dau_by_hour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dau_by_hour_series(launches(spark, data_dir))


def new_devices_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.new_devices_daily_series(launches(spark, data_dir))


def dau_local_zone(spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Distinct active devices per local calendar day of the shop's zone."""
    return metrics.dau_daily_series(launches(spark, data_dir, tz))


def approx_dau_by_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    return metrics.approx_dau_by_day(launches(spark, data_dir), rsd)


def daily_active_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       tz: str = "UTC") -> DataFrame:
    """Rebuild the daily-active table from the whole startup history.

    Writes ``out_dir/table`` partitioned by log_date, replacing only the
    dates present in the input, and ``out_dir/quarantine`` with rejected
    messages.  Returns the table read back.  The topic is parsed once: both
    writes read the typed rows kept on executor disks.
    """
    out_dir = out_dir or new_run_dir(spark, "daily-active")
    with reused(typed_startups(spark, data_dir)) as typed:
        first = activity.first_startup_per_day(activity.valid_launches(typed, tz), tz)
        sinks.overwrite_partitions(first, f"{out_dir}/table", ["log_date"],
                                   cluster_by=["log_date", "mid"])
        rejected = tables.distinct_messages(
            typed.where(F.col("reject_reason").isNotNull()),
            tables.MESSAGE_COLUMNS + ["reject_reason"],
        )
        sinks.write_message_quarantine(rejected, f"{out_dir}/quarantine")
    return sinks.read_served(spark, f"{out_dir}/table", schemas.FIRST_STARTUP) \
        .select(*schemas.FIRST_STARTUP_COLUMNS)


def write_new_devices(spark: SparkSession, daily_active_dir: str, target: str) -> None:
    """From the daily-active table, write every device under the date of its
    first launch ever, so that a day's new devices are one partition.

    The whole table is replaced: a launch that arrives late can move a device
    to an earlier date, also out of a date without other new devices.
    """
    served = sinks.read_served(spark, daily_active_dir, schemas.FIRST_STARTUP)
    first = served.groupBy("mid").agg(F.min("log_date").alias("first_date"))
    sinks.clustered(first, ["first_date", "mid"]).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("first_date").parquet(target)


def daily_active_resume(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        tz: str = "UTC") -> DataFrame:
    """Resume daily-active recording after a stop.

    Loads the saved seen sets first, emits each device-day not in them with
    its earliest launch, appends those rows to ``out_dir/table`` and writes
    the grown seen sets to ``out_dir/seen``.  Returns the table read back:
    the emitted rows.  Pairs already in ``out_dir/table`` count as seen, so
    a retried run appends nothing twice.
    """
    out_dir = out_dir or new_run_dir(spark, "daily-active-resume")
    seen = tables.read_table(spark, data_dir, "device_day_seen").select("log_date", "mid")
    recorded = sinks.read_served_if_present(spark, f"{out_dir}/table", schemas.FIRST_STARTUP)
    if recorded is not None:
        seen = seen.unionByName(recorded.select("log_date", "mid"))
    first = activity.first_startup_per_day(launches(spark, data_dir, tz), tz)
    emitted = activity.unseen_startups(first, seen).select(*schemas.FIRST_STARTUP_COLUMNS)
    sinks.append_table(emitted, f"{out_dir}/table", ["log_date"], cluster_by=["log_date", "mid"])
    served = sinks.read_served(spark, f"{out_dir}/table", schemas.FIRST_STARTUP)
    grown = activity.active_device_set(seen, served)
    sinks.overwrite_partitions(grown, f"{out_dir}/seen", ["log_date"], cluster_by=["log_date", "mid"])
    return served.select(*schemas.FIRST_STARTUP_COLUMNS)


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their names.  Used to check the jobs.

EVENTS_PER_DAY_AND_ACTION_SQL = """
WITH messages AS (
    SELECT DISTINCT kafka_partition, kafka_offset, value FROM app_log_messages WHERE topic = 'app_event'
), events AS (
    SELECT try(json_extract_string(value, '$.evid')) AS evid,
        CASE WHEN try(json_type(value, '$.ts')) IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(value, '$.ts') AS BIGINT) END AS ts
    FROM messages WHERE coalesce(try(json_type(value)) = 'OBJECT', false)
)
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, evid, count(*) AS events
FROM events WHERE ts BETWEEN -62135596800000 AND 253402300799999 GROUP BY log_date, evid
"""

# Typed startup messages (one per distinct message) and valid launches.
STARTUP_LAUNCHES_VIEWS = r"""
msgs AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, value, published_at
    FROM app_log_messages WHERE topic = 'app_startup'
), obj AS (
    SELECT *, coalesce(try(json_type(value)) = 'OBJECT', false) AS is_obj FROM msgs
), typed AS (
    SELECT kafka_partition, kafka_offset, value, published_at, is_obj,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.type')) END AS log_type,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.mid')) END AS mid,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.uid')) END AS uid,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.os')) END AS os,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.appid')) END AS appid,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.area')) END AS area,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.ch')) END AS ch,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.vs')) END AS vs,
        CASE WHEN is_obj AND try(json_type(value, '$.ts')) IN ('UBIGINT', 'BIGINT')
             THEN try_cast(json_extract_string(value, '$.ts') AS BIGINT) END AS ts
    FROM obj
), records AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 'invalid_json'
             WHEN mid IS NULL OR mid = '' THEN 'missing_mid'
             WHEN ts IS NULL OR ts NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'bad_ts'
        END AS reject_reason
    FROM typed
), launches AS (
    SELECT kafka_partition, kafka_offset, mid, uid, os, appid, area, ch, vs, ts, published_at,
        epoch_ms(ts) AT TIME ZONE 'UTC' AS event_time,
        strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date,
        strftime(epoch_ms(ts), '%H') AS log_hour,
        strftime(epoch_ms(ts), '%H:%M') AS log_hour_minute
    FROM records WHERE reject_reason IS NULL
), first_rows AS (
    SELECT log_date, mid, uid, os, appid, area, ch, vs, ts, log_hour, log_hour_minute
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY log_date, mid ORDER BY ts, kafka_partition, kafka_offset) AS rn
        FROM launches)
    WHERE rn = 1
), first_ever AS (
    SELECT mid, strftime(epoch_ms(min(ts)), '%Y-%m-%d') AS log_date FROM launches GROUP BY mid
)
"""
STARTUP_LAUNCHES_CTE = "WITH " + STARTUP_LAUNCHES_VIEWS

STARTUP_RECORDS_SQL = STARTUP_LAUNCHES_CTE + """
SELECT kafka_partition, kafka_offset, value, log_type, mid, uid, os, appid, area, ch, vs, ts,
       reject_reason
FROM records
"""

STARTUP_TIME_BUCKETS_SQL = STARTUP_LAUNCHES_CTE + """
SELECT kafka_partition, kafka_offset, mid, uid, os, appid, area, ch, vs, ts, event_time,
       log_date, log_hour, log_hour_minute
FROM launches
"""

FIRST_STARTUP_PER_DAY_SQL = STARTUP_LAUNCHES_CTE + "SELECT * FROM first_rows"

FIRST_STARTUPS_ON_DAY_SQL = STARTUP_LAUNCHES_CTE + \
    "SELECT * FROM first_rows WHERE log_date = '2024-03-01'"

UNSEEN_STARTUPS_SQL = STARTUP_LAUNCHES_CTE + """
SELECT kafka_partition, kafka_offset, log_date, mid, ts, log_hour
FROM launches l
WHERE NOT EXISTS (SELECT 1 FROM device_day_seen s WHERE s.log_date = l.log_date AND s.mid = l.mid)
"""

ACTIVE_DEVICE_SET_SQL = STARTUP_LAUNCHES_CTE + """
SELECT DISTINCT log_date, mid FROM (
    SELECT log_date, mid FROM device_day_seen UNION ALL SELECT log_date, mid FROM launches)
"""

DEVICES_ON_DAY_SQL = STARTUP_LAUNCHES_CTE + """
SELECT '2024-03-01' AS log_date, count(DISTINCT mid) AS dau
FROM launches WHERE log_date = '2024-03-01'
"""

FIRST_LAUNCH_HOURS_ON_DAY_SQL = STARTUP_LAUNCHES_CTE + """
SELECT log_date, log_hour, count(*) AS dau
FROM first_rows WHERE log_date = '2024-03-01' GROUP BY log_date, log_hour
"""

NEW_DEVICES_ON_DAY_SQL = STARTUP_LAUNCHES_CTE + """
SELECT '2024-03-01' AS log_date, count(*) FILTER (WHERE log_date = '2024-03-01') AS new_devices
FROM first_ever
"""

LATE_LAUNCHES_PER_DAY_SQL = STARTUP_LAUNCHES_CTE + """
SELECT log_date, count(*) AS launches,
       count(*) FILTER (WHERE published_at > event_time + INTERVAL 26 HOUR) AS late_launches
FROM launches GROUP BY log_date
"""

DEVICES_PER_DAY_SQL = STARTUP_LAUNCHES_CTE + """
SELECT log_date, count(DISTINCT mid) AS dau FROM launches GROUP BY log_date
"""

FIRST_LAUNCH_HOURS_PER_DAY_SQL = STARTUP_LAUNCHES_CTE + """
SELECT log_date, log_hour, count(*) AS dau FROM first_rows GROUP BY log_date, log_hour
"""

NEW_DEVICES_PER_DAY_SQL = STARTUP_LAUNCHES_CTE + """
SELECT log_date, count(*) AS new_devices FROM first_ever GROUP BY log_date
"""

DEVICES_PER_SHANGHAI_DAY_SQL = STARTUP_LAUNCHES_CTE + """
SELECT strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d') AS log_date,
       count(DISTINCT mid) AS dau
FROM launches GROUP BY 1
"""

UNRECORDED_FIRST_STARTUPS_SQL = STARTUP_LAUNCHES_CTE + """
SELECT * FROM first_rows f
WHERE NOT EXISTS (SELECT 1 FROM device_day_seen s WHERE s.log_date = f.log_date AND s.mid = f.mid)
"""

STARTUP_FILTER_TOTALS_SQL = STARTUP_LAUNCHES_CTE + """
SELECT (SELECT count(*) FROM launches) AS rows_in,
       (SELECT count(*) FROM first_rows) AS rows_out,
       0::BIGINT AS rows_late
"""
