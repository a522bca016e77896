"""Device activity: typed launches, time labels, first launch per day and
the per-day sets of devices already counted.

A device is its ``mid`` compared as exact text: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import json as fj
from shoplens.functions import time as ft

STARTUP_RECORD_COLUMNS = [
    "kafka_partition", "kafka_offset", "value", "log_type", "mid", "uid", "os",
    "appid", "area", "ch", "vs", "ts", "reject_reason",
]

LAUNCH_COLUMNS = [
    "kafka_partition", "kafka_offset", "mid", "uid", "os", "appid", "area", "ch",
    "vs", "ts", "event_time", "log_date", "log_hour", "log_hour_minute",
]

_TEXT_FIELDS = [("type", "log_type"), ("mid", "mid"), ("uid", "uid"), ("os", "os"),
                ("appid", "appid"), ("area", "area"), ("ch", "ch"), ("vs", "vs")]


def parse_startups(messages: DataFrame) -> DataFrame:
    """Type startup messages, flagging unusable ones instead of failing.

    Adds the parsed fields and ``reject_reason``: 'invalid_json' when the
    value is not a JSON object (all fields null), else 'missing_mid' for a
    null or empty mid, else 'bad_ts' when ts is not a JSON integer (or lies
    outside years 1-9999).  Other columns of ``messages`` pass through.
    """
    j = fj.parse_record(F.col("value"), schemas.STARTUP_WIRE)
    parsed = fj.with_parsed(messages, "_j", j)
    bad_json = fj.not_an_object(F.col("_j"))
    # its own generator, so that the checks and time labels below share one conversion
    timed = fj.with_parsed(parsed, "_ts", F.when(~bad_json, fj.json_integer(F.col("_j.ts"))))
    fields = [F.when(~bad_json, F.col(f"_j.{k}")).alias(c) for k, c in _TEXT_FIELDS]
    typed = timed.select("*", *fields, F.col("_ts").alias("ts"), bad_json.alias("_bad_json")).drop("_j", "_ts")
    mid = F.col("mid")
    reason = (
        F.when(F.col("_bad_json"), F.lit("invalid_json"))
        .when(mid.isNull() | (mid == ""), F.lit("missing_mid"))
        .when(F.col("ts").isNull() | ~ft.millis_in_label_range(F.col("ts")), F.lit("bad_ts"))
    )
    return typed.withColumn("reject_reason", reason).drop("_bad_json")


def startup_records(messages: DataFrame) -> DataFrame:
    """Typed startup messages, one row per input row, in output column order."""
    return parse_startups(messages).select(*STARTUP_RECORD_COLUMNS)


def with_time_labels(df: DataFrame, tz: str = "UTC", millis: str = "ts") -> DataFrame:
    """Add ``event_time`` and the local date, hour and hour:minute labels of
    epoch-millisecond column ``millis`` in zone ``tz``.  Nothing is rounded:
    23:59:59.999 stays on its day."""
    wall = ft.in_zone(ft.utc_wall_clock_from_millis(F.col(millis)), tz)
    return df.withColumns({
        "event_time": F.timestamp_millis(F.col(millis)),
        "log_date": ft.day_label(wall),
        "log_hour": ft.hour_label(wall),
        "log_hour_minute": ft.hour_minute_label(wall),
    })


def valid_launches(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Launches with no reject reason, labelled in zone ``tz``.  Columns of
    the parsed frame (such as ``published_at``) pass through."""
    return with_time_labels(parsed.where(F.col("reject_reason").isNull()), tz)


def startup_time_buckets(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """``valid_launches`` projected to the launch output columns."""
    return valid_launches(records, tz).select(*LAUNCH_COLUMNS)


def events_by_type_daily(messages: DataFrame) -> DataFrame:
    """(log_date, evid, events) over distinct messages of the event topic.

    A message counts if it is a JSON object with a usable ts; an event without
    an action counts under a null evid.  Copies are dropped after the parse,
    so the shuffle carries no log text.
    """
    parsed = fj.with_parsed(messages, "_j", fj.parse_record(F.col("value"), schemas.EVENT_WIRE))
    events = parsed.select("kafka_partition", "kafka_offset", F.col("_j.evid").alias("evid"),
                           fj.json_integer(F.col("_j.ts")).alias("ts"))
    dated = with_time_labels(events.where(ft.millis_in_label_range(F.col("ts"))))
    distinct = dated.select("kafka_partition", "kafka_offset", "log_date", "evid").distinct()
    return distinct.groupBy("log_date", "evid").agg(F.count(F.lit(1)).alias("events"))


def _first_launch_struct() -> Column:
    # Earliest ts wins; equal ts fall to the smallest (partition, offset).
    return F.min(F.struct("ts", "kafka_partition", "kafka_offset",
                          "uid", "os", "appid", "area", "ch", "vs"))


def first_startup_per_day(launches: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each device's earliest launch of each day, as a whole row.

    One aggregate grouped by (log_date, mid): partial aggregation runs
    before the shuffle, so a device with a huge share of launches sends at
    most one row per input partition.  Redelivered copies and arrival order
    do not change the result.
    """
    first = launches.groupBy("log_date", "mid").agg(_first_launch_struct().alias("_f"))
    out = first.select(
        "log_date", "mid",
        *[F.col(f"_f.{c}").alias(c) for c in ("uid", "os", "appid", "area", "ch", "vs", "ts")],
    )
    wall = ft.in_zone(ft.utc_wall_clock_from_millis(F.col("ts")), tz)
    return out.withColumns({
        "log_hour": ft.hour_label(wall),
        "log_hour_minute": ft.hour_minute_label(wall),
    }).select(*schemas.FIRST_STARTUP_COLUMNS)


def first_launch_ts(launches: DataFrame) -> DataFrame:
    """(log_date, mid, ts) of each device's first launch of each day.

    A fixed-width min, so it runs as a hash aggregate; enough for any
    result that needs only the time of the first launch.
    """
    return launches.groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))


def first_seen_ts(launches: DataFrame) -> DataFrame:
    """(mid, ts) of each device's earliest launch ever."""
    return launches.groupBy("mid").agg(F.min("ts").alias("ts"))


def unseen_startups(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches whose (log_date, mid) is not in the saved seen sets.

    Matched on the launch's own date.  Repeats of an unseen device all stay.
    A left anti join: Spark broadcasts the seen sets only when their
    measured size is under the broadcast threshold, and AQE splits skewed
    join partitions.
    """
    pairs = seen.select("log_date", "mid")
    return launches.join(pairs, ["log_date", "mid"], "left_anti")


def active_device_set(seen: DataFrame, launches: DataFrame) -> DataFrame:
    """The seen sets with every (log_date, mid) of ``launches`` added."""
    return (
        seen.select("log_date", "mid")
        .unionByName(launches.select("log_date", "mid"))
        .distinct()
    )
