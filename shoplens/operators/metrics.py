"""Daily-active and new-device figures.

Every figure here is insensitive to redelivered copies (distinct counts and
minimums), so none needs a de-duplication shuffle of the raw messages.
Distinct counts run as two-level aggregates with map-side partial
aggregation, which keeps a very active device from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import time as ft
from shoplens.operators import activity


def _one_row(day: str, value_col: str, agg_df: DataFrame, date_col: str = "log_date") -> DataFrame:
    """A single (date, value) row from a global aggregate; 0 when empty."""
    return agg_df.select(F.lit(day).alias(date_col),
                         F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias(value_col))


def records_for_day(first_rows: DataFrame, day: str) -> DataFrame:
    """Served daily-active rows of one day.  On a table partitioned by
    log_date the equality prunes to one partition; over freshly computed
    rows Catalyst pushes it below the first-launch aggregate."""
    ft.check_day(day)
    return first_rows.where(F.col("log_date") == F.lit(day))


def dau_total(launches: DataFrame, day: str) -> DataFrame:
    """Exactly one row: (day, distinct devices launched that day)."""
    ft.check_day(day)
    one_day = launches.where(F.col("log_date") == F.lit(day))
    return _one_row(day, "dau", one_day.agg(F.count_distinct("mid").alias("dau")))


def dau_by_hour(launches: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """Devices of one day counted by the hour of their first launch."""
    ft.check_day(day)
    one_day = launches.where(F.col("log_date") == F.lit(day))
    return dau_by_hour_series(one_day, tz)


def dau_by_hour_series(launches: DataFrame, tz: str = "UTC") -> DataFrame:
    """(log_date, log_hour, dau) for every date: devices per first-launch hour.

    Only the time of the first launch matters, so a fixed-width min per
    (log_date, mid) replaces picking whole rows.
    """
    first = activity.first_launch_ts(launches)
    wall = ft.in_zone(ft.utc_wall_clock_from_millis(F.col("ts")), tz)
    return (
        first.withColumn("log_hour", ft.hour_label(wall))
        .groupBy("log_date", "log_hour")
        .agg(F.count(F.lit(1)).alias("dau"))
    )


def dau_daily_series(launches: DataFrame) -> DataFrame:
    """(log_date, dau) for every date with a valid launch."""
    return launches.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def approx_dau_by_day(launches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(log_date, approx_dau): HyperLogLog++ sketch per date.

    Each task keeps one fixed-size sketch per date and only sketches are
    shuffled, so cost does not grow with the number of devices.  Repeats
    of a device never raise the estimate.
    """
    return launches.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd).cast("bigint").alias("approx_dau")
    )


def first_ever_launches(launches: DataFrame, tz: str = "UTC") -> DataFrame:
    """(mid, ts, log_date, log_hour) of each device's earliest launch ever."""
    first = activity.first_seen_ts(launches)
    wall = ft.in_zone(ft.utc_wall_clock_from_millis(F.col("ts")), tz)
    return first.withColumns({"log_date": ft.day_label(wall), "log_hour": ft.hour_label(wall)})


def new_devices_daily_series(launches: DataFrame, tz: str = "UTC") -> DataFrame:
    """(log_date, new_devices): devices whose earliest launch ever is on that date."""
    first = activity.first_seen_ts(launches)
    wall = ft.in_zone(ft.utc_wall_clock_from_millis(F.col("ts")), tz)
    return (
        first.withColumn("log_date", ft.day_label(wall))
        .groupBy("log_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_devices"))
    )


def new_device_total(launches: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """Exactly one row: (day, devices new on that day).  The first date is
    taken over all history before filtering to the day."""
    ft.check_day(day)
    first = activity.first_seen_ts(launches)
    wall = ft.in_zone(ft.utc_wall_clock_from_millis(F.col("ts")), tz)
    on_day = first.where(ft.day_label(wall) == F.lit(day))
    return _one_row(day, "new_devices", on_day.agg(F.count(F.lit(1)).alias("new_devices")))


def late_startup_report(parsed_launches: DataFrame, late_after_hours: int = 26) -> DataFrame:
    """(log_date, launches, late_launches) per date.

    A launch is late when it reached the topic more than ``late_after_hours``
    after it happened.  Messages are reduced to narrow rows before the
    distinct that drops redelivered copies.
    """
    late = F.col("published_at") > F.col("event_time") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    msgs = parsed_launches.select(
        "log_date", "kafka_partition", "kafka_offset", late.alias("is_late")
    ).distinct()
    return msgs.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("launches"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_launches"),
    )


def device_day_totals(launches: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """One row (dau, new_devices) for ``day`` from a single shuffle on mid.

    Per device: was it active on the day, and when was its first launch
    ever.  Both come from one grouped aggregate, then one global sum.
    """
    ft.check_day(day)
    per_device = launches.groupBy("mid").agg(
        F.max(F.col("log_date") == F.lit(day)).alias("active"),
        F.min("ts").alias("first_ts"),
    )
    wall = ft.in_zone(ft.utc_wall_clock_from_millis(F.col("first_ts")), tz)
    return per_device.agg(
        F.coalesce(F.sum(F.when(F.col("active"), 1)), F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce(F.sum(F.when(ft.day_label(wall) == F.lit(day), 1)), F.lit(0))
        .cast("bigint").alias("new_devices"),
    )
