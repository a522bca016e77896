"""Dashboard reports: the day's tiles and today-versus-yesterday hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import time as ft
from shoplens.operators import activity, metrics, orders

# Tile ids and display names of the dashboard's daily totals.
TILES = [
    ("dau", "Active devices"),
    ("new_mid", "New devices"),
    ("totalAmount", "Order amount"),
]


def daily_totals(launches: DataFrame, valid_orders: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """Exactly three rows (id, name, value) for ``day``; zeros, never nulls.

    Active and new devices come from one aggregate grouped by device; the
    order amount from one exact decimal sum.
    """
    devices = metrics.device_day_totals(launches, day, tz)
    amount = orders.order_amount_total(valid_orders, day)
    device_tiles = devices.select(F.explode(F.array(
        F.struct(F.lit(TILES[0][0]).alias("id"), F.lit(TILES[0][1]).alias("name"),
                 F.col("dau").cast("double").alias("value")),
        F.struct(F.lit(TILES[1][0]).alias("id"), F.lit(TILES[1][1]).alias("name"),
                 F.col("new_devices").cast("double").alias("value")),
    )).alias("t")).select("t.*")
    amount_tile = amount.select(F.lit(TILES[2][0]).alias("id"), F.lit(TILES[2][1]).alias("name"),
                                F.col("amount").alias("value"))
    return device_tiles.unionByName(amount_tile)


def dau_hours_vs_yesterday(launches: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """(hour, today, yesterday): devices by first-launch hour for ``day`` and
    the day before.  Both dates are filtered before the first-launch
    aggregate, which Catalyst pushes right behind the parse."""
    ft.check_day(day)
    yesterday = ft.day_before(day)
    d = F.col("log_date")
    two_days = launches.where((d == F.lit(day)) | (d == yesterday))
    hourly = metrics.dau_by_hour_series(two_days, tz)
    return orders.hours_vs_day_before(hourly, day, "log_date", "log_hour", F.col("dau"))


def date_spine(spark, first_day: str, last_day: str) -> DataFrame:
    """One row per calendar day from ``first_day`` to ``last_day`` inclusive.
    Its size is fixed by the two parameters, not by the data."""
    ft.check_day_range(first_day, last_day)
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("d")
    ).select(F.date_format("d", "yyyy-MM-dd").alias("report_date"))


def daily_reports_backfill(spark, launches: DataFrame, valid_orders: DataFrame,
                           first_day: str, last_day: str) -> DataFrame:
    """Three tiles per calendar day of the range, zeros for empty days.
    Days are those the launches are labelled with (see ``valid_launches``).

    Per-date figures are computed once for all dates and joined to the date
    spine; nothing loops over days.  Active and new devices come from one
    pass over the launches: the first launch of each device-day, then each
    device's earliest launch across its days (a window by device over
    device-day rows, so a busy device adds one row per day, not per launch).
    A day's devices are its device-day rows; its new devices are the rows
    holding their device's earliest launch.
    """
    spine = date_spine(spark, first_day, last_day)
    device_days = activity.first_launch_ts(launches)
    earliest = F.min("ts").over(Window.partitionBy("mid"))
    devices = device_days.withColumn("first_ts", earliest).groupBy(
        F.col("log_date").alias("report_date")
    ).agg(
        F.count(F.lit(1)).alias("dau"),
        F.count(F.when(F.col("ts") == F.col("first_ts"), 1)).alias("new_devices"),
    )
    amount = orders.order_amount_daily_series(
        valid_orders.where(F.col("create_date").between(first_day, last_day))
    ).select(F.col("create_date").alias("report_date"), "amount")
    joined = spine.join(devices, "report_date", "left").join(amount, "report_date", "left")
    tiles = F.array(
        F.struct(F.lit(TILES[0][0]).alias("id"), F.lit(TILES[0][1]).alias("name"),
                 F.coalesce(F.col("dau"), F.lit(0)).cast("double").alias("value")),
        F.struct(F.lit(TILES[1][0]).alias("id"), F.lit(TILES[1][1]).alias("name"),
                 F.coalesce(F.col("new_devices"), F.lit(0)).cast("double").alias("value")),
        F.struct(F.lit(TILES[2][0]).alias("id"), F.lit(TILES[2][1]).alias("name"),
                 F.coalesce(F.col("amount"), F.lit(0.0)).alias("value")),
    )
    return joined.select("report_date", F.explode(tiles).alias("t")).select("report_date", "t.*")


def new_device_hours_vs_yesterday(launches: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """(hour, today, yesterday): devices new on ``day`` and on the day before,
    by the hour of their first launch ever.  First launches are taken over
    all history before the two days are picked."""
    ft.check_day(day)
    first = metrics.first_ever_launches(launches, tz)
    return orders.hours_vs_day_before(first, day, "log_date", "log_hour", F.lit(1).cast("bigint"))


def order_count_hours_vs_yesterday(valid_orders: DataFrame, day: str) -> DataFrame:
    """(hour, today, yesterday): order messages per creation hour for ``day``
    beside the day before; a redelivered copy counts once."""
    ft.check_day(day)
    yesterday = ft.day_before(day)
    d = F.col("create_date")
    two_days = valid_orders.where((d == F.lit(day)) | (d == yesterday))
    msgs = orders.distinct_order_messages(two_days, "create_date", "create_hour")
    return orders.hours_vs_day_before(msgs, day, "create_date", "create_hour", F.lit(1).cast("bigint"))


# Ids of the hourly today-against-yesterday charts, matched ignoring case:
# active devices, new devices, order amount and order count.
HOURLY_CHARTS = {
    "dau": "launches",
    "new_mid": "launches",
    "totalamount": "orders",
    "ordercount": "orders",
}


def hourly_chart_input(metric: str) -> str:
    """'launches' or 'orders': the input the chart ``metric`` is built from.
    An unknown id raises ValueError."""
    key = metric.lower() if isinstance(metric, str) else None
    if key not in HOURLY_CHARTS:
        raise ValueError(f"unknown chart id {metric!r}; expected one of "
                         "'dau', 'new_mid', 'totalAmount', 'orderCount'")
    return HOURLY_CHARTS[key]


def hours_vs_yesterday(metric: str, rows: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """(hour, today, yesterday) of the chart named ``metric`` for ``day``.

    ``rows`` are valid launches for 'dau' and 'new_mid', valid orders for
    'totalAmount' and 'orderCount' (see ``hourly_chart_input``).
    """
    hourly_chart_input(metric)
    ft.check_day(day)
    key = metric.lower()
    if key == "dau":
        return dau_hours_vs_yesterday(rows, day, tz)
    if key == "new_mid":
        return new_device_hours_vs_yesterday(rows, day, tz)
    if key == "totalamount":
        return orders.amount_hours_vs_yesterday(rows, day)
    return order_count_hours_vs_yesterday(rows, day)


# -- JSON renderings for the dashboard -------------------------------------------------
#
# The dashboard answers with JSON text.  Both renderings gather a report that
# is bounded by its shape (three tiles, at most 24 hours) into one row.

def tiles_json(tiles: DataFrame) -> DataFrame:
    """One row, column ``json``: the (id, name, value) tiles as a JSON array
    of objects in dashboard order (active devices, new devices, amount)."""
    order = F.array(*[F.lit(tile_id) for tile_id, _ in TILES])
    ranked = tiles.select(F.struct(F.array_position(order, F.col("id")).alias("pos"),
                                   "id", "name", "value").alias("t"))
    gathered = ranked.agg(F.sort_array(F.collect_list("t")).alias("ts"))
    return gathered.select(F.to_json(F.transform(
        "ts", lambda t: F.struct(t["id"].alias("id"), t["name"].alias("name"), t["value"].alias("value"))
    )).alias("json"))


def hours_json(hours: DataFrame) -> DataFrame:
    """One row, column ``json``: ``{"today": {hour: value}, "yesterday":
    {hour: value}}`` from (hour, today, yesterday) rows.  An hour appears on
    a side only when that day has a value for it."""
    def side(col: str):
        entries = F.filter(F.collect_list(F.struct(F.col("hour"), F.col(col))),
                           lambda e: e[col].isNotNull())
        return F.map_from_entries(F.array_sort(entries)).alias(col)
    gathered = hours.agg(side("today"), side("yesterday"))
    return gathered.select(F.to_json(F.struct("today", "yesterday")).alias("json"))
