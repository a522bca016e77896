"""Visits: launches and actions of a device that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import time as ft

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]


def visits(launches: DataFrame, actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a longest run of a device's messages, each at most
    ``gap_minutes`` after the one before.

    Messages of one device within the same stretch of ``gap_minutes`` always
    belong together, so they are first added up per stretch and page, before
    and without any sorting.  Only these sums, whose number depends on the time
    covered and not on the number of messages, are put in order to find the
    gaps; a device with a third of all messages is spread like any other.
    Copies of a message count once.
    """
    gap = gap_minutes * 60_000
    none = F.lit(None)
    started = launches.select(*MESSAGE_KEY, "mid", "ts", none.cast("long").alias("pgid"), "ch", "vs",
                              F.lit(1).alias("launch")).distinct()
    acted = actions.select(*MESSAGE_KEY, "mid", "ts", "pgid", none.cast("string").alias("ch"),
                           none.cast("string").alias("vs"), F.lit(0).alias("launch")).distinct()
    stretch = F.col("ts") - F.pmod("ts", F.lit(gap))
    first = F.min(F.when(F.col("launch") == 1, F.struct("ts", *MESSAGE_KEY, "ch", "vs")))
    sums = started.unionByName(acted).groupBy("mid", stretch.alias("stretch"), "pgid").agg(
        F.min("ts").alias("since"), F.max("ts").alias("until"), F.sum("launch").alias("launches"),
        F.sum(1 - F.col("launch")).alias("actions"), first.alias("first"))

    order = Window.partitionBy("mid").orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("since") - before > gap), F.col("since"))
    placed = sums.withColumn("starts", starts).withColumn(
        "visit_start", F.max("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # rows of one page again, so that counting rows counts pages
    pages = placed.groupBy("mid", "visit_start", "pgid").agg(
        F.max("until").alias("until"), F.sum("launches").alias("launches"), F.sum("actions").alias("actions"),
        F.min("first").alias("first"))
    found = pages.groupBy("mid", "visit_start").agg(
        F.max("until").alias("visit_end"), F.sum("launches").alias("launches"), F.sum("actions").alias("actions"),
        F.count("pgid").alias("pages"), F.min("first").alias("first"))
    day = ft.day_label(ft.utc_wall_clock_from_millis(F.col("visit_start")))
    return found.select("mid", "visit_start", "visit_end", day.alias("log_date"), "launches", "actions", "pages",
                        "first.ch", "first.vs")
