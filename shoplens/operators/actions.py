"""In-app actions from the event topic, and the launch that each one followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import json as fj
from shoplens.functions import time as ft

# A device's messages are ordered within spans of this many milliseconds, so
# that one very active device is spread over many tasks.
SPAN = 3_600_000

_TEXT = [("type", "log_type"), ("mid", "mid"), ("uid", "uid"), ("os", "os"), ("appid", "appid"),
         ("area", "area"), ("evid", "evid")]
_INTEGERS = ["pgid", "npgid", "itemid", "ts"]


def parse_actions(messages: DataFrame) -> DataFrame:
    """Type event messages.  ``reject_reason`` is 'invalid_json', or 'bad_ts'
    without a ts that can be dated; a missing device does not reject an action.
    Other columns of ``messages`` pass through."""
    parsed = fj.with_parsed(messages, "_j", fj.parse_record(F.col("value"), schemas.ACTION_WIRE))
    typed = parsed.select(
        "*", *(F.col(f"_j.{key}").alias(column) for key, column in _TEXT),
        *(fj.json_integer(F.col(f"_j.{key}")).alias(key) for key in _INTEGERS),
        fj.not_an_object(F.col("_j")).alias("_bad")).drop("_j")
    dated = F.coalesce(ft.millis_in_label_range(F.col("ts")), F.lit(False))
    return typed.withColumn("reject_reason", F.when(F.col("_bad"), "invalid_json").when(~dated, "bad_ts")).drop("_bad")


def with_last_launch(actions: DataFrame, launches: DataFrame) -> DataFrame:
    """``actions`` with ``launch_ts, ch`` and ``vs`` of the launch each followed.

    That is the device's launch with the greatest ts not above the action's; of
    equal ones, the first by position.  All three are null without one.

    Launches and actions of a device are sorted together and the last launch is
    carried forward, which needs no join on a range.  Sorting runs within spans
    of an hour; a span starts with the launch carried over from earlier ones,
    which comes from one row per device and span.
    """
    span = F.expr(f"ts div {SPAN}").alias("span")
    known = F.coalesce(F.col("mid") != "", F.lit(False))
    launch = F.struct("ts", (-F.col("kafka_partition")).alias("p"), (-F.col("kafka_offset")).alias("o"), "ch", "vs")
    none = F.lit(None).cast("struct<ts:bigint,p:int,o:bigint,ch:string,vs:string>")
    row = F.struct(*actions.columns)

    started = launches.select("mid", span, launch.alias("launch"))
    acted = actions.where(known).select("mid", span, none.alias("launch"))
    earlier = Window.partitionBy("mid").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (started.unionByName(acted).groupBy("mid", "span").agg(F.max("launch").alias("latest"))
               .select("mid", "span", F.last("latest", ignorenulls=True).over(earlier).alias("launch"))
               .where("launch is not null"))

    events = started.unionByName(carried).select("mid", "span", "launch.ts", "launch", F.lit(None).alias("action")) \
        .unionByName(actions.where(known).select("mid", span, "ts", none.alias("launch"), row.alias("action")))
    # of launches at the same time, the first by position comes last and so counts
    order = [F.col("ts"), F.col("action").isNotNull(), F.col("launch.p"), F.col("launch.o")]
    so_far = Window.partitionBy("mid", "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    followed = events.withColumn("launch", F.last("launch", ignorenulls=True).over(so_far)).where("action is not null")
    unknown = actions.where(~known).select(none.alias("launch"), row.alias("action"))
    return followed.select("launch", "action").unionByName(unknown).select(
        "action.*", F.col("launch.ts").alias("launch_ts"), "launch.ch", "launch.vs")
