"""Collector ingest: captured HTTP requests become stamped, routed and
type-tagged logs, or are rejected with a reason.

Every request is either routed to a topic or rejected; nothing is dropped
silently.  Requests repeated by a capture replay share their request_id
and are exact copies, so one distinct over the request columns removes
them before any parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json as fj
from shoplens.functions import text as ftx
from shoplens.functions import time as ft

STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"

INGEST_COLUMNS = ["request_id", "received_at", "value", "topic", "log_type", "log_date",
                  "reject_reason"]
STORED_COLUMNS = [*INGEST_COLUMNS, "body"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "received_at", "body").distinct()


def _log_text() -> Column:
    return ftx.percent_decode(ftx.form_field_raw(F.col("body"), "log"))


def request_logs(requests: DataFrame) -> DataFrame:
    """(request_id, received_at, log): the URL-decoded value of the first
    form field named exactly 'log'; null without one, '' when it is empty."""
    return requests.select("request_id", "received_at", _log_text().alias("log"))


def ingest(requests: DataFrame) -> DataFrame:
    """Stamp, route and tag each request's log, or give a reject reason.

    ``value`` is the log object with ``ts`` set to the receive time in epoch
    milliseconds (a client ts is replaced); every other key keeps its value.
    ``topic`` is app_startup when key ``type`` is exactly the string
    'startup', else app_event.  Columns: request_id, received_at, value,
    topic, log_type, log_date (UTC date of received_at), reject_reason
    ('no_log' or 'invalid_json'), plus ``log`` (the decoded text),
    ``is_object`` and the ``body`` of rejected requests.
    """
    fj.allow_repeated_keys(requests.sparkSession)
    logs = requests.select("request_id", "received_at", "body", _log_text().alias("log"))
    with_obj = fj.with_parsed(logs, "_obj", fj.parse_open_object(F.col("log")))
    is_object = F.col("_obj").isNotNull()
    is_startup = F.coalesce(fj.string_member(F.col("_obj"), "type") == F.lit("startup"), F.lit(False))
    stamped = fj.with_member_first(
        F.col("_obj"), "ts", F.unix_millis(F.col("received_at")).cast("string")
    )
    return with_obj.select(
        "request_id", "received_at", "log",
        is_object.alias("is_object"),
        F.when(is_object, stamped).alias("value"),
        F.when(is_object, F.when(is_startup, F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC)))
        .alias("topic"),
        F.when(is_object, F.when(is_startup, F.lit("startup")).otherwise(F.lit("event")))
        .alias("log_type"),
        ft.utc_day_of(F.col("received_at")).alias("log_date"),
        F.when(F.col("log").isNull(), F.lit("no_log"))
        .when(~is_object, F.lit("invalid_json"))
        .alias("reject_reason"),
        F.when(is_startup, F.lit("startup")).otherwise(F.lit("event")).alias("line_type"),
        F.when(~is_object, F.col("body")).alias("body"),
    )


def log_ingest(requests: DataFrame) -> DataFrame:
    """``ingest`` over distinct requests, in output column order."""
    return ingest(distinct_requests(requests)).select(*INGEST_COLUMNS)


def tag_log_type(ingested: DataFrame) -> DataFrame:
    """Every request with a log, tagged startup or event; invalid JSON and
    logs without a type are events.  The text is left alone."""
    return ingested.where(F.col("log").isNotNull()).select(
        "request_id", "log", F.col("line_type").alias("log_type")
    )


def log_reject_report(ingested: DataFrame) -> DataFrame:
    """(log_date, reject_reason, rejected) over distinct requests."""
    return (
        ingested.where(F.col("reject_reason").isNotNull())
        .groupBy("log_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
