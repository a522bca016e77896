"""Hand-made launch sequences for the daily-active figures."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from shoplens.operators import activity, metrics, reports
from shoplens.plans import activity as activity_jobs
from shoplens.sources import tables


def _ms(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


def _msg(offset, mid, when, partition=0, published=None, **extra):
    """A startup message; ``when`` is an ISO time, or a raw ts value (a digit
    string stays a quoted JSON string)."""
    is_time = isinstance(when, str) and not when.isdigit()
    body = {"type": "startup", "mid": mid, "uid": "u", "os": "ios", "appid": "shop",
            "area": "a", "ch": "c", "vs": "1", "ts": _ms(when) if is_time else when}
    body.update(extra)
    pub = datetime.fromisoformat(published or (when if is_time else "2024-01-05T00:00:00"))
    return ("app_startup", partition, offset, None, json.dumps(body), pub.replace(tzinfo=timezone.utc))


# Launches of made-up devices m1..m4 around midnight in UTC and in UTC+8.
CASE = [
    _msg(1, "m1", "2024-01-01T10:00:00"),
    _msg(2, "m1", "2024-01-01T10:00:02"),
    _msg(3, "m2", "2024-01-01T10:00:03"),
    _msg(4, "m1", "2024-01-01T23:00:00"),
    _msg(5, "m2", "2024-01-01T23:59:59"),
    _msg(6, "m3", "2024-01-01T23:59:59"),
    _msg(7, "m1", "2024-01-02T00:00:06"),
    _msg(8, "m4", "2024-01-02T16:00:00"),
]


def launches(spark, rows, tz="UTC"):
    from shoplens import schemas
    df = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)
    return activity.valid_launches(activity.parse_startups(df), tz)


def _collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_utc_days(spark):
    ls = launches(spark, CASE)
    assert _collect(metrics.dau_daily_series(ls), "log_date", "dau") == [
        ("2024-01-01", 3), ("2024-01-02", 2)]
    assert _collect(metrics.dau_by_hour_series(ls), "log_date", "log_hour", "dau") == [
        ("2024-01-01", "10", 2), ("2024-01-01", "23", 1), ("2024-01-02", "00", 1), ("2024-01-02", "16", 1)]
    assert _collect(metrics.new_devices_daily_series(ls), "log_date", "new_devices") == [
        ("2024-01-01", 3), ("2024-01-02", 1)]


def test_shanghai_days(spark):
    ls = launches(spark, CASE, "Asia/Shanghai")
    assert _collect(metrics.dau_daily_series(ls), "log_date", "dau") == [
        ("2024-01-01", 2), ("2024-01-02", 3), ("2024-01-03", 1)]


def test_results_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ls = launches(spark, CASE)
        assert _collect(metrics.dau_daily_series(ls), "log_date", "dau") == [
            ("2024-01-01", 3), ("2024-01-02", 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_first_launch_ties_and_order(spark):
    rows = [
        _msg(9, "m1", "2024-01-01T08:00:00", partition=1, vs="late-offset"),
        _msg(3, "m1", "2024-01-01T08:00:00", partition=1, vs="early-offset"),
        _msg(1, "m1", "2024-01-01T09:00:00", partition=0, vs="later-time"),
        _msg(3, "m1", "2024-01-01T08:00:00", partition=1, vs="early-offset"),  # redelivered copy
    ]
    first = activity.first_startup_per_day(launches(spark, rows)).collect()
    assert [(r["mid"], r["vs"], r["log_hour_minute"]) for r in first] == [("m1", "early-offset", "08:00")]
    reversed_first = activity.first_startup_per_day(launches(spark, rows[::-1])).collect()
    assert reversed_first == first


def test_rejects_and_exact_mid(spark):
    from shoplens import schemas
    # made-up messages: odd device ids, bad times and truncated JSON
    rows = [
        _msg(1, "m1", "2024-01-01T08:00:00"),
        _msg(2, " m1", "2024-01-01T08:00:00"),
        _msg(3, "M1", "2024-01-01T08:00:00"),
        _msg(4, "", "2024-01-01T08:00:00"),
        _msg(5, "m5", "1704096000000"),
        ("app_startup", 0, 6, None, '{"type":"startup","mid":"m6"', datetime(2024, 1, 1, tzinfo=timezone.utc)),
        ("app_startup", 0, 7, None, None, datetime(2024, 1, 1, tzinfo=timezone.utc)),
        _msg(8, None, "2024-01-01T08:00:00"),
        _msg(9, "m9", 1.5),
    ]
    df = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)
    recs = {r["kafka_offset"]: r["reject_reason"] for r in activity.startup_records(df).collect()}
    assert recs == {1: None, 2: None, 3: None, 4: "missing_mid", 5: "bad_ts", 6: "invalid_json",
                    7: "invalid_json", 8: "missing_mid", 9: "bad_ts"}
    assert metrics.dau_total(activity.valid_launches(activity.parse_startups(df)), "2024-01-01") \
        .collect()[0]["dau"] == 3


def test_empty_day_gives_zero_and_leap_yesterday(spark):
    ls = launches(spark, [_msg(1, "m1", "2024-02-29T05:00:00"), _msg(2, "m2", "2024-03-01T06:00:00")])
    assert metrics.dau_total(ls, "2024-03-05").collect()[0].asDict() == {"log_date": "2024-03-05", "dau": 0}
    assert metrics.new_device_total(ls, "2024-03-05").collect()[0]["new_devices"] == 0
    hours = _collect(reports.dau_hours_vs_yesterday(ls, "2024-03-01"), "hour", "today", "yesterday")
    assert hours == [("05", None, 1), ("06", 1, None)]


def test_seen_sets_filter_and_grow(spark):
    ls = launches(spark, CASE)
    seen = spark.createDataFrame([("2024-01-01", "m1"), ("2024-01-01", "M2")], "log_date string, mid string")
    kept = activity.unseen_startups(ls, seen)
    assert _collect(kept, "kafka_offset") == [(3,), (5,), (6,), (7,), (8,)]
    grown = activity.active_device_set(seen, ls)
    assert len(grown.collect()) == 2 + 4
    assert activity.active_device_set(grown, ls).count() == grown.count()


def test_distinct_messages_drop_copies_only(spark):
    from shoplens import schemas
    rows = CASE + [CASE[0], CASE[0]]
    df = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)
    assert tables.distinct_messages(df).count() == len(CASE)


@pytest.mark.parametrize("day,expected", [("2024-01-01", (3.0, 3.0)), ("2024-01-02", (2.0, 1.0))])
def test_daily_totals_tiles(spark, day, expected):
    from shoplens import schemas
    from shoplens.operators import orders
    ls = launches(spark, CASE)
    no_orders = orders.valid_orders(orders.type_orders(spark.createDataFrame([], schemas.TOPIC_MESSAGES)))
    tiles = {r["id"]: r["value"] for r in reports.daily_totals(ls, no_orders, day).collect()}
    assert tiles == {"dau": expected[0], "new_mid": expected[1], "totalAmount": 0.0}


def test_resume_retried_appends_nothing_twice(spark, sf001, tmp_path):
    out = str(tmp_path / "resume")
    first = sorted(tuple(r) for r in activity_jobs.daily_active_resume(spark, sf001, out_dir=out).collect())
    seen_once = sorted(tuple(r) for r in spark.read.parquet(f"{out}/seen").collect())
    again = sorted(tuple(r) for r in activity_jobs.daily_active_resume(spark, sf001, out_dir=out).collect())
    seen_twice = sorted(tuple(r) for r in spark.read.parquet(f"{out}/seen").collect())
    assert first and again == first
    assert seen_twice == seen_once
