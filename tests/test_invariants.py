"""Laws that hold between the jobs on any input: hourly figures add up to
the day, results do not depend on input order or redelivered copies, new
devices never exceed active devices, and every request is either routed or
rejected."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity as activity_ops
from shoplens.operators import metrics
from shoplens.plans import activity, logs, orders
from shoplens.sources import tables
from tests.conftest import normalized


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def _rows(df):
    return normalized([r.asDict() for r in df.collect()], df.columns)


def test_first_launch_hours_add_up_to_the_day(spark, folder):
    hourly = activity.dau_by_hour_series(spark, folder).groupBy("log_date").agg(
        F.sum("dau").cast("bigint").alias("dau"))
    assert _rows(hourly) == _rows(activity.dau_daily_series(spark, folder))


def test_first_launches_ignore_order_and_copies(spark, folder):
    launches = activity.launches(spark, folder)
    expected = _rows(activity_ops.first_startup_per_day(launches))
    shuffled = launches.unionByName(launches).orderBy(F.rand(7)).repartition(5)
    assert _rows(activity_ops.first_startup_per_day(shuffled)) == expected
    # Rebuilding from its own output changes nothing.
    first = activity_ops.first_startup_per_day(launches)
    again = activity_ops.first_startup_per_day(
        first.withColumns({"kafka_partition": F.lit(0), "kafka_offset": F.lit(0).cast("bigint")}))
    assert _rows(again) == expected


def test_new_devices_within_active_devices(spark, folder):
    new = {r["log_date"]: r["new_devices"] for r in activity.new_devices_daily_series(spark, folder).collect()}
    dau = {r["log_date"]: r["dau"] for r in activity.dau_daily_series(spark, folder).collect()}
    assert set(new) <= set(dau)
    assert all(new[d] <= dau[d] for d in new)
    devices = activity.launches(spark, folder).select("mid").distinct().count()
    assert sum(new.values()) == devices


def test_every_request_routed_or_rejected(spark, folder):
    result = logs.ingested(spark, folder).select("request_id", "topic", "reject_reason").collect()
    requests = tables.read_table(spark, folder, "log_requests").select("request_id").distinct().count()
    assert len(result) == requests
    assert all((r["topic"] is None) != (r["reject_reason"] is None) for r in result)


def test_order_hours_add_up_to_the_day(spark, folder):
    hourly = orders.order_amount_by_hour_series(spark, folder).collect()
    daily = {r["create_date"]: r["amount"] for r in orders.order_amount_daily_series(spark, folder).collect()}
    sums: dict[str, float] = {}
    for r in hourly:
        sums[r["create_date"]] = sums.get(r["create_date"], 0.0) + r["amount"]
    assert set(sums) == set(daily)
    # each hour is rounded to cents on its own: at most half a cent per hour apart
    assert all(abs(sums[d] - daily[d]) <= 0.005 * 24 + 1e-9 for d in daily)


def test_day_total_matches_its_series_row(spark, folder):
    series = {r["log_date"]: r["dau"] for r in activity.dau_daily_series(spark, folder).collect()}
    day = sorted(series)[len(series) // 2]
    total = metrics.dau_total(activity.launches(spark, folder), day).collect()
    assert [(r["log_date"], r["dau"]) for r in total] == [(day, series[day])]
