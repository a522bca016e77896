"""Report parameters: malformed days and unknown chart ids raise ValueError
before any data is read; chart ids ignore case."""

from __future__ import annotations

import pytest

from shoplens.functions import time as ft
from shoplens.operators import metrics
from shoplens.operators import reports as report_ops
from shoplens.plans import activity, orders, reports
from shoplens.sources import tables
from tests.conftest import normalized

DAY = "2024-03-01"


def _rows(df):
    return normalized([r.asDict() for r in df.collect()], df.columns)


@pytest.mark.parametrize("day", ["2024-02-29", "2023-12-31", "0001-01-01"])
def test_real_days_pass(day):
    assert ft.check_day(day) == day


@pytest.mark.parametrize("day", ["2023-02-29", "2024-13-01", "2024-3-1", "2024/03/01",
                                 " 2024-03-01", "2024-03-01T00:00", "", None, 20240301])
def test_malformed_days_raise(day):
    with pytest.raises(ValueError):
        ft.check_day(day)


def test_reversed_range_raises(spark):
    with pytest.raises(ValueError):
        report_ops.date_spine(spark, "2024-03-02", "2024-03-01")


@pytest.mark.parametrize("call", [
    lambda spark, d: reports.daily_totals(spark, d, "2024-02-30"),
    lambda spark, d: reports.dau_hours_vs_yesterday(spark, d, "yesterday"),
    lambda spark, d: orders.order_amount_total(spark, d, "2024-03-1"),
    lambda spark, d: orders.amount_hours_vs_yesterday(spark, d, "2024-00-10"),
    lambda spark, d: activity.dau_total(spark, d, "2024-03-01 "),
    lambda spark, d: orders.orders_for_day(spark, d, "20240301"),
    lambda spark, d: activity.records_for_day(spark, d, "2024-02-30"),
    lambda spark, d: reports.daily_reports_backfill(spark, d, "2024-03-05", "2024-03-01"),
    lambda spark, d: tables.warehouse_day_scan(spark.read.parquet(f"{d}/sale_detail_daycount.parquet"),
                                               "2024-02-31"),
])
def test_jobs_reject_bad_days(spark, sf001, call):
    with pytest.raises(ValueError):
        call(spark, sf001)


def test_unknown_chart_id_raises(spark, sf001):
    with pytest.raises(ValueError):
        reports.hours_vs_yesterday(spark, sf001, "revenue", DAY)
    with pytest.raises(ValueError):
        report_ops.hourly_chart_input(None)


def test_chart_ids_ignore_case_and_match_their_reports(spark, sf001):
    assert _rows(reports.hours_vs_yesterday(spark, sf001, "DAU", DAY)) == \
        _rows(reports.dau_hours_vs_yesterday(spark, sf001, DAY))
    assert _rows(reports.hours_vs_yesterday(spark, sf001, "totalamount", DAY)) == \
        _rows(orders.amount_hours_vs_yesterday(spark, sf001, DAY))
    assert _rows(reports.hours_vs_yesterday(spark, sf001, "TotalAmount", DAY)) == \
        _rows(orders.amount_hours_vs_yesterday(spark, sf001, DAY))
    assert _rows(reports.hours_vs_yesterday(spark, sf001, "New_Mid", DAY)) == \
        _rows(reports.new_device_hours_vs_yesterday(spark, sf001, DAY))
    assert _rows(reports.hours_vs_yesterday(spark, sf001, "orderCount", DAY)) == \
        _rows(reports.order_count_hours_vs_yesterday(spark, sf001, DAY))


def test_records_for_day_checks_day(spark, sf001):
    rows = activity.first_startup_per_day(spark, sf001)
    with pytest.raises(ValueError):
        metrics.records_for_day(rows, "01-03-2024")
