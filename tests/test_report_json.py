"""JSON renderings of the dashboard reports."""

from __future__ import annotations

import json

from shoplens.operators import reports as report_ops
from shoplens.plans import reports

DAY = "2024-03-01"


def test_tiles_json_in_dashboard_order(spark, sf001):
    tiles = reports.daily_totals(spark, sf001, DAY)
    rows = {r["id"]: r for r in tiles.collect()}
    rendered = json.loads(report_ops.tiles_json(tiles).collect()[0]["json"])
    assert [t["id"] for t in rendered] == ["dau", "new_mid", "totalAmount"]
    for t in rendered:
        assert t["name"] == rows[t["id"]]["name"]
        assert t["value"] == rows[t["id"]]["value"]


def test_hours_json_keeps_each_side(spark):
    hours = spark.createDataFrame(
        [("09", 3, None), ("10", None, 2.5), ("00", 1, 4.0)],
        "hour string, today bigint, yesterday double")
    rendered = json.loads(report_ops.hours_json(hours).collect()[0]["json"])
    assert rendered == {"today": {"00": 1, "09": 3}, "yesterday": {"00": 4.0, "10": 2.5}}


def test_hours_json_of_a_report(spark, sf001):
    hours = reports.dau_hours_vs_yesterday(spark, sf001, DAY)
    rows = hours.collect()
    rendered = json.loads(report_ops.hours_json(hours).collect()[0]["json"])
    assert rendered["today"] == {r["hour"]: r["today"] for r in rows if r["today"] is not None}
    assert rendered["yesterday"] == {r["hour"]: r["yesterday"] for r in rows if r["yesterday"] is not None}
