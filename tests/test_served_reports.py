"""Dashboard reports read from the served tables equal the same reports
computed from the raw topics, a one-day report prunes to its date
partitions, and the serving table takes its format and options as
parameters."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import orders as order_ops
from shoplens.plans import activity, orders, reports
from shoplens.streaming import jobs
from tests.conftest import normalized

DAY = "2024-03-01"


def _rows(df):
    return normalized([r.asDict() for r in df.collect()], df.columns)


def _partition_filters(df) -> list[str]:
    """The partition filters of every file scan in the executed plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)


def _served_tables(spark, data_dir, tmp_path):
    daily = str(tmp_path / "daily")
    placed = str(tmp_path / "orders")
    activity.daily_active_batch(spark, data_dir, out_dir=daily)
    orders.orders_batch_rebuild(spark, data_dir, out_dir=placed)
    activity.write_new_devices(spark, f"{daily}/table", str(tmp_path / "new"))
    return f"{daily}/table", f"{placed}/table"


def test_served_reports_equal_raw_reports(spark, sf001, tmp_path):
    daily, placed = _served_tables(spark, sf001, tmp_path)
    assert _rows(reports.served_daily_totals(spark, daily, placed, str(tmp_path / "new"), DAY)) == \
        _rows(reports.daily_totals(spark, sf001, DAY))
    assert _rows(reports.served_dau_hours_vs_yesterday(spark, daily, DAY)) == \
        _rows(reports.dau_hours_vs_yesterday(spark, sf001, DAY))
    assert _rows(reports.served_amount_hours_vs_yesterday(spark, placed, DAY)) == \
        _rows(orders.amount_hours_vs_yesterday(spark, sf001, DAY))


def test_served_reports_on_odd_rows(spark, odd, tmp_path):
    daily, placed = _served_tables(spark, odd, tmp_path)
    assert _rows(reports.served_daily_totals(spark, daily, placed, str(tmp_path / "new"), DAY)) == \
        _rows(reports.daily_totals(spark, odd, DAY))
    assert _rows(reports.served_amount_hours_vs_yesterday(spark, placed, DAY)) == \
        _rows(orders.amount_hours_vs_yesterday(spark, odd, DAY))


def test_one_day_reports_prune_date_partitions(spark, sf001, tmp_path):
    daily, placed = _served_tables(spark, sf001, tmp_path)
    hours = _partition_filters(reports.served_dau_hours_vs_yesterday(spark, daily, DAY))
    assert len(hours) == 1 and "log_date" in hours[0] and "2024-02-29" in hours[0]
    amount = _partition_filters(reports.served_amount_hours_vs_yesterday(spark, placed, DAY))
    assert len(amount) == 1 and "create_date" in amount[0] and DAY in amount[0]
    total = _partition_filters(order_ops.order_amount_total(spark.read.parquet(placed), DAY))
    assert len(total) == 1 and "create_date" in total[0] and DAY in total[0]


def test_serving_table_format_and_options_are_parameters(spark, sf001, tmp_path):
    as_parquet = _rows(jobs.serving_table_sink(spark, sf001, out_dir=str(tmp_path / "parquet")))
    as_orc = _rows(jobs.serving_table_sink(spark, sf001, out_dir=str(tmp_path / "orc"), fmt="orc",
                                           options={"compression": "zlib"}))
    as_json = _rows(jobs.serving_table_sink(spark, sf001, out_dir=str(tmp_path / "json"), fmt="json",
                                            options={"compression": "gzip"}))
    assert as_orc == as_parquet
    assert as_json == as_parquet
    assert list((tmp_path / "json" / "table").glob("log_date=*/*.json.gz"))


def test_tiles_read_one_partition_of_each_table_and_follow_late_launches(spark, sf001, tmp_path):
    daily, placed = _served_tables(spark, sf001, tmp_path)
    new = str(tmp_path / "new")
    for day in ("2024-02-19", "2024-02-29", "2024-03-19", "2030-01-01"):
        tiles = reports.served_daily_totals(spark, daily, placed, new, day)
        assert _rows(tiles) == _rows(reports.daily_totals(spark, sf001, day))
        filters = _partition_filters(tiles)
        assert len(filters) >= 3 and all(day in f for f in filters)
    # a device of a later date turns out to have launched before all others
    first = spark.read.schema(schemas.FIRST_STARTUP).parquet(daily).where("log_date = '2024-03-19'").limit(1)
    mid = first.first()["mid"]
    first.withColumn("log_date", F.lit("2024-01-01")).write.mode("append").partitionBy("log_date").parquet(daily)
    activity.write_new_devices(spark, daily, new)
    assert [r["first_date"] for r in spark.read.schema(schemas.NEW_DEVICES).parquet(new).where(F.col("mid") == mid).collect()] == ["2024-01-01"]
