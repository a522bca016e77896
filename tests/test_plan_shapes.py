"""Plan shapes of the jobs: no Python evaluation in the plan, no cartesian
products or nested-loop joins, and scans that read only the columns a job
uses."""

from __future__ import annotations

import inspect
import re

import pytest

from shoplens.plans import activity, cdc, logs, orders, reports, users, warehouse

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _jobs():
    for module in (activity, cdc, logs, orders, reports, users, warehouse):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2 \
                    and "out_dir" not in inspect.signature(fn).parameters:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = dict(_jobs())


def test_jobs_found():
    assert len(JOBS) > 30


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_or_cross_products(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


# Input columns no job needs: scans must prune them.
UNUSED_COLUMNS = ["msg_key", "remote_addr"]
# Building blocks that hand every input column on to the jobs that use them.
PASS_THROUGH = {"activity.startup_messages", "activity.parsed_startups", "activity.launches",
                "orders.order_messages", "orders.typed_orders", "orders.valid_orders",
                "cdc.change_entries", "warehouse.sale_detail"}


# Jobs in rounds: their last plan reads rows saved by earlier steps, no table.
IN_ROUNDS = {"users.device_account_groups"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - PASS_THROUGH - IN_ROUNDS))
def test_scans_prune_unused_columns(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # long schemas are cut short in plan text, so read to the end of the line
    schemas_read = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    assert schemas_read, name
    for read in schemas_read:
        assert not any(f"{c}:" in read for c in UNUSED_COLUMNS), f"{name}: {read}"


# Jobs that read every topic of a topic table on purpose.
ALL_TOPICS = {"reports.delivery_duplicate_report"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - PASS_THROUGH - ALL_TOPICS))
def test_topic_filters_reach_the_scan(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines()
             if "FileScan" in line and re.search(r"(app_log_messages|order_messages)\.parquet", line)]
    for scan in scans:
        assert "EqualTo(topic," in scan, f"{name}: {scan[:300]}"


def test_topic_scans_are_found(spark, sf001):
    plan = activity.dau_total(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "app_log_messages.parquet" in line]
    assert scans and all("EqualTo(topic,app_startup)" in s for s in scans)


def test_day_filter_reaches_the_warehouse_scan(spark, sf001):
    plan = warehouse.warehouse_day_scan(spark, sf001, "2024-03-01")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(dt,2024-03-01)" in plan


@pytest.mark.parametrize("name", ["activity.startup_time_buckets", "activity.events_by_type_daily",
                                  "orders.order_time_buckets"])
def test_messages_are_parsed_once(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_launch_time_is_converted_once(spark, sf001):
    plan = activity.startup_time_buckets(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("variant_get(") == 1
