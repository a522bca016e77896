"""Actions with their launches, returning devices and user conversion: laws and
a plain search, partly on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.operators import actions, groups, visits
from shoplens.plans import activity, users, warehouse
from shoplens.plans import orders as order_jobs
from shoplens.sources import sinks, tables


def test_last_launch_equals_a_plain_search(spark):
    choose = random.Random(2)
    hours = 3_600_000
    moment = lambda: choose.choice([-5 * hours, 0, hours, 30 * hours, choose.randrange(-9 * hours, 99 * hours)]) + choose.randrange(3)
    device = lambda: choose.choice(["busy", "busy", "busy", "a", "A", "a ", "", None])
    launches = [(device(), moment(), choose.randrange(3), i, choose.choice(["x", "y", None]), f"v{i}") for i in range(300)]
    launches = [row for row in launches if row[0]]
    acted = [(i, device(), moment()) for i in range(400)] + [(900, "never launched", 5), (901, "busy", -99 * hours)]
    found = actions.with_last_launch(
        spark.createDataFrame(acted, "id int, mid string, ts long"),
        spark.createDataFrame(launches, "mid string, ts long, kafka_partition int, kafka_offset long, ch string, vs string")).collect()
    want = {}
    for i, mid, ts in acted:
        before = [(-t, part, offset, ch, vs) for m, t, part, offset, ch, vs in launches if m == mid and t <= ts]
        first = min(before, key=lambda b: b[:3]) if before else None
        want[i] = (-first[0], *first[3:]) if first else (None, None, None)
    assert {r["id"]: (r["launch_ts"], r["ch"], r["vs"]) for r in found} == want and len(found) == len(acted)


def test_action_table_agrees_with_event_counts_and_reruns(spark, sf001, tmp_path):
    for _ in range(2):
        table = users.action_table_rebuild(spark, sf001, f"{tmp_path}/out")
        counts = {(r["log_date"], r["evid"]): r["count"] for r in table.groupBy("log_date", "evid").count().collect()}
        assert counts == {(r["log_date"], r["evid"]): r["events"] for r in activity.events_by_type_daily(spark, sf001).collect()}
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert rejected.where("value is null or reject_reason is null").count() == 0


def test_returning_devices_add_up(spark, sf001):
    rows = users.device_retention(spark, sf001).collect()
    new = {r["log_date"]: r["new_devices"] for r in activity.new_devices_daily_series(spark, sf001).collect()}
    assert {r["first_date"]: r["devices"] for r in rows if r["days_after"] == 0} == new
    per_day: dict = defaultdict(int)
    for r in users.device_retention(spark, sf001).withColumn("day", F.expr("date_add(first_date, days_after)").cast("string")).collect():
        per_day[r["day"]] += r["devices"]
    assert per_day == {r["log_date"]: r["dau"] for r in activity.dau_daily_series(spark, sf001).collect()}


def test_users_who_act_are_among_those_who_launch(spark, sf001):
    rows = users.daily_user_conversion(spark, sf001).collect()
    assert rows and all(max(r["clicked"], r["carted"], r["ordered"]) <= r["launched"] for r in rows)


def test_category_levels_have_the_same_totals(spark, sf001):
    totals: dict = defaultdict(lambda: [0, 0.0, 0])
    for r in warehouse.category_sales_daily(spark, sf001).collect():
        for i, value in enumerate((r["units"], r["amount"], 1)):
            totals[r["dt"], r["level"]][i] += value
    for dt, level in list(totals):
        units, amount, groups = totals[dt, level]
        # every group is rounded to cents
        assert units == totals[dt, 0][0] and abs(amount - totals[dt, 0][1]) <= 0.005 * (groups + 1)


def test_records_keep_rejected_text(spark, sf001, tmp_path):
    records = activity.startup_records(spark, sf001, f"{tmp_path}/out")
    kept = sinks.read_served(spark, f"{tmp_path}/out/quarantine", records.select("value", "reject_reason").schema)
    assert kept.count() == records.where("reject_reason is not null").count() > 0


def test_visits_equal_a_plain_walk(spark):
    choose, gap = random.Random(5), 1_800_000
    moment = lambda: choose.choice([0, 1, 2, 3, -2, -1]) * gap + choose.choice([0, 0, 1, -1, choose.randrange(gap)])
    launches = [(0, i, choose.choice("ab"), moment() * choose.choice([1, 40]), f"c{i}", None) for i in range(60)]
    acted = [(1, i, choose.choice("abc"), moment() * choose.choice([1, 40]), choose.choice([None, 7, 8])) for i in range(60)]
    both = [(mid, ts, part, i, ch, None) for part, i, mid, ts, ch, _ in launches] + \
        [(mid, ts, part, i, None, page) for part, i, mid, ts, page in acted]
    want, last = [], None
    for row in sorted(both, key=lambda r: r[:4]):
        if not last or row[0] != last[0] or row[1] - last[1] > gap:
            want.append([])
        want[-1].append(row)
        last = row
    want = {(v[0][0], v[0][1]): (v[-1][1], sum(r[2] == 0 for r in v), sum(r[2] == 1 for r in v),
                                 len({r[5] for r in v} - {None}), next((r[4] for r in v if r[2] == 0), None)) for v in want}
    position = "kafka_partition int, kafka_offset long, mid string, ts long, "
    found = visits.visits(spark.createDataFrame(launches * 2, position + "ch string, vs string"),
                          spark.createDataFrame(acted + acted[:9], position + "pgid long")).collect()
    assert {(r["mid"], r["visit_start"]): (r["visit_end"], r["launches"], r["actions"], r["pages"], r["ch"]) for r in found} == want
    assert len(found) == len(want) > 10


def _device_groups(pairs):
    """Groups of devices by a plain search."""
    group = {mid: {mid} for mid, _ in pairs}
    for uid in {u for _, u in pairs if u}:
        merged = set().union(*(group[m] for m, u in pairs if u == uid))
        for m in merged:
            group[m] = merged
    return {m: (min(g), len(g), len({u for x, u in pairs if u and x in g})) for m, g in group.items()}


def test_devices_grouped_through_chains_of_accounts(spark):
    choose = random.Random(8)
    pairs = [(f"m{choose.randrange(60):02}", f"u{choose.randrange(70)}") for _ in range(60)]
    pairs += [(f"chain{i:02}", f"link{i + k}") for i in range(30) for k in (0, 1)]
    # one account on very many devices, a device without any, the same text as device and account
    pairs += [(f"z{i}", "everyone") for i in range(300)] + [("alone", None), ("u1", None), ("M01", "U1")] + [("m01", None)] * 3
    found = groups.grouped_by_shared(spark.createDataFrame(pairs, "mid string, uid string"), "mid", "uid").collect()
    assert {r["mid"]: (r["group_id"], r["members"], r["values"]) for r in found} == _device_groups(pairs)
    assert len(found) == len({m for m, _ in pairs})
    assert groups.grouped_by_shared(spark.createDataFrame([], "mid string, uid string"), "mid", "uid").count() == 0


def test_device_groups_of_the_tables(spark, sf001):
    used = {(r["mid"], r["uid"] or None) for r in activity.launches(spark, sf001).select("mid", "uid").distinct().collect()}
    found = users.device_account_groups(spark, sf001).collect()
    assert {r["mid"]: (r["group_id"], r["devices"], r["accounts"]) for r in found} == _device_groups(sorted(used, key=str))


def test_channels_hold_all_orders(spark, sf001):
    counted = users.channel_order_value(spark, sf001).agg(F.sum("orders")).first()[0]
    assert counted == order_jobs.order_time_buckets(spark, sf001).count()


def test_built_sales_keep_all_revenue_and_reruns(spark, sf001, tmp_path):
    first = warehouse.sale_detail_build(spark, sf001, f"{tmp_path}/out").collect()
    again = warehouse.sale_detail_build(spark, sf001, f"{tmp_path}/out")
    assert sorted(first) == sorted(again.collect())
    lines, placed = (tables.read_table(spark, sf001, name) for name in ("lineitem", "orders"))
    kept = lines.join(placed, F.col("l_orderkey") == F.col("o_orderkey")) \
        .where("o_orderdate is not null and o_custkey is not null and l_partkey is not null")
    total = kept.agg(F.sum("l_extendedprice")).first()[0]
    assert abs(sum(r["order_amount"] for r in first) - total) < 0.01 * len(first)
