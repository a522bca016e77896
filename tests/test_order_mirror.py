"""The mirrored order table over several runs, on made-up change entries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from shoplens import schemas
from shoplens.plans import cdc

AT = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _entry(entry_id, event, *images):
    rows = [[(name, value) for name, value in image.items()] for image in images]
    return (entry_id, "log", entry_id, AT, "ROWDATA", "shop", "order_info", event, rows)


def _tables(spark, tmp_path, name, entries):
    spark.createDataFrame(entries, schemas.CHANGE_ENTRIES).write.parquet(f"{tmp_path}/{name}/change_entries.parquet")
    return f"{tmp_path}/{name}"


def _changes(n):
    choose, entries, want = random.Random(1), [], {}
    for i in range(n):
        images = [{"id": str(choose.randrange(40)), "order_status": f"s{i}", "total_amount": str(i)}
                  for _ in range(choose.randint(1, 3))]
        event = choose.choice(["INSERT", "UPDATE", "DELETE"])
        if i % 7 == 0:
            images.append({"order_status": "no id"})
        entries.append(_entry(i, event, *images))
        for image in images:
            if "id" in image:
                want[image["id"]] = None if event == "DELETE" else (i, image["order_status"])
    return entries, {k: v for k, v in want.items() if v}


def test_any_number_of_runs_gives_the_same_table(spark, tmp_path):
    entries, want = _changes(200)
    got = lambda df: {r["id"]: (r["entry_id"], r["order_status"]) for r in df.collect()}
    assert got(cdc.order_table_mirror(spark, _tables(spark, tmp_path, "all", entries), f"{tmp_path}/once")) == want
    # older entries come again, also after later ones
    for name, part in (("b", entries[60:150]), ("a", entries[:70]), ("c", entries[140:]), ("d", entries[:180])):
        table = cdc.order_table_mirror(spark, _tables(spark, tmp_path, name, part), f"{tmp_path}/often")
    assert got(table) == want
    assert got(cdc.order_table_mirror(spark, f"{tmp_path}/d", f"{tmp_path}/often")) == want
    lost = spark.read.parquet(f"{tmp_path}/often/quarantine")
    assert lost.select("entry_id").distinct().count() == len([e for e in entries if e[0] % 7 == 0])


def test_a_missing_column_is_null_even_if_an_earlier_change_had_it(spark, tmp_path):
    entries = [_entry(1, "INSERT", {"id": "7", "user_id": "u", "order_status": "new"}), _entry(2, "UPDATE", {"id": "7", "order_status": None})]
    row = cdc.order_table_mirror(spark, _tables(spark, tmp_path, "in", entries), f"{tmp_path}/out").first()
    assert (row["id"], row["user_id"], row["order_status"], row["entry_id"]) == ("7", None, None, 2)


def test_statuses_add_up_to_the_valid_orders(spark, sf001):
    valid = {r["create_date"]: r["count"] for r in
             cdc.cdc_orders_batch(spark, sf001).where("reject_reason is null").groupBy("create_date").count().collect()}
    found: dict = {}
    for r in cdc.order_status_breakdown(spark, sf001).collect():
        found[r["create_date"]] = found.get(r["create_date"], 0) + r["orders"]
    assert found == valid


def test_order_states_after_any_number_of_runs(spark, tmp_path):
    entries = [(*e[:3], AT + timedelta(hours=e[0]), *e[4:]) for e in _changes(200)[0]]
    changes = [(image["id"], e[0], i, e[3], e[7]) for e in entries for i, image in enumerate(map(dict, e[8])) if "id" in image]
    want = {}
    for n, (order, entry_id, i, at, event) in enumerate(changes):
        following = next((c[3] for c in changes[n + 1:] if c[0] == order), None)
        if event != "DELETE":
            want[order, entry_id, i] = (at, following)
    utc = lambda t: t and t.astimezone(timezone.utc)
    got = lambda df: {(r["id"], r["entry_id"], r["row_pos"]): (utc(r["valid_from"]), utc(r["valid_to"])) for r in df.collect()}
    # later entries first, then missing older ones, then all again
    for name, part in (("b", entries[60:150]), ("a", entries[:70]), ("c", entries[140:]), ("d", entries)):
        table = cdc.order_history_table(spark, _tables(spark, tmp_path, name, part), f"{tmp_path}/history")
    assert got(table) == want and table.count() == len(want)


def test_states_that_still_hold_are_the_mirrored_orders(spark, sf001):
    fields = ["id", "entry_id", *schemas.ORDER_STATE_FIELDS]
    open_states = cdc.order_history_table(spark, sf001).where("valid_to is null").select(*fields)
    current = cdc.order_table_mirror(spark, sf001).select(*fields)
    assert open_states.exceptAll(current).count() == current.exceptAll(open_states).count() == 0 < current.count()
