"""Hand-made change entries: only order inserts become orders."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from shoplens import schemas
from shoplens.operators import cdc, orders


def _row(oid, amount, ctime):
    return [{"name": "id", "value": oid}, {"name": "total_amount", "value": amount},
            {"name": "create_time", "value": ctime}, {"name": "delivery_address", "value": None}]


def _entry(eid, etype, table, event, rows):
    return (eid, "binlog.1", eid * 10, datetime(2024, 1, 2, tzinfo=timezone.utc), etype,
            "shop", table, event, rows)


# Made-up change entries, including a bare date and an unparseable amount.
ENTRIES = [
    _entry(1, "TRANSACTIONBEGIN", "", None, []),
    _entry(2, "ROWDATA", "order_info", "INSERT",
           [_row("1", "0.10", "2024-01-02 09:05:07"), _row("2", "0.20", "2024-01-02 09:59:59.0")]),
    _entry(3, "ROWDATA", "order_info", "UPDATE", [_row("1", "99.00", "2024-01-02 09:05:07")]),
    _entry(4, "ROWDATA", "user_info", "INSERT", [_row("9", "5.00", "2024-01-02 09:00:00")]),
    _entry(5, "ROWDATA", "order_info", "INSERT", []),
    _entry(6, "ROWDATA", "order_info", "INSERT", [_row("3", "12.50", "2024-01-01 23:00:00")]),
    _entry(7, "ROWDATA", "order_info", "INSERT",
           [_row("4", "7.00", "2024-01-02"), _row("5", "abc", "2024-01-02 10:00:00")]),
    _entry(6, "ROWDATA", "order_info", "INSERT", [_row("3", "12.50", "2024-01-01 23:00:00")]),
]


def test_capture_and_typing(spark):
    entries = spark.createDataFrame(ENTRIES, schemas.CHANGE_ENTRIES)
    kept = cdc.cdc_inserts(entries).collect()
    assert sorted((r["entry_id"], r["row_count"]) for r in kept) == [(2, 2), (6, 1), (7, 2)]
    docs = cdc.order_documents(entries)
    values = {(r["entry_id"], r["row_pos"]): json.loads(r["value"]) for r in docs.collect()}
    assert len(values) == 5
    assert values[(2, 1)] == {"id": "2", "totalAmount": "0.20", "createTime": "2024-01-02 09:59:59.0",
                              "deliveryAddress": None}
    typed = orders.type_orders(docs)
    reasons = {(r["entry_id"], r["row_pos"]): r["reject_reason"] for r in typed.collect()}
    assert reasons == {(2, 0): None, (2, 1): None, (6, 0): None,
                       (7, 0): "bad_create_time", (7, 1): "bad_amount"}
    valid = orders.valid_orders(typed).withColumn("kafka_partition", typed["entry_id"].cast("int")) \
        .withColumn("kafka_offset", typed["row_pos"].cast("bigint"))
    total = orders.order_amount_total(valid, "2024-01-02").collect()[0]
    assert total["amount"] == 0.3
    hours = sorted(tuple(r) for r in orders.amount_hours_vs_yesterday(valid, "2024-01-02").collect())
    assert hours == [("09", 0.3, None), ("23", None, 12.5)]


def test_camel_case_keys(spark):
    df = spark.createDataFrame([("activity_reduce_amount",), ("id",), ("a__b",)], "n string")
    from shoplens.functions.text import snake_to_camel
    assert [r[0] for r in df.select(snake_to_camel(df["n"])).collect()] == \
        ["activityReduceAmount", "id", "aB"]
