"""Streaming jobs fed batch by batch, each run restarting from its
checkpoint: repeats in later batches, late launches and replays."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from urllib.parse import quote

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.sources import sinks, tables
from shoplens.streaming import jobs

UTC = timezone.utc


def _t(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _launch(offset, mid, when):
    ms = int(_t(when).timestamp() * 1000)
    value = json.dumps({"type": "startup", "mid": mid, "uid": "u", "ts": ms})
    return ("app_startup", 0, offset, None, value, _t(when))


def _broken(offset, published):
    # made-up truncated JSON, as a faulty client would send
    return ("app_startup", 0, offset, None, '{"type":"startup","mid":"m9"', _t(published))


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def test_daily_active_stream_across_restarts(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    batches = [
        [_launch(1, "m1", "2024-01-01T10:00:00"), _launch(2, "m1", "2024-01-01T10:00:02"),
         _launch(3, "m2", "2024-01-01T10:00:03")],
        [_launch(4, "m1", "2024-01-01T23:00:00")],
        [_launch(5, "m2", "2024-01-01T23:59:59"), _launch(6, "m3", "2024-01-01T23:59:59"),
         _launch(1, "m1", "2024-01-01T10:00:00")],  # redelivered copy of offset 1
        [_launch(7, "m1", "2024-01-02T00:00:06"), _broken(10, "2024-01-02T00:00:07")],
        [_launch(8, "m4", "2024-01-02T16:00:00"),
         _broken(10, "2024-01-02T00:00:07")],  # redelivered copy of a rejected message
        [_launch(9, "m5", "2023-12-30T12:00:00")],  # more than 26 hours late
    ]
    counts = {"rows_in": 0, "rows_out": 0, "rows_late": 0}
    for batch in batches:
        _land(spark, src, batch, schemas.TOPIC_MESSAGES)
        stream = tables.stream_folder(spark, src, "app_log_messages")
        queries = jobs.start_daily_active(stream, f"{out}/table", f"{out}/quarantine", f"{out}/ckpt")
        for q in queries:
            q.awaitTermination()
        for _, *batch_counts in jobs.filter_counts(queries[0]):
            for k, v in zip(counts, batch_counts):
                counts[k] += v
    table = sinks.read_served(spark, f"{out}/table", schemas.FIRST_STARTUP).collect()
    pairs = sorted((r["log_date"], r["mid"]) for r in table)
    assert pairs == [("2024-01-01", "m1"), ("2024-01-01", "m2"), ("2024-01-01", "m3"),
                     ("2024-01-02", "m1"), ("2024-01-02", "m4")]
    assert counts["rows_out"] == 5
    assert counts["rows_late"] == 1
    assert counts["rows_in"] == 9
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r["kafka_offset"], r["reject_reason"]) for r in quarantine] == [(10, "invalid_json")]

    served = spark.readStream.schema(schemas.FIRST_STARTUP).parquet(f"{out}/table")
    jobs.start_dau_counts(served, f"{out}/counts", f"{out}/ckpt-counts").awaitTermination()
    dau = jobs.running_counts(spark, f"{out}/counts", jobs.DAU_COUNTS, ["log_date", "dau"]).collect()
    assert sorted(tuple(r) for r in dau) == [("2024-01-01", 3), ("2024-01-02", 2)]


def _order(offset, oid, amount, ctime, published):
    value = json.dumps({"id": oid, "userId": "u1", "totalAmount": amount, "createTime": ctime})
    return ("order_new", 0, offset, None, value, _t(published))


def test_new_orders_and_running_amounts(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    batches = [
        [_order(1, "o1", "10.10", "2024-01-02 09:05:07", "2024-01-02T01:05:08"),
         _order(2, "o2", "abc", "2024-01-02 09:06:00", "2024-01-02T01:06:01")],
        [_order(3, "o1", "10.10", "2024-01-02 09:05:07", "2024-01-02T01:10:00"),  # sent twice upstream
         _order(1, "o1", "10.10", "2024-01-02 09:05:07", "2024-01-02T01:05:08")],  # redelivered copy
        [_order(4, "o3", "0.20", "2024-01-01 23:59:59.9", "2024-01-02T02:00:00"),
         _order(2, "o2", "abc", "2024-01-02 09:06:00", "2024-01-02T01:06:01")],  # copy of a reject
        [_order(5, "o4", "1.00", "2024-02-20 10:00:00", "2024-02-20T02:00:00"),
         _order(1, "o1", "10.10", "2024-01-02 09:05:07", "2024-01-02T01:05:08")],  # copy seven weeks later
        [_order(6, "o5", "0.05", "2024-01-02 09:59:59", "2024-01-02T01:59:59"),  # original held up for seven weeks
         _order(7, "o6", "", "2024-01-02 09:59:59", "2024-01-02T01:59:59")],
    ]
    for batch in batches:
        _land(spark, src, batch, schemas.TOPIC_MESSAGES)
        jobs.start_new_orders(tables.stream_folder(spark, src, "order_messages"),
                              f"{out}/table", f"{out}/quarantine", f"{out}/ckpt").awaitTermination()
        served = spark.readStream.schema(schemas.ORDER_TABLE).parquet(f"{out}/table")
        jobs.start_order_amounts(served, f"{out}/counts", f"{out}/ckpt-amounts").awaitTermination()
    table = sinks.read_served(spark, f"{out}/table", schemas.ORDER_TABLE).collect()
    assert sorted(r["kafka_offset"] for r in table) == [1, 3, 4, 5, 6]
    assert {r["kafka_offset"]: r["create_hour_minute"] for r in table}[4] == "23:59"
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r["kafka_offset"], r["reject_reason"]) for r in quarantine) == [(2, "bad_amount"), (7, "bad_amount")]
    amounts = jobs.running_counts(spark, f"{out}/counts", jobs.ORDER_AMOUNTS,
                                  ["create_date", "create_hour", "orders", "amount"]).collect()
    assert sorted(tuple(r) for r in amounts) == [
        ("2024-01-01", "23", 1, 0.2), ("2024-01-02", "09", 3, 20.25), ("2024-02-20", "10", 1, 1.0)]


def test_log_ingest_stream_repeat_in_later_batch(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    # made-up collector requests for the test
    req = lambda i, t, log: (i, _t(t), "10.0.0.1", "log=" + quote(log, safe=""))
    batches = [
        [req(1, "2024-01-02T00:00:00", '{"type":"startup","mid":"m1"}'),
         req(2, "2024-01-02T00:00:01", "{bad")],
        [req(1, "2024-01-02T00:00:00", '{"type":"startup","mid":"m1"}'),
         req(3, "2024-01-02T00:00:02", '{"type":"event","mid":"m1"}')],
        [req(4, "2024-03-01T00:00:00", '{"type":"event","mid":"m2"}'),
         req(2, "2024-01-02T00:00:01", "{bad")],  # replayed two months later
        [req(5, "2024-01-02T00:00:03", '{"type":"startup","mid":"m3"}')],  # held up for two months
    ]
    for batch in batches:
        _land(spark, src, batch, schemas.LOG_REQUESTS)
        stream = tables.stream_folder(spark, src, "log_requests")
        jobs.start_log_ingest(stream, out, f"{out}/ckpt").awaitTermination()
        for q in jobs.start_ingest_outputs(spark, out, f"{out}/ckpt"):
            q.awaitTermination()
    result = sinks.read_served(spark, f"{out}/result", schemas.INGESTED_REQUESTS).collect()
    assert sorted((r["request_id"], r["topic"], r["reject_reason"]) for r in result) == [
        (1, "app_startup", None), (2, None, "invalid_json"), (3, "app_event", None),
        (4, "app_event", None), (5, "app_startup", None)]
    archive = sinks.read_archive(spark, f"{out}/archive").collect()
    assert sorted((r["log_date"], r["log_type"]) for r in archive) == [
        ("2024-01-02", "event"), ("2024-01-02", "startup"), ("2024-01-02", "startup"), ("2024-03-01", "event")]
    topics = sinks.read_topic_files(spark, f"{out}/topics").collect()
    assert sorted(r["topic"] for r in topics) == ["app_event", "app_event", "app_startup", "app_startup"]


def test_order_capture_stream_repeat_entry(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    row = [{"name": "id", "value": "1"}, {"name": "total_amount", "value": "2.50"}]
    entry = lambda eid, t: (eid, "binlog.1", eid, _t(t), "ROWDATA", "shop", "order_info", "INSERT", [row])
    batches = [
        [entry(1, "2024-01-02T00:00:00")],
        [entry(1, "2024-01-02T00:00:00"), entry(2, "2024-01-02T00:01:00"), entry(9, "2024-03-01T00:00:00")],
        [entry(1, "2024-01-02T00:00:00"), entry(3, "2024-01-02T00:02:00")],  # both two months behind
    ]
    for batch in batches:
        _land(spark, src, batch, schemas.CHANGE_ENTRIES)
        stream = tables.stream_folder(spark, src, "change_entries")
        jobs.start_order_capture(stream, f"{out}/topics", f"{out}/ckpt").awaitTermination()
    msgs = spark.read.parquet(f"{out}/topics").collect()
    assert sorted((r["entry_id"], r["row_pos"], r["topic"]) for r in msgs) == [
        (1, 0, "order_new"), (2, 0, "order_new"), (3, 0, "order_new"), (9, 0, "order_new")]
    assert json.loads(msgs[0]["value"]) == {"id": "1", "totalAmount": "2.50"}


def test_daily_active_stream_hot_device(spark, tmp_path):
    """One device sends most launches of its day, over several batches; it is
    still recorded once, and every launch is counted entering the filter."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    hot = [[_launch(b * 100 + i, "hot", f"2024-01-01T{b:02d}:{i // 60:02d}:{i % 60:02d}")
            for i in range(100)] for b in range(3)]
    hot[1].append(_launch(1000, "cold", "2024-01-01T05:00:00"))
    hot[2].append(_launch(1, "hot", "2024-01-01T00:00:01"))  # redelivered copy
    counts = {"rows_in": 0, "rows_out": 0, "rows_late": 0}
    for batch in hot:
        _land(spark, src, batch, schemas.TOPIC_MESSAGES)
        stream = tables.stream_folder(spark, src, "app_log_messages")
        queries = jobs.start_daily_active(stream, f"{out}/table", f"{out}/quarantine", f"{out}/ckpt")
        for q in queries:
            q.awaitTermination()
        for _, *batch_counts in jobs.filter_counts(queries[0]):
            for k, v in zip(counts, batch_counts):
                counts[k] += v
    table = sinks.read_served(spark, f"{out}/table", schemas.FIRST_STARTUP).collect()
    assert sorted((r["log_date"], r["mid"]) for r in table) == [("2024-01-01", "cold"),
                                                                ("2024-01-01", "hot")]
    assert counts == {"rows_in": 301, "rows_out": 2, "rows_late": 0}


def test_daily_active_state_of_a_busy_device(spark, tmp_path):
    """State is kept for each message and each pair, and for nothing else."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _land(spark, src, [_launch(i, "hot", f"2024-01-01T10:{i // 60:02d}:{i % 60:02d}") for i in range(200)],
          schemas.TOPIC_MESSAGES)
    queries = jobs.start_daily_active(tables.stream_folder(spark, src, "app_log_messages"),
                                      f"{out}/table", f"{out}/quarantine", f"{out}/ckpt")
    for q in queries:
        q.awaitTermination()
    assert sum(int(s.numRowsTotal) for s in queries[0].recentProgress[-1].stateOperators) == 201


def test_daily_active_state_is_released_as_the_watermark_moves(spark, tmp_path):
    """Per-day keys leave the state store once the watermark (26 hours behind
    the newest launch) is 26 hours past them."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    batches = [
        [_launch(i, f"m{i}", "2024-01-01T10:00:00") for i in range(1, 6)],
        [_launch(10, "later", "2024-01-02T10:00:00")],   # watermark still before day one
        [_launch(11, "much_later", "2024-01-04T12:00:00")],  # day one's keys expire
    ]
    state_rows = []
    for batch in batches:
        _land(spark, src, batch, schemas.TOPIC_MESSAGES)
        stream = tables.stream_folder(spark, src, "app_log_messages")
        queries = jobs.start_daily_active(stream, f"{out}/table", f"{out}/quarantine", f"{out}/ckpt")
        for q in queries:
            q.awaitTermination()
        last = queries[0].recentProgress[-1]
        state_rows.append(sum(int(s.numRowsTotal) for s in last.stateOperators))
    assert state_rows[1] > state_rows[0]
    assert state_rows[2] < state_rows[1]
    table = sinks.read_served(spark, f"{out}/table", schemas.FIRST_STARTUP).count()
    assert table == 7


def test_filter_counts_cover_more_batches_than_are_reported_at_once():
    class Progress:
        def __init__(self, batch):
            self.batchId, self.stateOperators = batch, []
            self.observedMetrics = {"filter_in": {"rows_in": 3}, "filter_out": {"rows_out": 1}}

    class Query:
        """Runs 40 batches at a time and keeps the last 100 reports."""
        done = 0

        def awaitTermination(self, seconds):
            self.done += 40
            return self.done >= 240

        @property
        def recentProgress(self):
            return [Progress(i) for i in range(max(self.done - 100, 0), self.done)]

    assert jobs.filter_counts(Query()) == [(i, 3, 1, 0) for i in range(240)]


def test_change_log_stream_one_row_per_entry(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    row = [{"name": "id", "value": "1"}, {"name": "note", "value": None}]
    entry = lambda eid, t, db="shop", tbl="order_info", kind="ROWDATA", ev="INSERT", rows=(row,): (
        eid, "binlog.1", eid, _t(t), kind, db, tbl, ev, list(rows))
    batches = [
        [entry(1, "2024-01-02T00:00:00"), entry(2, "2024-01-02T00:00:01", kind="TRANSACTIONBEGIN",
                                                 tbl="", ev=None, rows=())],
        [entry(1, "2024-01-02T00:00:00"),  # re-read copy
         entry(3, "2024-01-02T00:01:00", ev="UPDATE"), entry(4, "2024-01-02T00:02:00", rows=()),
         entry(5, "2024-01-02T00:03:00", db="shop_audit"), entry(6, "2024-01-02T00:04:00", tbl="Order_Info")],
    ]
    for batch in batches:
        _land(spark, src, batch, schemas.CHANGE_ENTRIES)
        stream = tables.stream_folder(spark, src, "change_entries")
        sinks.stream_files(jobs.change_log_stream(stream), f"{out}/entries", f"{out}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{out}/entries").collect()
    assert sorted((r["entry_id"], r["event_type"], len(r["rows"])) for r in got) == [
        (1, "INSERT", 1), (3, "UPDATE", 1), (4, "INSERT", 0)]
    first = [r for r in got if r["entry_id"] == 1][0]
    assert [(c["name"], c["value"]) for c in first["rows"][0]] == [("id", "1"), ("note", None)]


def test_daily_active_stream_replays_a_crashed_batch(spark, tmp_path):
    """A micro-batch that dies part way is replayed from the checkpoint on
    restart, and its rows land once."""
    def crash_on(mid):
        def check(value):
            # made-up crash: the job dies when this device's launch is read
            if value is not None and f'"mid": "{mid}"' in value:
                raise RuntimeError("made-up crash for the test")
            return True
        return F.udf(check, T.BooleanType()).asNondeterministic()

    src, out = str(tmp_path / "src"), str(tmp_path / "out")

    def run(crash=None):
        stream = tables.stream_folder(spark, src, "app_log_messages")
        if crash:
            stream = stream.where(crash(F.col("value")))
        for q in jobs.start_daily_active(stream, f"{out}/table", f"{out}/quarantine", f"{out}/ckpt"):
            q.awaitTermination()

    _land(spark, src, [_launch(1, "m1", "2024-01-01T10:00:00")], schemas.TOPIC_MESSAGES)
    run()
    _land(spark, src, [_launch(2, "m2", "2024-01-01T11:00:00"), _launch(3, "m3", "2024-01-01T11:00:01"),
                       _launch(4, "m1", "2024-01-01T12:00:00")], schemas.TOPIC_MESSAGES)
    with pytest.raises(StreamingQueryException):
        run(crash_on("m3"))
    run()
    table = sinks.read_served(spark, f"{out}/table", schemas.FIRST_STARTUP).collect()
    assert sorted((r["log_date"], r["mid"]) for r in table) == [
        ("2024-01-01", "m1"), ("2024-01-01", "m2"), ("2024-01-01", "m3")]
