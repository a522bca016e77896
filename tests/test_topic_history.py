"""The topic history and file subscriptions over restarts, on made-up messages."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from shoplens import schemas
from shoplens.sources import sinks
from shoplens.streaming import history

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _land(spark, folder, *messages, topic="app_event"):
    rows = [(topic, part, offset, None, f"m{part}-{offset}", START + timedelta(days=day)) for part, offset, day in messages]
    spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, source, tmp_path):
    history.start_topic_history(source, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    stored = sinks.read_served(spark, f"{tmp_path}/table", schemas.TOPIC_HISTORY).collect()
    return sorted((r["kafka_partition"], r["kafka_offset"]) for r in stored)


def test_late_copies_add_nothing_and_late_originals_land_once(spark, tmp_path):
    folder = f"{tmp_path}/in"
    source = lambda: history.topic_subscription(spark, folder, "app_event", f"{tmp_path}/state", starting="earliest")
    _land(spark, folder, (0, 1, 0), (0, 1, 0), (1, 1, 0))
    assert _run(spark, source(), tmp_path) == [(0, 1), (1, 1)]
    # thirty days on: a copy of the first message, a new one, and an original that was held up
    _land(spark, folder, (0, 1, 0), (0, 9, 30), (1, 2, 0))
    assert _run(spark, source(), tmp_path) == [(0, 1), (0, 9), (1, 1), (1, 2)]
    assert _run(spark, source(), tmp_path) == [(0, 1), (0, 9), (1, 1), (1, 2)]


def test_a_replayed_batch_adds_only_what_is_missing(spark, tmp_path):
    _land(spark, f"{tmp_path}/in", *((0, i, i % 3) for i in range(20)))
    batch = spark.read.schema(schemas.TOPIC_MESSAGES).parquet(f"{tmp_path}/in")
    # the first attempt died when half of its files were there
    history.append_new_messages(batch.where("kafka_offset % 2 = 0"), f"{tmp_path}/table")
    for _ in range(2):
        history.append_new_messages(batch, f"{tmp_path}/table")
    assert sinks.read_served(spark, f"{tmp_path}/table", schemas.TOPIC_HISTORY).count() == 20


def test_a_subscription_starts_at_the_newest_message_and_resumes(spark, tmp_path):
    folder = f"{tmp_path}/in"
    source = lambda: history.topic_subscription(spark, folder, "app_event", f"{tmp_path}/state")
    _land(spark, folder, (0, 1, 0), (0, 2, 0))
    _land(spark, folder, (0, 50, 0), topic="app_startup")
    started = source()
    _land(spark, folder, (0, 3, 0), (1, 1, 0))  # a partition that was not there before, too
    assert _run(spark, started, tmp_path) == [(0, 3), (1, 1)]
    _land(spark, folder, (0, 4, 1), (0, 3, 0))  # lands while nothing runs
    assert _run(spark, source(), tmp_path) == [(0, 3), (0, 4), (1, 1)]
