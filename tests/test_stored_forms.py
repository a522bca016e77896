"""Streams over tables of several files, and texts that only look well-formed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import json as fj
from shoplens.functions import text as ftx
from shoplens.sources import tables


def test_stream_reads_one_file_and_many_alike(spark, sf001, tmp_path):
    whole = tables.read_table(spark, sf001, "order_messages")
    whole.repartition(3).write.parquet(str(tmp_path / "order_messages.parquet"))
    for i, folder in enumerate((sf001, str(tmp_path))):
        query = (tables.stream_table(spark, folder, "order_messages").writeStream.format("memory")
                 .queryName(f"stored_form_{i}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"stored_form_{i}").count() == whole.count() > 0


# made-up texts, some of them broken on purpose
@pytest.mark.parametrize("text, fine", [
    ('{"id":"1"}', True), (' {"id":"1"} ', True), ("{}", True), ("{'id':'1'}", False), ('{"id":"1"} x', False),
    ('{"id":NaN}', False), ("[1]", False), ("null", False), ("", False), ('{"id":"1"},{"id":"2"}', False), ("{", False)])
def test_only_one_whole_json_object_is_accepted(spark, text, fine):
    row = spark.createDataFrame([(text,)], "t string").select(
        fj.not_an_object(fj.parse_record(F.col("t"), schemas.ORDER_WIRE)), fj.parse_open_object(F.col("t")).isNull()).first()
    assert tuple(row) == (not fine, not fine)


def test_numerals_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("12.50",), ("12.50\n",)], "t string")
    found = texts.select(ftx.numeral_value(F.col("t"), ftx.DECIMAL_NUMERAL, "double").alias("v")).collect()
    assert [r.v for r in found] == [12.5, None]
