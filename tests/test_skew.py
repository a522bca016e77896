"""A device holding most launches: the anti join against the seen sets is
split by adaptive execution instead of running the hot device in one task,
and the result stays whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import activity

# Thresholds scaled down so a few thousand made-up rows count as skewed; the
# seen sets are kept from being broadcast, as they would be at full size.
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_device_is_split_in_the_seen_set_join(spark):
    hot_rows, cold_rows = 20000, 2000
    # made-up launches: one device sends most of them, each launch twice
    ids = spark.range(hot_rows + cold_rows)
    launches = ids.select(
        F.when(F.col("id") >= 0, F.lit("2024-01-01")).alias("log_date"),
        F.when(F.col("id") < hot_rows, F.lit("hot"))
        .otherwise(F.concat(F.lit("m"), (F.col("id") - hot_rows).cast("string"))).alias("mid"),
        F.col("id").alias("kafka_offset"),
    )
    copies = launches.unionByName(launches).repartition(8)
    seen = spark.range(0, cold_rows, 2).select(
        F.lit("2024-01-01").alias("log_date"), F.concat(F.lit("m"), F.col("id").cast("string")).alias("mid"))
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for k, v in SKEW_SETTINGS.items():
            spark.conf.set(k, v)
        out = activity.unseen_startups(copies.distinct(), seen)
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == hot_rows + cold_rows // 2
    assert sum(1 for r in rows if r["mid"] == "hot") == hot_rows
    assert "SortMergeJoin(skew=true)" in plan
