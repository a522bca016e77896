"""Order jobs over the new-order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import time as ft
from shoplens.operators import orders
from shoplens.plans import DEFAULT_DAY
from shoplens.sources import sinks, tables
from shoplens.workspace import new_run_dir, reused

ORDER_TOPIC = "order_new"


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the order topic, copies included."""
    return tables.topic_messages(tables.read_table(spark, data_dir, "order_messages"), ORDER_TOPIC)


def typed_orders(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    msgs = order_messages(spark, data_dir)
    if distinct:
        msgs = tables.distinct_messages(msgs)
    return orders.type_orders(msgs)


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, bucketed orders; copies kept (sums drop them after projection)."""
    return orders.valid_orders(typed_orders(spark, data_dir))


def order_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed order messages with reject reasons, one row per message.

    Written to ``out_dir/records`` and read back; ``out_dir/quarantine`` keeps
    the rejected messages with their text."""
    out_dir = out_dir or new_run_dir(spark, "order-records")
    typed = typed_orders(spark, data_dir, distinct=True)
    text = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    return sinks.write_records(typed.withColumn("value", text), out_dir).select(*orders.ORDER_RECORD_COLUMNS)


def order_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders with creation date, hour and hour:minute, one per message.
    Copies are dropped after typing, on the output columns."""
    return orders.order_time_buckets(typed_orders(spark, data_dir)).distinct()


def orders_for_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Valid orders created on one day (the filter runs before the copy removal)."""
    ft.check_day(day)
    return order_time_buckets(spark, data_dir).where(F.col("create_date") == F.lit(day))


def order_amount_by_hour(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return orders.order_amount_by_hour(valid_orders(spark, data_dir), day)


def order_amount_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return orders.order_amount_total(valid_orders(spark, data_dir), day)


def order_amount_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_amount_daily_series(valid_orders(spark, data_dir))


def order_amount_by_hour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_amount_by_hour_series(valid_orders(spark, data_dir))


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.repeated_order_ids(valid_orders(spark, data_dir))


def amount_hours_vs_yesterday(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return orders.amount_hours_vs_yesterday(valid_orders(spark, data_dir), day)


def orders_batch_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the order table from the whole order-topic history.

    Writes ``out_dir/table`` partitioned by create_date, replacing only the
    creation dates present, and ``out_dir/quarantine`` with rejected
    messages and their reason.  Returns the table read back.  The topic is
    parsed once: both writes read the typed rows kept on executor disks.
    """
    out_dir = out_dir or new_run_dir(spark, "orders")
    rejected = F.col("reject_reason").isNotNull()
    with reused(orders.served_fields(typed_orders(spark, data_dir))) as typed:
        sinks.overwrite_partitions(orders.order_time_buckets(typed).distinct(), f"{out_dir}/table",
                                   ["create_date"],
                                   cluster_by=["create_date", "kafka_partition", "kafka_offset"])
        quarantine = typed.where(rejected).select(*tables.MESSAGE_COLUMNS, "reject_reason").distinct()
        sinks.write_message_quarantine(quarantine, f"{out_dir}/quarantine")
    return sinks.read_served(spark, f"{out_dir}/table", schemas.ORDER_TABLE) \
        .select(*schemas.ORDER_TABLE_COLUMNS)


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their names.  Used to check the jobs.

# Typed order messages (one per distinct message) and valid bucketed orders.
ORDER_RECORDS_VIEWS = r"""
order_msgs AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, value, published_at
    FROM order_messages WHERE topic = 'order_new'
), order_obj AS (
    SELECT *, coalesce(try(json_type(value)) = 'OBJECT', false) AS is_obj FROM order_msgs
), order_typed AS (
    SELECT topic, kafka_partition, kafka_offset, value, is_obj,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.id')) END AS id,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.userId')) END AS user_id,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.provinceId')) END AS province_id,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.totalAmount')) END AS amount_text,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.orderStatus')) END AS order_status,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.paymentWay')) END AS payment_way,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.createTime')) END AS create_time,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.operateTime')) END AS operate_time,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.expireTime')) END AS expire_time,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.consignee')) END AS consignee,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.consigneeTel')) END AS consignee_tel,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.deliveryAddress')) END AS delivery_address,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.orderComment')) END AS order_comment,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.imgUrl')) END AS img_url,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.trackingNo')) END AS tracking_no,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.parentOrderId')) END AS parent_order_id,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.outTradeNo')) END AS out_trade_no,
        CASE WHEN is_obj THEN try(json_extract_string(value, '$.tradeBody')) END AS trade_body
    FROM order_obj
), order_recs AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(amount_text AS DOUBLE) END AS total_amount,
        CASE WHEN regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(amount_text AS DECIMAL(30, 8)) END AS amount,
        CASE WHEN NOT is_obj THEN 'invalid_json'
             WHEN id IS NULL OR id = '' THEN 'missing_id'
             WHEN create_time IS NULL OR NOT regexp_full_match(
                 create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                 THEN 'bad_create_time'
             WHEN amount_text IS NULL OR NOT regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN 'bad_amount'
        END AS reject_reason
    FROM order_typed
), valid_orders AS (
    SELECT kafka_partition, kafka_offset, id, user_id, province_id, total_amount, order_status,
           payment_way, create_time, substr(create_time, 1, 10) AS create_date,
           substr(create_time, 12, 2) AS create_hour, substr(create_time, 12, 5) AS create_hour_minute,
           amount
    FROM order_recs WHERE reject_reason IS NULL
)
"""
ORDER_RECORDS_CTE = "WITH " + ORDER_RECORDS_VIEWS


ORDER_RECORDS_SQL = ORDER_RECORDS_CTE + """
SELECT kafka_partition, kafka_offset, id, user_id, province_id, total_amount, order_status,
       payment_way, create_time, operate_time, expire_time, consignee, consignee_tel,
       delivery_address, order_comment, img_url, tracking_no, parent_order_id, out_trade_no,
       trade_body, reject_reason
FROM order_recs
"""

ORDER_TIME_BUCKETS_SQL = ORDER_RECORDS_CTE + "SELECT * EXCLUDE (amount) FROM valid_orders"

ORDERS_ON_DAY_SQL = ORDER_RECORDS_CTE + \
    "SELECT * EXCLUDE (amount) FROM valid_orders WHERE create_date = '2024-03-01'"

AMOUNT_PER_HOUR_ON_DAY_SQL = ORDER_RECORDS_CTE + """
SELECT create_date, create_hour, round(sum(amount), 2)::DOUBLE AS amount
FROM valid_orders WHERE create_date = '2024-03-01' GROUP BY create_date, create_hour
"""

AMOUNT_ON_DAY_SQL = ORDER_RECORDS_CTE + """
SELECT '2024-03-01' AS create_date, coalesce(round(sum(amount), 2)::DOUBLE, 0.0) AS amount
FROM valid_orders WHERE create_date = '2024-03-01'
"""

ORDERS_AND_AMOUNT_PER_DAY_SQL = ORDER_RECORDS_CTE + """
SELECT create_date, count(*) AS orders, round(sum(amount), 2)::DOUBLE AS amount
FROM valid_orders GROUP BY create_date
"""

AMOUNT_PER_HOUR_SQL = ORDER_RECORDS_CTE + """
SELECT create_date, create_hour, round(sum(amount), 2)::DOUBLE AS amount
FROM valid_orders GROUP BY create_date, create_hour
"""

ORDERS_AND_AMOUNT_PER_HOUR_SQL = ORDER_RECORDS_CTE + """
SELECT create_date, create_hour, count(*) AS orders, round(sum(amount), 2)::DOUBLE AS amount
FROM valid_orders GROUP BY create_date, create_hour
"""

REPEATED_ORDER_IDS_SQL = ORDER_RECORDS_CTE + """
SELECT id, count(*) AS messages, round(sum(amount), 2)::DOUBLE AS amount_counted
FROM valid_orders GROUP BY id HAVING count(*) > 1
"""

AMOUNT_HOURS_VS_DAY_BEFORE_SQL = ORDER_RECORDS_CTE + """
SELECT create_hour AS hour,
       round(sum(amount) FILTER (WHERE create_date = '2024-03-01'), 2)::DOUBLE AS today,
       round(sum(amount) FILTER (WHERE create_date = '2024-02-29'), 2)::DOUBLE AS yesterday
FROM valid_orders WHERE create_date IN ('2024-03-01', '2024-02-29') GROUP BY create_hour
"""
