"""Declared schemas of every input table, wire format and served table.

Inputs are always read with these schemas, never inferred, so a malformed
file fails loudly instead of silently changing a column's type, and served
tables read back with their text labels intact ("09" stays "09").
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()
_D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Topic messages as a consumer reads them (startup, event and order topics).
TOPIC_MESSAGES = _struct(
    ("topic", _S), ("kafka_partition", _I), ("kafka_offset", _L),
    ("msg_key", _S), ("value", _S), ("published_at", _TS),
)

# HTTP requests captured at the log collector; the log is form field "log".
LOG_REQUESTS = _struct(
    ("request_id", _L), ("received_at", _TS), ("remote_addr", _S), ("body", _S),
)

CHANGE_COLUMN = _struct(("name", _S), ("value", _S))

# Database change log entries; each element of rows is one after-image.
CHANGE_ENTRIES = _struct(
    ("entry_id", _L), ("log_file", _S), ("log_position", _L), ("executed_at", _TS),
    ("entry_type", _S), ("database_name", _S), ("table_name", _S), ("event_type", _S),
    ("rows", T.ArrayType(T.ArrayType(CHANGE_COLUMN))),
)

SALE_DETAIL_COLUMNS = [
    "user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_price",
    "sku_name", "sku_tm_id", "sku_category1_id", "sku_category2_id",
    "sku_category3_id", "sku_category1_name", "sku_category2_name",
    "sku_category3_name", "spu_id", "sku_num", "order_count", "order_amount", "dt",
]

# Warehouse sales per user, SKU and day, as stored (measures are text).
SALE_DETAIL_DAYCOUNT = _struct(
    *[(c, _L if c == "sku_num" else _S) for c in SALE_DETAIL_COLUMNS]
)

# The same rows after the four casts of the export.
SALE_DETAIL_TYPED = _struct(
    *[
        (c, {"user_age": _I, "sku_price": _D, "sku_num": _L,
             "order_count": _L, "order_amount": _D}.get(c, _S))
        for c in SALE_DETAIL_COLUMNS
    ]
)

# Saved per-day sets of devices already counted as active.
DEVICE_DAY_SEEN = _struct(("log_date", _S), ("mid", _S))

# Shop master data and orders of the warehouse; columns the jobs use.
_NTZ = T.TimestampNTZType()
LINEITEM = _struct(("l_orderkey", _L), ("l_partkey", _L), ("l_quantity", _D), ("l_extendedprice", _D))
ORDERS = _struct(("o_orderkey", _L), ("o_custkey", _L), ("o_orderdate", _NTZ))
PART = _struct(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_retailprice", _D))
CUSTOMER = _struct(("c_custkey", _L), ("c_mktsegment", _S))

INPUT_TABLES: dict[str, T.StructType] = {
    "app_log_messages": TOPIC_MESSAGES,
    "order_messages": TOPIC_MESSAGES,
    "log_requests": LOG_REQUESTS,
    "change_entries": CHANGE_ENTRIES,
    "sale_detail_daycount": SALE_DETAIL_DAYCOUNT,
    "device_day_seen": DEVICE_DAY_SEEN,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "part": PART,
    "customer": CUSTOMER,
}

# Keys of a startup log as the app sends it.  ts is read as a variant so
# that a JSON integer can be told apart from a quoted or fractional value.
STARTUP_WIRE = _struct(
    ("type", _S), ("mid", _S), ("uid", _S), ("os", _S), ("appid", _S),
    ("area", _S), ("ch", _S), ("vs", _S), ("ts", T.VariantType()),
)

# Keys that the event counts read from an event log.
EVENT_WIRE = _struct(("evid", _S), ("ts", T.VariantType()))

# Keys of an event log that the action table keeps.
ACTION_WIRE = _struct(
    ("type", _S), ("mid", _S), ("uid", _S), ("os", _S), ("appid", _S), ("area", _S), ("evid", _S),
    ("pgid", T.VariantType()), ("npgid", T.VariantType()), ("itemid", T.VariantType()), ("ts", T.VariantType()),
)
ACTION_COLUMNS = ["kafka_partition", "kafka_offset", "log_date", "log_type", "mid", "uid", "os", "appid", "area",
                  "evid", "pgid", "npgid", "itemid", "ts", "launch_ts", "ch", "vs"]
ACTION_TABLE = _struct(*[
    (c, {"kafka_partition": _I, **dict.fromkeys(["kafka_offset", "pgid", "npgid", "itemid", "ts", "launch_ts"], _L)}.get(c, _S))
    for c in ACTION_COLUMNS])

# Stored topic messages, partitioned by topic and publish_date.
TOPIC_HISTORY = _struct(("topic", _S), ("kafka_partition", _I), ("kafka_offset", _L), ("value", _S),
                        ("published_at", _TS), ("publish_date", _S))

# Rejected topic messages, partitioned by publish_date.
REJECTED_MESSAGES = T.StructType([*TOPIC_HISTORY.fields, T.StructField("reject_reason", _S)])

# Every device on the date of its first launch ever, partitioned by that date.
NEW_DEVICES = _struct(("mid", _S), ("first_date", _S))

# Order message keys (camelCase, all text) and the snake_case column each fills.
ORDER_KEYS = [
    ("id", "id"), ("userId", "user_id"), ("provinceId", "province_id"),
    ("totalAmount", "total_amount"), ("orderStatus", "order_status"),
    ("paymentWay", "payment_way"), ("createTime", "create_time"),
    ("operateTime", "operate_time"), ("expireTime", "expire_time"),
    ("consignee", "consignee"), ("consigneeTel", "consignee_tel"),
    ("deliveryAddress", "delivery_address"), ("orderComment", "order_comment"),
    ("imgUrl", "img_url"), ("trackingNo", "tracking_no"),
    ("parentOrderId", "parent_order_id"), ("outTradeNo", "out_trade_no"),
    ("tradeBody", "trade_body"),
]

ORDER_WIRE = _struct(*[(k, _S) for k, _ in ORDER_KEYS])

# Daily-active serving table: each device's first launch of a day.
FIRST_STARTUP_COLUMNS = [
    "log_date", "mid", "uid", "os", "appid", "area", "ch", "vs", "ts",
    "log_hour", "log_hour_minute",
]
FIRST_STARTUP = _struct(*[(c, _L if c == "ts" else _S) for c in FIRST_STARTUP_COLUMNS])

# Order serving table: typed, time-bucketed valid orders.
ORDER_TABLE_COLUMNS = [
    "kafka_partition", "kafka_offset", "id", "user_id", "province_id",
    "total_amount", "order_status", "payment_way", "create_time", "create_date",
    "create_hour", "create_hour_minute",
]
ORDER_TABLE = _struct(
    *[
        (c, {"kafka_partition": _I, "kafka_offset": _L, "total_amount": _D}.get(c, _S))
        for c in ORDER_TABLE_COLUMNS
    ]
)

# Columns of the shop's order table, all text.
ORDER_ROW_COLUMNS = [*(c for _, c in ORDER_KEYS), "activity_reduce_amount"]
# The last change of every order, as the mirrored table keeps it.
ORDER_MIRROR = _struct(("id", _S), ("entry_id", _L), ("row_pos", _I), ("event_type", _S),
                       *((c, _S) for c in ORDER_ROW_COLUMNS if c != "id"), ("part", _I))

# Every state an order had, and DELETE rows that end the state before them.
ORDER_STATE_FIELDS = ["user_id", "province_id", "total_amount", "order_status", "payment_way", "create_time",
                      "operate_time", "tracking_no"]
ORDER_HISTORY = _struct(("id", _S), ("entry_id", _L), ("row_pos", _I), ("event_type", _S), ("valid_from", _TS),
                        ("valid_to", _TS), *((c, _S) for c in ORDER_STATE_FIELDS), ("change_date", _S))

# Launches and actions grouped into visits, partitioned by log_date.
VISITS = _struct(("mid", _S), ("visit_start", _L), ("visit_end", _L), ("log_date", _S), ("launches", _L),
                 ("actions", _L), ("pages", _L), ("ch", _S), ("vs", _S))

# Sales per day, user and product, built from order lines; partitioned by dt.
BUILT_SALE_DETAIL = _struct(
    ("dt", _S), ("user_id", _S), ("sku_id", _S), ("user_level", _S), ("sku_price", _D), ("sku_name", _S),
    ("sku_tm_id", _S), ("sku_category1_name", _S), ("sku_num", _L), ("order_count", _L), ("order_amount", _D))

# Orders published by the capture job, partitioned by topic and entry_date.
CAPTURED_ORDERS = _struct(("entry_id", _L), ("row_pos", _I), ("value", _S), ("topic", _S), ("entry_date", _S))

# Result of the collector ingest, one row per request.
INGESTED_REQUESTS = _struct(
    ("request_id", _L), ("received_at", _TS), ("value", _S), ("topic", _S),
    ("log_type", _S), ("log_date", _S), ("reject_reason", _S),
)
# The same as stored: rejected requests keep their body.
STORED_REQUESTS = T.StructType([*INGESTED_REQUESTS.fields, T.StructField("body", _S)])
