"""New orders: typed rows from order messages, creation-time buckets and
money sums.

Amounts are summed exactly as decimals and rounded to cents only at the
end, so totals do not depend on the order rows are added in.  Every order
status counts: amounts are gross at creation.  An order sent in two
messages counts twice; a redelivered copy of one message counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import json as fj
from shoplens.functions import text as ftx
from shoplens.functions import time as ft
from shoplens.sources.tables import MESSAGE_COLUMNS

ORDER_RECORD_COLUMNS = (
    ["kafka_partition", "kafka_offset"]
    + [c for _, c in schemas.ORDER_KEYS]
    + ["reject_reason"]
)

# createTime as the shop's database writes it: local wall clock, optionally
# with a fraction of a second.
CREATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def type_orders(df: DataFrame, json_col: str = "value") -> DataFrame:
    """Type order JSON in ``json_col`` and flag unusable rows.

    Adds the 18 snake_case order columns (text as written; ``total_amount``
    a double), a hidden exact ``amount`` decimal and ``reject_reason``:
    'invalid_json', else 'missing_id', else 'bad_create_time', else
    'bad_amount'.  Other columns of ``df`` pass through.
    """
    j = fj.parse_record(F.col(json_col), schemas.ORDER_WIRE)
    parsed = fj.with_parsed(df, "_j", j)
    bad_json = fj.not_an_object(F.col("_j"))
    fields = [F.when(~bad_json, F.col(f"_j.{k}")).alias(c)
              for k, c in schemas.ORDER_KEYS if c != "total_amount"]
    amount_text = F.when(~bad_json, F.col("_j.totalAmount"))
    amount = ftx.numeral_value(amount_text, ftx.DECIMAL_NUMERAL, ftx.AMOUNT_DECIMAL)
    typed = parsed.select(
        "*", *fields,
        F.when(amount_text.rlike(ftx.DECIMAL_NUMERAL), amount_text.try_cast("double"))
        .alias("total_amount"),
        amount.alias("amount"),
        bad_json.alias("_bad_json"),
    ).drop("_j")
    oid, ctime = F.col("id"), F.col("create_time")
    reason = (
        F.when(F.col("_bad_json"), F.lit("invalid_json"))
        .when(oid.isNull() | (oid == ""), F.lit("missing_id"))
        .when(~F.coalesce(ctime.rlike(CREATE_TIME_PATTERN), F.lit(False)), F.lit("bad_create_time"))
        .when(F.col("amount").isNull() | F.col("total_amount").isNull(), F.lit("bad_amount"))
    )
    return typed.withColumn("reject_reason", reason).drop("_bad_json")


def served_fields(typed: DataFrame) -> DataFrame:
    """What the order table and the quarantine need of ``type_orders``' rows;
    only rejected messages keep their text."""
    return typed.select(
        *[c for c in MESSAGE_COLUMNS if c != "value"],
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        *[c for c in schemas.ORDER_TABLE_COLUMNS if c in dict(schemas.ORDER_KEYS).values()],
        "reject_reason",
    )


def order_records(messages: DataFrame) -> DataFrame:
    """Typed order messages, one row per input row, in output column order."""
    return type_orders(messages).select(*ORDER_RECORD_COLUMNS)


def with_create_buckets(df: DataFrame) -> DataFrame:
    """Creation date, hour and hour:minute read from the text as written:
    no time-zone shift, and seconds are never rounded up."""
    ctime = F.col("create_time")
    return df.withColumns({
        "create_date": F.substring(ctime, 1, 10),
        "create_hour": F.substring(ctime, 12, 2),
        "create_hour_minute": F.substring(ctime, 12, 5),
    })


def valid_orders(typed: DataFrame) -> DataFrame:
    """Orders without a reject reason, bucketed by creation time."""
    return with_create_buckets(typed.where(F.col("reject_reason").isNull()))


def order_time_buckets(typed: DataFrame) -> DataFrame:
    """``valid_orders`` projected to the order-table columns."""
    return valid_orders(typed).select(*schemas.ORDER_TABLE_COLUMNS)


def served_amount(df: DataFrame) -> Column:
    """Exact decimal amount of a row: the hidden ``amount`` when present,
    else the served double read back as a decimal."""
    if "amount" in df.columns:
        return F.col("amount")
    return F.col("total_amount").cast(ftx.AMOUNT_DECIMAL)


def cents(total: Column) -> Column:
    """Exact decimal sum rounded to cents, as double."""
    return F.round(total, 2).cast("double")


def distinct_order_messages(orders: DataFrame, *keep: str) -> DataFrame:
    """Narrow rows (message position, ``keep`` columns, exact amount), one per
    message: redelivered copies dropped after projection, so the shuffle
    carries only what the sum needs."""
    return orders.select(
        "kafka_partition", "kafka_offset", *keep, served_amount(orders).alias("amount")
    ).distinct()


def order_amount_by_hour_series(orders: DataFrame) -> DataFrame:
    """(create_date, create_hour, amount) for every creation hour with orders."""
    msgs = distinct_order_messages(orders, "create_date", "create_hour")
    return msgs.groupBy("create_date", "create_hour").agg(cents(F.sum("amount")).alias("amount"))


def order_amount_by_hour(orders: DataFrame, day: str) -> DataFrame:
    """(create_date, create_hour, amount) of one creation day."""
    ft.check_day(day)
    return order_amount_by_hour_series(orders.where(F.col("create_date") == F.lit(day)))


def order_amount_total(orders: DataFrame, day: str) -> DataFrame:
    """Exactly one row: (day, amount); 0.0 when the day has no orders."""
    ft.check_day(day)
    msgs = distinct_order_messages(orders.where(F.col("create_date") == F.lit(day)))
    return msgs.agg(
        F.lit(day).alias("create_date"),
        F.coalesce(cents(F.sum("amount")), F.lit(0.0)).alias("amount"),
    )


def order_amount_daily_series(orders: DataFrame) -> DataFrame:
    """(create_date, orders, amount) for every creation date with orders."""
    msgs = distinct_order_messages(orders, "create_date")
    return msgs.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        cents(F.sum("amount")).alias("amount"),
    )


def repeated_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids carried by two or more distinct messages, with the amount
    the metrics counted for them.  Copies of one message are one message."""
    msgs = distinct_order_messages(orders, "topic", "id") if "topic" in orders.columns \
        else distinct_order_messages(orders, "id")
    return (
        msgs.groupBy("id")
        .agg(F.count(F.lit(1)).alias("messages"), cents(F.sum("amount")).alias("amount_counted"))
        .where(F.col("messages") > 1)
    )


def hours_vs_day_before(hourly: DataFrame, day: str, date_col: str, hour_col: str,
                        value: Column) -> DataFrame:
    """(hour, today, yesterday) from rows of ``day`` and the day before;
    each side null where that day has no row for the hour."""
    ft.check_day(day)
    yesterday = ft.day_before(day)
    d = F.col(date_col)
    return (
        hourly.where((d == F.lit(day)) | (d == yesterday))
        .groupBy(F.col(hour_col).alias("hour"))
        .agg(
            F.sum(F.when(d == F.lit(day), value)).alias("today"),
            F.sum(F.when(d == yesterday, value)).alias("yesterday"),
        )
    )


def amount_hours_vs_yesterday(orders: DataFrame, day: str) -> DataFrame:
    """Order amount per creation hour for ``day`` beside the day before."""
    yesterday = ft.day_before(day)
    d = F.col("create_date")
    two_days = orders.where((d == F.lit(day)) | (d == yesterday))
    msgs = distinct_order_messages(two_days, "create_date", "create_hour")
    out = hours_vs_day_before(msgs, day, "create_date", "create_hour", F.col("amount"))
    return out.select("hour", cents(F.col("today")).alias("today"),
                      cents(F.col("yesterday")).alias("yesterday"))
