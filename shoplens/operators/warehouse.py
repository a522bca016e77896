"""Warehouse sale detail: typed rows for export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import text as ftx
from shoplens.operators import orders

# Stored text columns and the type each is cast to for export.
SALE_DETAIL_CASTS = {
    "user_age": (ftx.INTEGER_NUMERAL, "int"),
    "sku_price": (ftx.DECIMAL_NUMERAL, "double"),
    "order_count": (ftx.INTEGER_NUMERAL, "bigint"),
    "order_amount": (ftx.DECIMAL_NUMERAL, "double"),
}


def sale_detail_projection(sales: DataFrame) -> DataFrame:
    """Cast age, price, order count and amount; bind every column by name.

    A value casts when, after trimming white space, it is a plain numeral;
    anything else gives null.  Other columns are copied unchanged and
    repeated rows are kept.
    """
    cols = []
    for c in schemas.SALE_DETAIL_COLUMNS:
        if c in SALE_DETAIL_CASTS:
            pattern, target = SALE_DETAIL_CASTS[c]
            cols.append(ftx.numeral_value(F.col(c), pattern, target, trim=True).alias(c))
        else:
            cols.append(F.col(c))
    return sales.select(*cols)


def category_sales_daily(sales: DataFrame) -> DataFrame:
    """Units, amount and buyers per day at four levels: the whole day (0) and
    one row per category of each of the three levels.

    Ids are null below a row's level.  A null id in the data is a category of
    its own at its level; ``level`` tells it from a subtotal.  Rows equal in
    day, SKU and user are one sale.  Sales are added up per buyer first, so the
    four levels are computed from one row per day, category and buyer.
    """
    amount = ftx.numeral_value(F.col("order_amount"), ftx.DECIMAL_NUMERAL, ftx.AMOUNT_DECIMAL, trim=True)
    ids = [f"category{i}_id" for i in (1, 2, 3)]
    once = sales.select("dt", "sku_id", "user_id", *(F.col(f"sku_{c}").alias(c) for c in ids), "sku_num",
                        amount.alias("amount")).distinct()
    bought = once.groupBy("dt", *ids, "user_id").agg(F.sum("sku_num").alias("units"), F.sum("amount").alias("amount"))
    levels = F.array(*(F.struct(F.lit(n).alias("level"), *(F.when(F.lit(i < n), F.col(c)).alias(c) for i, c in enumerate(ids)))
                       for n in range(4)))
    # one row per buyer again, so that counting rows counts buyers
    buyers = (bought.select("dt", "user_id", "units", "amount", F.inline(levels)).groupBy("dt", "level", *ids, "user_id")
              .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount")))
    return buyers.groupBy("dt", "level", *ids).agg(
        F.sum("units").alias("units"), F.coalesce(orders.cents(F.sum("amount")), F.lit(0.0)).alias("amount"),
        F.count(F.lit(1)).alias("buyers"))


def sale_detail(lines: DataFrame, orders_: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per day, user and product from order lines.

    Lines without an order, a day, a user or a product id are left out; an
    unknown product or user only leaves its own columns null.  The first line
    of each order and product is marked where the join already brought the
    order together, so that counting marks counts orders.  That sorts, which
    takes less memory than adding up per order: few orders have a product
    twice, so hash tables would hold nearly every line.  Values that are no
    finite number add nothing.
    """
    number = lambda name: F.col(name).try_cast(ftx.AMOUNT_DECIMAL)
    dated = orders_.select("o_orderkey", F.col("o_orderdate").cast("date").cast("string").alias("dt"), "o_custkey") \
        .where("dt is not null and o_custkey is not null")
    repeats = Window.partitionBy("l_orderkey", "dt", "o_custkey", "l_partkey").orderBy("l_partkey")
    sold = (lines.where("l_partkey is not null").join(dated, F.col("l_orderkey") == F.col("o_orderkey"))
            .select("dt", "o_custkey", "l_partkey", "l_quantity", "l_extendedprice",
                    (F.row_number().over(repeats) == 1).alias("first")))
    sums = sold.groupBy("dt", "o_custkey", "l_partkey").agg(
        F.coalesce(F.sum(number("l_quantity")).cast("long"), F.lit(0)).alias("sku_num"), F.count_if("first").alias("order_count"),
        F.coalesce(orders.cents(F.sum(number("l_extendedprice"))), F.lit(0.0)).alias("order_amount"))
    named = sums.join(products, F.col("l_partkey") == F.col("p_partkey"), "left") \
        .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
    return named.select(
        "dt", F.col("o_custkey").cast("string").alias("user_id"), F.col("l_partkey").cast("string").alias("sku_id"),
        F.col("c_mktsegment").alias("user_level"), F.col("p_retailprice").alias("sku_price"),
        F.col("p_name").alias("sku_name"), F.col("p_brand").alias("sku_tm_id"),
        F.col("p_type").alias("sku_category1_name"), "sku_num", "order_count", "order_amount")
