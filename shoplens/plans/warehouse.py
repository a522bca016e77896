"""Warehouse sale-detail jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import warehouse
from shoplens.plans import DEFAULT_DAY
from shoplens.sources import sinks, tables
from shoplens.workspace import new_run_dir


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "sale_detail_daycount")


def warehouse_day_scan(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One dt of the sale-detail table, columns as stored."""
    return tables.warehouse_day_scan(sale_detail(spark, data_dir), day)


def sale_detail_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sale-detail rows with age, price, order count and amount typed."""
    return warehouse.sale_detail_projection(sale_detail(spark, data_dir))


def export_day(sales: DataFrame, day: str, target: str, fmt: str = "parquet") -> None:
    """Write day ``day`` of ``sales``, typed, into the dt-partitioned
    ``target``.  Only partition ``day`` is replaced, so exporting a day
    twice leaves the target as after the first export."""
    typed = warehouse.sale_detail_projection(tables.warehouse_day_scan(sales, day))
    sinks.overwrite_partitions(typed, target, ["dt"], fmt=fmt)


def sale_detail_export(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                       out_dir: str | None = None) -> DataFrame:
    """Export one day to ``out_dir/sale_detail``; returns that partition read back."""
    out_dir = out_dir or new_run_dir(spark, "sale-detail-export")
    target = f"{out_dir}/sale_detail"
    export_day(sale_detail(spark, data_dir), day, target)
    back = sinks.read_served(spark, target, schemas.SALE_DETAIL_TYPED)
    return back.where(F.col("dt") == F.lit(day)).select(*schemas.SALE_DETAIL_COLUMNS)


def category_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and buyers per day for each category, with subtotals."""
    return warehouse.category_sales_daily(sale_detail(spark, data_dir))


def sale_detail_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the daily sale-detail table from order lines, orders, products and
    customers: ``out_dir/sale_detail``, partitioned by dt.  A rerun replaces
    the days it covers.  Returns the table read back."""
    out_dir = out_dir or new_run_dir(spark, "sale-detail-build")
    built = warehouse.sale_detail(*(tables.read_table(spark, data_dir, name)
                                    for name in ("lineitem", "orders", "part", "customer")))
    sinks.overwrite_partitions(built, f"{out_dir}/sale_detail", ["dt"], cluster_by=["dt", "user_id"])
    return sinks.read_served(spark, f"{out_dir}/sale_detail", schemas.BUILT_SALE_DETAIL) \
        .select(*schemas.BUILT_SALE_DETAIL.names)


# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their names.  Used to check the jobs.

SALE_DETAIL_ON_DAY_SQL = "SELECT * FROM sale_detail_daycount WHERE dt = '2024-03-01'"

_TYPED_SALE_DETAIL = r"""
SELECT user_id, sku_id, user_gender,
    CASE WHEN regexp_full_match(regexp_replace(user_age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN try_cast(regexp_replace(user_age, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_age,
    user_level,
    CASE WHEN regexp_full_match(regexp_replace(sku_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN try_cast(regexp_replace(sku_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sku_price,
    sku_name, sku_tm_id, sku_category1_id, sku_category2_id, sku_category3_id,
    sku_category1_name, sku_category2_name, sku_category3_name, spu_id, sku_num,
    CASE WHEN regexp_full_match(regexp_replace(order_count, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN try_cast(regexp_replace(order_count, '^\s+|\s+$', '', 'g') AS BIGINT) END AS order_count,
    CASE WHEN regexp_full_match(regexp_replace(order_amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN try_cast(regexp_replace(order_amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS order_amount,
    dt
FROM sale_detail_daycount
"""

TYPED_SALE_DETAIL_SQL = _TYPED_SALE_DETAIL

TYPED_SALE_DETAIL_ON_DAY_SQL = _TYPED_SALE_DETAIL + " WHERE dt = '2024-03-01'"

SALES_PER_CATEGORY_LEVEL_SQL = "WITH sales AS (SELECT DISTINCT * FROM (" + _TYPED_SALE_DETAIL + r""")), priced AS (
    SELECT *, order_amount::DECIMAL(30, 8) AS amount FROM sales
)
SELECT dt, CASE grouping(sku_category1_id, sku_category2_id, sku_category3_id)
               WHEN 7 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS level,
       sku_category1_id AS category1_id, sku_category2_id AS category2_id, sku_category3_id AS category3_id,
       sum(sku_num)::BIGINT AS units, coalesce(round(sum(amount), 2), 0)::DOUBLE AS amount, count(DISTINCT user_id) AS buyers
FROM priced
GROUP BY GROUPING SETS ((dt), (dt, sku_category1_id), (dt, sku_category1_id, sku_category2_id),
                        (dt, sku_category1_id, sku_category2_id, sku_category3_id))
"""

BUILT_SALE_DETAIL_SQL = """
SELECT strftime(o_orderdate, '%Y-%m-%d') AS dt, o_custkey::VARCHAR AS user_id, l_partkey::VARCHAR AS sku_id,
    any_value(c_mktsegment) AS user_level, any_value(p_retailprice) AS sku_price, any_value(p_name) AS sku_name,
    any_value(p_brand) AS sku_tm_id, any_value(p_type) AS sku_category1_name,
    trunc(coalesce(sum(l_quantity) FILTER (isfinite(l_quantity)), 0))::BIGINT AS sku_num,
    count(DISTINCT o_orderkey) AS order_count,
    coalesce(round(sum(CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice::DECIMAL(30, 8) END), 2), 0)::DOUBLE AS order_amount
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN customer ON o_custkey = c_custkey
WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL AND l_partkey IS NOT NULL
GROUP BY dt, o_custkey, l_partkey
"""
