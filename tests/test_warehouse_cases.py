"""Hand-made sale-detail rows: casts, name binding, idempotent export and building from order lines."""

from __future__ import annotations

from shoplens import schemas
from shoplens.operators import warehouse
from shoplens.plans.warehouse import export_day
from shoplens.sources import sinks


def _row(dt, age, price, count, amount):
    base = {c: f"{c}-v" for c in schemas.SALE_DETAIL_COLUMNS}
    base.update(sku_category1_id="c1", sku_category2_id="c2", sku_category3_id="c3",
                user_age=age, sku_price=price, order_count=count, order_amount=amount, dt=dt,
                sku_num=2)
    return tuple(base[c] for c in schemas.SALE_DETAIL_COLUMNS)


# Made-up sale rows, some with unparseable ages, prices, counts and amounts.
ROWS = [
    _row("2024-03-01", "31", " 12.5 ", "3", "1204.50"),
    _row("2024-03-01", "n/a", "7", "x", "1,204.50"),
    _row("2024-03-01", "", "NaN", "-", "-"),
    _row("2024-03-02", None, "1.", "+4", "NaN"),
]


def test_casts_by_name(spark):
    df = spark.createDataFrame(ROWS, schemas.SALE_DETAIL_DAYCOUNT)
    out = [r.asDict() for r in warehouse.sale_detail_projection(df).collect()]
    got = [(r["user_age"], r["sku_price"], r["order_count"], r["order_amount"]) for r in out]
    assert got == [(31, 12.5, 3, 1204.5), (None, 7.0, None, None), (None, None, None, None),
                   (None, None, 4, None)]
    assert all((r["sku_category1_id"], r["sku_category3_id"]) == ("c1", "c3") for r in out)


def test_export_replaces_only_its_day(spark, tmp_path):
    df = spark.createDataFrame(ROWS + [ROWS[0]], schemas.SALE_DETAIL_DAYCOUNT)
    target = str(tmp_path / "sale_detail")
    export_day(df, "2024-03-02", target)
    export_day(df, "2024-03-01", target)
    first = sorted(map(repr, sinks.read_served(spark, target, schemas.SALE_DETAIL_TYPED).collect()))
    export_day(df, "2024-03-01", target)
    second = sorted(map(repr, sinks.read_served(spark, target, schemas.SALE_DETAIL_TYPED).collect()))
    assert first == second
    assert len(second) == 5


def test_build_counts_orders_without_a_hash_table_of_lines(spark):
    # made-up orders: product 5 stands twice in order 1, and order 2 is stored under two days
    lines = spark.createDataFrame([(1, 5, 2.0, 10.0), (1, 5, 1.0, 5.0), (2, 5, 4.0, 20.0), (3, 5, 1.0, None), (9, 5, 1.0, 1.0)],
                                  "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double")
    orders = spark.createDataFrame([(1, 7, "2024-03-01"), (2, 7, "2024-03-01"), (2, 7, "2024-03-02"), (3, 7, "2024-03-01")],
                                   "o_orderkey long, o_custkey long, o_orderdate string")
    parts = spark.createDataFrame([(5, "pen", "b", "t", 1.5)], "p_partkey long, p_name string, p_brand string, p_type string, p_retailprice double")
    customers = spark.createDataFrame([(7, "m")], "c_custkey long, c_mktsegment string")
    built = warehouse.sale_detail(lines, orders, parts, customers)
    found = built.select("dt", "sku_num", "order_count", "order_amount").collect()
    assert sorted(map(tuple, found)) == [("2024-03-01", 8, 3, 35.0), ("2024-03-02", 4, 1, 20.0)]
    plan = built._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "Aggregate(keys=[" in line]
    assert keys and not any("l_orderkey" in k for k in keys)
