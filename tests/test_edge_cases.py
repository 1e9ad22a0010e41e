"""Edge cases on rows built here: empty input, no approvals, zero totals, overflowing
casts, half-way rounding and ties at the cut."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F

from marketlake.functions import percentage, round_half_even_ratio, to_money
from marketlake.operators import cleaning, kpis, marts
from marketlake.schemas import RAW_DDL

ORDERS = RAW_DDL["shop_orders"]


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_empty_orders(spark):
    empty = orders(spark, [])
    assert cleaning.mean_approval_gap(empty).collect()[0]["gap_seconds"] is None
    assert cleaning.repaired_orders(empty).count() == 0
    pays = spark.createDataFrame([], RAW_DDL["order_payments"])
    sales = marts.sales(empty, cleaning.recode_payment_types(pays))
    assert kpis.total_revenue(sales).collect()[0]["total"] is None
    assert kpis.monthly_revenue_share(sales).count() == 0
    assert kpis.average_cart_payments(sales).collect()[0]["average_cart"] is None


def test_no_approvals_changes_nothing(spark):
    t = dt.datetime(2022, 1, 1, 10)
    df = orders(spark, [("o1", "c1", "delivered", t, None, None, None, t), ("o2", "c1", "delivered", t, None, None, None, t)])
    assert [r["order_approved_at"] for r in cleaning.repaired_orders(df).collect()] == [None, None]


def test_status_spellings_are_not_delivered(spark):
    t = dt.datetime(2022, 1, 1, 10)
    a = dt.datetime(2022, 1, 1, 11)
    rows = [("o1", "c", s, t, None, None, None, t) for s in ["Delivered", "DELIVERED", "delivered ", None]]
    rows.append(("o9", "c", "delivered", t, a, None, None, t))
    repaired = {r["order_status"]: r["order_approved_at"] for r in cleaning.repaired_orders(orders(spark, rows)).collect()}
    assert repaired == {"Delivered": None, "DELIVERED": None, "delivered ": None, None: None, "delivered": a}


def test_zero_total_gives_null_share(spark):
    df = spark.createDataFrame([("a", D("0.00")), ("b", D("0.00"))], "k string, v decimal(20,2)")
    assert [r["percentage"] for r in kpis.with_share(df, "v").collect()] == [None, None]


def test_money_rounds_half_up_from_decimal_text(spark):
    df = spark.createDataFrame([(35.005,), (2.675,), (1.005,), (0.0,), (12.344999,)], "x double")
    assert [r[0] for r in df.select(to_money("x")).collect()] == [D("35.01"), D("2.68"), D("1.01"), D("0.00"), D("12.34")]


def test_overflowing_cast_raises_and_safe_cast_nulls(spark):
    items = spark.createDataFrame(
        [("o", 40000, "p", "s", None, 1.0, 1.0)], RAW_DDL["order_items"]
    )
    with pytest.raises((ArithmeticException, NumberFormatException, Exception)):
        cleaning.typed_order_items(items).collect()
    safe = cleaning.cast_columns(items, {"order_item_id": "smallint"}, safe=True)
    assert safe.collect()[0]["order_item_id"] is None


@pytest.mark.parametrize(
    "part,total,want",
    [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (1, 800, 0.13), (-1, 800, -0.13), (-1, 8, -12.5), (0, 5, 0.0), (7, 7, 100.0)],
)
def test_percentage_rounds_half_up_exactly(spark, part, total, want):
    df = spark.createDataFrame([(part, total)], "p bigint, t bigint")
    assert df.select(percentage(F.col("p"), F.col("t"))).collect()[0][0] == want


@pytest.mark.parametrize("total,count,want", [(7202, 4, 1800), (7206, 4, 1802), (-3, 2, -2), (-5, 2, -2), (5, 3, 2), (0, 0, None)])
def test_half_even_ratio(spark, total, count, want):
    df = spark.createDataFrame([(total, count)], "s bigint, n bigint")
    assert df.select(round_half_even_ratio(F.col("s"), F.col("n"))).collect()[0][0] == want


def test_ties_at_the_cut_break_by_id(spark):
    rows = [(f"o{i}", f"p{i}", None, D("10.00"), f"s{i}", "c", "S") for i in (3, 1, 2)]
    mart = spark.createDataFrame(
        rows,
        "order_id string, product_id string, product_category_name_english string, price decimal(10,2), "
        "seller_id string, seller_city string, seller_state string",
    )
    assert [r["seller_id"] for r in kpis.top_sellers(mart, 2).collect()] == ["s1", "s2"]
    shares = kpis.top_sellers_share(mart, 2).collect()
    assert [r["percentage"] for r in shares] == [33.33, 33.33]
