"""Loading exports of new and changed rows: late rows reach their month, the other months stay as
they are on disk, and a second load of the same rows writes nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from marketlake.plans.refresh import load_changes, monthly_report
from marketlake.schemas import RAW_DDL
from marketlake.sources.months import NO_MONTH, read_months, runs_by_month


def day(month, d=5):
    return dt.datetime(2022, month, d, 10)


def order(name, month, status="delivered", took=4, promised=10):
    arrived = day(month) + dt.timedelta(days=took) if status == "delivered" else None
    return (name, f"c-{name}", status, day(month), None, None, arrived, day(month) + dt.timedelta(days=promised))


def export(spark, orders=(), payments=(), reviews=()):
    rows = {
        "shop_orders": list(orders),
        "order_payments": [(o, n, kind, 1, value) for o, n, kind, value in payments],
        "order_reviews": [(f"r-{o}", o, score, None, None, day(1), day(1)) for o, score in reviews],
    }
    return {name: spark.createDataFrame(r, RAW_DDL[name]) for name, r in rows.items()}


def report(spark, root):
    return {r[0]: tuple(r)[1:] for r in monthly_report(spark, root).collect()}


# Invented orders: a is delivered in time, b is under way at first, c is canceled.
FIRST = dict(
    orders=[order("a", 1), order("a", 1), order("b", 2, "shipped"), order("c", 2, "canceled"), order("d", 3)],
    payments=[("a", 1, "not_defined", 10.005), ("a", 1, "not_defined", 10.005), ("b", 1, "boleto", 5.0), ("c", 1, "boleto", 9.0), ("d", 1, "boleto", 1.0), ("late", 1, "boleto", 7.0)],
    reviews=[("a", 5)],
)


def test_changes_reach_their_month_and_leave_the_others(spark, tmp_path):
    root = str(tmp_path)
    assert load_changes(spark, export(spark, **FIRST), root) == {"2022-01", "2022-02", "2022-03", NO_MONTH}
    assert report(spark, root) == {"2022-01": (D("10.01"), 1, 0), "2022-02": (D("5.00"), 0, 0), "2022-03": (D("1.00"), 0, 0)}
    before = runs_by_month(spark, root, "gold/sales")

    # b arrives late and is reviewed; the order of a payment that was there first comes in
    second = export(spark, [order("b", 2, took=30), order("late", 2)], [], [("b", 1)])
    assert load_changes(spark, second, root) == {"2022-02", NO_MONTH}
    assert report(spark, root) == {"2022-01": (D("10.01"), 1, 0), "2022-02": (D("12.00"), 1, 1), "2022-03": (D("1.00"), 0, 0)}
    after = runs_by_month(spark, root, "gold/sales")
    assert {m for m in before if before[m] != after[m]} == {"2022-02", NO_MONTH}
    assert read_months(spark, root, "silver/order_payments", [NO_MONTH]).isEmpty()

    # a review that comes months later reaches the first month
    assert load_changes(spark, export(spark, reviews=[("a", 5), ("d", 2)]), root) == {"2022-03", NO_MONTH}
    assert report(spark, root)["2022-03"] == (D("1.00"), 1, 0)


def test_loading_again_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    load_changes(spark, export(spark, **FIRST), root)
    before = runs_by_month(spark, root, "silver/shop_orders")
    assert load_changes(spark, export(spark, **FIRST), root) == set()
    assert load_changes(spark, export(spark), root) == set()
    assert runs_by_month(spark, root, "silver/shop_orders") == before


def test_a_corrected_purchase_time_moves_the_order(spark, tmp_path):
    root = str(tmp_path)
    load_changes(spark, export(spark, **FIRST), root)
    moved = (*order("a", 1)[:3], day(3), *order("a", 1)[4:])
    assert load_changes(spark, export(spark, [moved]), root) == {"2022-01", "2022-03", NO_MONTH}
    assert report(spark, root) == {"2022-02": (D("5.00"), 0, 0), "2022-03": (D("11.01"), 1, 0)}
