"""Scores, city names, delivery promises and category pairs, worked out by hand or by a plain version."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
from decimal import Decimal as D

import pytest

from marketlake.operators import analytics, buyers, places, promises
from marketlake.schemas import RAW_DDL


def rows(df):
    return [tuple(r) for r in df.collect()]


def order(name, status="delivered", bought=0, took=None, promised=10, customer=None):
    start = dt.datetime(2022, 1, 1, 23)
    later = lambda days: None if days is None else start + dt.timedelta(days=bought + days)
    return (name, customer or name, status, later(0), None, None, later(took), later(promised))


def test_rows_below_counts_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(buyers, "VALUES_PER_TASK", 3)
    values = [5, 1, 1, None, 9, 7, 7, 7, 2, 4, 3, 8]
    found = dict(rows(buyers.rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v", "n")))
    assert found == {v: sum(w is not None and w < v for w in values) for v in values if v is not None}


def test_buyers_with_equal_values_score_the_same(spark):
    # u0 to u3 buy once each, u4 twice and last; the payment of an unknown customer plays no part
    people = spark.createDataFrame([(f"c{i}", f"u{min(i, 4)}", 1, "x", "X") for i in range(6)], RAW_DDL["customers"])
    orders = [order(f"o{i}", bought=10 * (i // 2), customer=f"c{i}") for i in range(6)] + [order("z", bought=99, customer="?")]
    paid = [(f"o{i}", D("7.00") if i < 3 else D("9.50")) for i in range(6)] + [("o0", D("1.00")), ("z", D("1.00"))]
    payments = spark.createDataFrame(paid, "order_id string, payment_value decimal(10,2)")
    scored = buyers.buyer_rfm_scores(spark.createDataFrame(orders, RAW_DDL["shop_orders"]), payments, people)
    assert sorted(rows(scored)) == [
        ("u0", 20, 1, D("8.00"), 1, 1, 3), ("u1", 20, 1, D("7.00"), 1, 1, 1), ("u2", 10, 1, D("7.00"), 3, 1, 1),
        ("u3", 10, 1, D("9.50"), 3, 1, 4), ("u4", 0, 2, D("19.00"), 5, 5, 5),
    ]


def test_buyers_are_not_ranked_in_one_task(spark):
    facts = spark.range(100).selectExpr("id % 7 as v")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        buyers.rows_below(facts, "v", "n").explain()
    single = [line for line in out.getvalue().splitlines() if "Window" in line and "_n#" in line]
    assert single and all("_part" in line for line in single)


def test_spellings_of_a_city(spark):
    # invented spellings: accents as one or two characters, inner and outer white space, a tie
    spelt = ["São  João", "sao joão ", "São João", "SAO JOÃO", "SAO JOÃO", "b", "B", None]
    people = spark.createDataFrame([(str(i), "u", 1, c, "xx" if i % 2 else "XX") for i, c in enumerate(spelt)], RAW_DDL["customers"])
    none = {t: spark.createDataFrame([], RAW_DDL[t]) for t in ("sellers", "geolocation")}
    found = {city: (standard, n) for _, city, standard, n in rows(places.city_spellings({"customers": people, **none}))}
    assert found == {c: ("B" if c in "bB" else "SAO JOÃO", spelt.count(c)) for c in spelt if c}


def test_arrivals_count_orders_still_waiting(spark):
    # arrivals on days 1, 2, 2 and 6; one order has been waiting for 4 days, one for 2
    orders = [order("a", took=1), order("b", took=2), order("c", took=2), order("d", took=6), order("d", took=6)]
    orders += [order("e", "shipped", bought=2), order("f", "created", bought=4), order("g", "canceled"), order("h", took=1, customer="?")]
    people = spark.createDataFrame([(c, c, 1, "x", "X") for c in "abcdefg"], RAW_DDL["customers"])
    curve = rows(promises.delivery_time_curve(spark.createDataFrame(orders, RAW_DDL["shop_orders"]), people))
    shares = [1 - 5 / 6, 1 - 5 / 6 * 3 / 5, 1.0]
    assert [r[:4] for r in curve] == [("X", 1, 6, 1), ("X", 2, 5, 2), ("X", 6, 1, 1)]
    assert [r[4] for r in curve] == pytest.approx(shares)


def test_risk_equals_the_observed_share_of_two_kinds(spark):
    # with one feature of two values the fitted risk is the share of late orders of each value
    orders = [order(f"a{i}", took=6 if i < 1 else 1, promised=5) for i in range(4)] + [order(f"b{i}", took=30 if i < 3 else 1, promised=9) for i in range(5)]
    orders += [order("open", "shipped", promised=5), order("open", "shipped", promised=5), order("new", "created", promised=9), order("gone", "canceled")]
    items = spark.createDataFrame([], "order_id string, order_item_id smallint, freight_value decimal(10,2)")
    found = {r[0]: r[1:] for r in rows(promises.open_order_risk(spark.createDataFrame(orders, RAW_DDL["shop_orders"]), items))}
    assert found["open"] == (5, pytest.approx(0.25)) and found["new"] == (9, pytest.approx(0.6)) and len(found) == 2
    nothing = promises.open_order_risk(spark.createDataFrame([order("x", "shipped")], RAW_DDL["shop_orders"]), items)
    assert rows(nothing) == [("x", 10, None)]


def test_logistic_fit_has_no_slope_left(spark):
    cases = [(x / 7, math.sin(x) * 40, 1 + x % 3, (x * x) % (2 + x % 3)) for x in range(60)]
    b = promises.fit_logistic(spark.createDataFrame(cases, "u double, v double, n int, k int"), ["u", "v"], "n", "k")
    off = [(k - n / (1 + math.exp(-(b[0] + b[1] * u + b[2] * v))), u, v) for u, v, n, k in cases]
    assert [sum(o for o, _, _ in off), sum(o * u for o, u, _ in off), sum(o * v for o, _, v in off)] == pytest.approx([0, 0, 0], abs=1e-7)


def test_categories_bought_together(spark):
    # one order with very many lines, one category alone, lines without a category
    lines = [("big", c) for c in "abc"] * 500 + [("two", "b"), ("two", "a"), ("two", None), ("one", "a"), ("none", None)]
    found = analytics.category_pairs(spark.createDataFrame(lines, "order_id string, product_category_name_english string"))
    assert sorted(rows(found)) == [("a", "b", 2, 2 * 3 / (3 * 2)), ("a", "c", 1, 1 * 3 / (3 * 1)), ("b", "c", 1, 1 * 3 / (2 * 1))]
