"""Results of the analyses and of the orders merge, worked out by hand on small rows."""

from __future__ import annotations

import math
from decimal import Decimal as D

import pytest

from marketlake.operators import analytics
from marketlake.plans import queries as q
from tests import micro


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return micro.write_tables(spark, str(tmp_path_factory.mktemp("micro")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_payments_that_differ_from_the_bill(spark, root):
    # o6 has no payment; o7, of null status, and o8 have no lines
    assert sorted(rows(q.payment_reconciliation(spark, root))) == [
        ("o6", "delivered", D("16.50"), None, D("-16.50")),
        ("o7", None, None, D("9.00"), D("9.00")),
        ("o8", "delivered", None, D("20.00"), D("20.00")),
    ]


def test_buyers_who_come_back(spark, root):
    # u1 returns after 16 months and u2 after 15
    assert rows(q.buyer_retention(spark, root)) == [
        ("2017-01", 0, 2, 100.0), ("2017-01", 15, 1, 50.0), ("2017-01", 16, 1, 50.0), ("2018-03", 0, 1, 100.0),
    ]


def test_words_count_once_per_review(spark):
    # made-up reviews: a word in title and message, accents, digits and emoji between words, no score
    reviews = spark.createDataFrame(
        [(5, "Ótimo", "ótimo 2x BOM"), (2, None, "otimo🙂bom\nbom"), (None, "bom", "bom"), (4, None, None)],
        "review_score int, review_comment_title string, review_comment_message string",
    )
    assert sorted(rows(analytics.review_word_scores(reviews))) == [("bom", 2, 3.5), ("otimo", 1, 2.0), ("x", 1, 5.0), ("ótimo", 1, 5.0)]


def test_revenue_by_month_and_state(spark, root):
    assert rows(q.monthly_revenue_by_state(spark, root)) == [
        ("2017-01", "AA", D("55.00")), ("2017-01", "BB", D("45.00")), ("2018-03", "BB", D("25.00")),
        ("2018-04", "BB", D("70.00")), ("2018-05", "AA", D("20.00")),
    ]


def test_a_buyer_with_two_orders_in_a_year(spark):
    sales = [("a", "c1", "2020-01"), ("a", "c1", "2020-01"), ("b", "c2", "2020-12"), ("c", "c3", "2020-05"), ("d", "c1", "2021-01")]
    people = spark.createDataFrame([("c1", "u"), ("c2", "u"), ("c3", "v")], "customer_id string, customer_unique_id string")
    mart = spark.createDataFrame(sales, "order_id string, customer_id string, month_year string")
    assert rows(analytics.repeat_buyers(mart, people)) == [(2020, 2, 1, 50.0), (2021, 1, 0, 0.0)]


def test_distance_of_a_quarter_of_the_equator(spark):
    orders, items = (micro.frames(spark)[t] for t in ("shop_orders", "order_items"))
    place = "string, geolocation_lat double, geolocation_lng double"
    buyers = spark.createDataFrame([("c1", 0.0, 90.0), ("c2", None, None)], f"customer_id {place}")
    sellers = spark.createDataFrame([("s1", 0.0, 0.0), ("s2", 0.0, 90.0)], f"seller_id {place}")
    got = {(r.order_id, r.seller_id): r.distance_km for r in analytics.delivery_distance(orders, items, buyers, sellers).collect()}
    assert got == {("o1", "s1"): pytest.approx(6371 * math.pi / 2), ("o1", "s2"): pytest.approx(0)}
