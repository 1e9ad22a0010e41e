"""Golden results on the hand-sized fixture, read off its rows by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlake.operators import kpis, marts
from marketlake.plans import queries as q
from tests import micro


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return micro.write_tables(spark, str(tmp_path_factory.mktemp("micro")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_profile(spark, root):
    got = {r[0]: r[1] for r in rows(q.table_profile(spark, root))}
    assert got == {
        "shop_orders": 8, "order_items": 8, "order_payments": 9, "order_reviews": 6, "customers": 3,
        "sellers": 2, "products": 4, "category_names": 2, "geolocation": 4,
    }


def test_join_keys(spark, root):
    got = {r[0] for r in rows(q.join_key_discovery(spark, root))}
    assert got == {"customer_id", "order_id", "product_category_name", "product_id", "seller_id", "zip_code_prefix"}
    zips = {(r[1], r[2]): r[3:] for r in rows(q.join_key_discovery(spark, root)) if r[0] == "zip_code_prefix"}
    assert zips[("customers", "geolocation")] == (3, 2, 2)
    assert zips[("customers", "sellers")] == (3, 2, 1)


def test_null_profile(spark, root):
    got = {(r[0], r[1]): r[2] for r in rows(q.null_profile(spark, root))}
    assert got == {
        ("shop_orders", "order_status"): 1,
        ("shop_orders", "order_approved_at"): 4,
        ("shop_orders", "order_delivered_carrier_date"): 3,
        ("shop_orders", "order_delivered_customer_date"): 4,
        ("products", "product_category_name"): 1,
        ("products", "product_name_lenght"): 1,
        ("products", "product_description_lenght"): 1,
        ("products", "product_photos_qty"): 1,
        ("order_reviews", "review_comment_message"): 4,
    }


def test_nulls_by_status_sorted_null_first(spark, root):
    assert rows(q.nulls_by_status(spark, root)) == [
        (None, 1, 1, 1), ("canceled", 1, 1, 1), ("delivered", 2, 1, 1), ("shipped", 0, 0, 1),
    ]


def test_violations_and_zero_payments(spark, root):
    assert dict(rows(q.order_date_violations(spark, root))) == {
        "delivered_no_approval": 2, "delivered_no_customer_date": 1, "delivered_no_carrier_date": 1,
    }
    assert rows(q.zero_payments(spark, root)) == [("o3", 2, "not_defined", 1, D("0.00"))]


def test_duplicates(spark, root):
    dup = dict(rows(q.duplicate_rows(spark, root)))
    assert dup.pop("geolocation") == 1 and set(dup.values()) == {0}
    assert rows(q.duplicate_zip_prefixes(spark, root)) == [(1001, 3)]
    assert rows(q.geolocation_dedup_summary(spark, root)) == [(4, 2)]


def test_gap_is_rounded_half_to_even(spark, root):
    assert rows(q.mean_approval_gap(spark, root)) == [(1800,)]


def test_repairs(spark, root):
    approved = {r["order_id"]: r["order_approved_at"] for r in q.repaired_orders(spark, root).collect()}
    assert approved["o2"] == dt.datetime(2017, 2, 1, 0, 29)
    assert approved["o8"] == dt.datetime(2018, 5, 2, 10, 30)
    assert approved["o3"] == dt.datetime(2018, 3, 5, 8, 30)
    assert approved["o4"] is None and approved["o7"] is None
    assert approved["o1"] == dt.datetime(2017, 1, 10, 11, 0)
    filled = {r["order_id"]: r["order_approved_at"] for r in q.fill_missing_approvals(spark, root).collect()}
    assert filled["o3"] == dt.datetime(2018, 3, 5, 7, 0)
    fixed = {r["order_id"]: r["order_approved_at"] for r in q.fix_inverted_approvals(spark, root).collect()}
    assert fixed["o2"] is None and fixed["o3"] == dt.datetime(2018, 3, 5, 8, 30)


def test_recode_keeps_zero_amounts(spark, root):
    types = sorted(r[2] for r in rows(q.recode_payment_types(spark, root)))
    assert "not_defined" not in types and types.count("voucher") == 2


def test_centroids_and_enrichment(spark, root):
    assert sorted(rows(q.zip_centroids(spark, root))) == [
        (1001, -24.0, -47.0, "alfa", "AA"), (20002, -22.0, -43.0, "beta", "BB"),
    ]
    english = {r[0]: r[-1] for r in rows(q.products_with_english_category(spark, root))}
    assert english == {"p1": "books", "p2": "games", "p3": None, "p4": None}
    cust = {r[0]: (r[-2], r[-1]) for r in rows(q.customers_with_coordinates(spark, root))}
    assert cust["c3"] == (None, None) and cust["c1"] == (-24.0, -47.0)
    sell = {r[0]: (r[-2], r[-1]) for r in rows(q.sellers_with_coordinates(spark, root))}
    assert sell["s2"] == (None, None) and sell["s1"] == (-24.0, -47.0)


def test_mart_sizes(spark, root):
    sizes = [q.sales_mart, q.sales_items_mart, q.deliveries_reviews_mart, q.products_sellers_mart, q.geo_customers_mart]
    assert [f(spark, root).count() for f in sizes] == [7, 9, 5, 7, 7]


def test_deliveries_mart_rows(spark, root):
    assert sorted(rows(q.deliveries_reviews_mart(spark, root)), key=lambda r: (r[0], r[3])) == [
        ("o1", 5, False, 5), ("o2", 1, True, 1), ("o2", 1, True, 2), ("o3", None, False, 4), ("o6", 10, False, 3),
    ]


def test_item_revenue(spark, root):
    assert q.item_prices(spark, root).count() == 4
    assert rows(q.total_item_revenue(spark, root)) == [(D("105.00"),)]
    assert rows(q.total_item_revenue_exact(spark, root)) == [(D("115.00"),)]
    assert rows(q.monthly_item_revenue(spark, root)) == [("2017-01", D("80.00")), ("2018-03", D("25.00"))]
    assert rows(q.average_cart_items(spark, root)) == [(35.0,)]


def test_delivery_kpis(spark, root):
    assert rows(q.delivery_kpis(spark, root)) == [(4.25, 40.0, 3.0)]
    assert rows(q.lateness_impact(spark, root)) == [(False, 4.0), (True, 1.5)]
    assert rows(q.lateness_impact_share(spark, root)) == [(False, 3, 4.0, 60.0), (True, 2, 1.5, 40.0)]


def test_categories_and_sellers(spark, root):
    assert rows(q.top_categories_share(spark, root)) == [
        (None, D("85.00"), 45.95), ("games", D("70.00"), 37.84), ("books", D("30.00"), 16.22),
    ]
    assert rows(q.top_sellers_share(spark, root)) == [
        ("s2", "delta", "CC", D("130.00"), 70.27), ("s1", "alpha", "AA", D("55.00"), 29.73),
    ]
    assert rows(q.product_revenue_total(spark, root)) == [(D("185.00"),)]


def test_cut_at_n_breaks_ties_by_name_with_null_first(spark, root):
    mart = q.products_sellers_mart(spark, root)
    assert rows(kpis.top_categories(mart, 1)) == [(None, D("85.00"))]
    # share is of all categories, not of the n shown
    assert rows(kpis.top_categories_share(mart, 2))[1] == ("games", D("70.00"), 37.84)


def test_revenue_by_location(spark, root):
    assert rows(q.revenue_by_state(spark, root)) == [("BB", D("140.00")), ("AA", D("75.00"))]
    assert rows(q.revenue_by_city(spark, root)) == [
        ("BB", "beta", D("115.00")), ("AA", "alpha", D("75.00")), ("BB", "gamma", D("25.00")),
    ]
    levels = {(r[0], r[1], r[2]): (r[3], r[4]) for r in rows(q.revenue_rollup_by_location(spark, root))}
    assert levels[("total", None, None)] == (D("215.00"), 5)
    assert levels[("state", "BB", None)] == (D("140.00"), 3)


SALES_VARIANTS = {
    "sales": {
        "by_type": [("credit_card", 3), ("boleto", 2), ("voucher", 2)],
        "annual": [(2017, D("100.00"), 46.51), (2018, D("115.00"), 53.49)],
        "total": D("215.00"),
        "mix": [("credit_card", 3, 42.86), ("boleto", 2, 28.57), ("voucher", 2, 28.57)],
        "monthly": [
            ("2017-01", D("100.00"), 46.51), ("2018-03", D("25.00"), 11.63),
            ("2018-04", D("70.00"), 32.56), ("2018-05", D("20.00"), 9.3),
        ],
        "cart": 43.0,
    },
    "sales_items": {
        "by_type": [("credit_card", 2), ("voucher", 2), ("boleto", 1)],
        "annual": [(2017, D("210.00"), 89.36), (2018, D("25.00"), 10.64)],
        "total": D("235.00"),
        "mix": [("credit_card", 4, 44.44), ("voucher", 4, 44.44), ("boleto", 1, 11.11)],
        "monthly": [("2017-01", D("210.00"), 89.36), ("2018-03", D("25.00"), 10.64)],
        "cart": 235.0 / 3,
    },
}


@pytest.mark.parametrize("variant", sorted(SALES_VARIANTS))
def test_sales_kpis_on_both_marts(spark, root, variant):
    mart = marts.gold_tables(q._silver(spark, root))[variant]
    want = SALES_VARIANTS[variant]
    assert rows(kpis.orders_by_payment_type(mart)) == want["by_type"]
    assert rows(kpis.annual_revenue_share(mart)) == want["annual"]
    assert rows(kpis.total_revenue(mart)) == [(want["total"],)]
    assert rows(kpis.payment_mix(mart)) == want["mix"]
    assert rows(kpis.monthly_revenue_share(mart)) == want["monthly"]
    assert rows(kpis.average_cart_payments(mart)) == [(pytest.approx(want["cart"], rel=1e-12),)]


def test_growth_leaves_gaps_null(spark, root):
    assert rows(q.monthly_revenue_growth(spark, root)) == [
        ("2017-01", D("100.00"), None, None),
        ("2018-03", D("25.00"), None, None),
        ("2018-04", D("70.00"), D("25.00"), 180.0),
        ("2018-05", D("20.00"), D("70.00"), -71.43),
    ]


def test_headline(spark, root):
    (h,) = q.headline_kpis(spark, root).collect()
    assert h["total_revenue"] == D("215.00") and h["average_cart"] == 43.0
    assert (h["top_category"], h["top_category_pct"]) == (None, 45.95)
    assert (h["top_payment_type"], h["top_payment_pct"]) == ("credit_card", 42.86)


def test_seller_lateness_and_categories(spark, root):
    assert rows(q.seller_lateness(spark, root)) == [("s1", 3, 0, 0.0), ("s2", 2, 1, 50.0)]
    # o6's only product is unknown, so its review is credited to no category
    assert rows(q.category_review_scores(spark, root)) == [
        ("games", 3, pytest.approx(8 / 3)), (None, 1, 4.0), ("books", 1, 5.0),
    ]


def test_delivery_performance_by_state(spark, root):
    # AA: o1 (5 days) and o8 (28 days, late); BB: o2 (1 day, late), o3 (no date), o6 (10 days)
    assert rows(q.delivery_performance_by_state(spark, root)) == [
        ("AA", 2, 16.5, 1, 50.0), ("BB", 3, 5.5, 1, 33.33),
    ]


def test_repeat_buyers(spark, root):
    # u1 and u2 buy once in 2017; in 2018 u1, u2 and u3 buy once each
    assert rows(q.repeat_buyers(spark, root)) == [(2017, 2, 0, 0.0), (2018, 3, 0, 0.0)]
