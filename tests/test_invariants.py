"""Invariants that hold on any data: totals agree, shares add up, silver keeps every row,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marketlake.plans import queries as q
from marketlake.schemas import RAW_TABLES
from marketlake.sources import read_tables


def one(df):
    (row,) = df.collect()
    return row[0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revenue_series_agree(spark, request, folder):
    root = request.getfixturevalue(folder)
    total = one(q.total_revenue(spark, root))
    assert sum(r["monthly_CA"] for r in q.monthly_revenue_share(spark, root).collect()) == total
    assert sum(r["annual_CA"] for r in q.annual_revenue(spark, root).collect()) == total
    by_state = sum(r["CA"] for r in q.revenue_by_state(spark, root).collect())
    by_month_state = sum(r["CA"] for r in q.monthly_revenue_by_state(spark, root).collect())
    assert by_state == by_month_state <= total
    assert one(q.total_item_revenue(spark, root)) == sum(r[1] for r in q.monthly_item_revenue(spark, root).collect())


@pytest.mark.parametrize(
    "name", ["monthly_revenue_share", "annual_revenue_share", "payment_mix", "lateness_impact_share"]
)
def test_shares_sum_to_100(spark, sf001, name):
    shares = [r["percentage"] for r in getattr(q, name)(spark, sf001).collect()]
    assert abs(sum(shares) - 100) <= 0.005 * len(shares)


def test_silver_keeps_every_row_and_centroids_are_unique(spark, odd):
    raw = read_tables(spark, odd, RAW_TABLES)
    for name, fn in [
        ("shop_orders", q.repaired_orders), ("order_payments", q.recode_payment_types),
        ("order_items", q.typed_order_items), ("order_reviews", q.typed_reviews),
        ("products", q.products_with_english_category), ("customers", q.customers_with_coordinates),
        ("sellers", q.sellers_with_coordinates),
    ]:
        assert fn(spark, odd).count() == raw[name].count(), name
    centroids = q.zip_centroids(spark, odd)
    assert centroids.count() == centroids.select("geolocation_zip_code_prefix").distinct().count()


@pytest.mark.parametrize(
    "name", ["zip_centroids", "monthly_revenue_share", "seller_lateness", "revenue_rollup_by_location", "delivery_kpis"]
)
def test_repartitioned_input_gives_the_same_result(spark, odd, tmp_path, name):
    shuffled_root = str(tmp_path)
    for t, df in read_tables(spark, odd, RAW_TABLES).items():
        df.repartition(7).write.parquet(f"{shuffled_root}/{t}.parquet")
    a = sorted(map(tuple, getattr(q, name)(spark, odd).collect()), key=repr)
    b = sorted(map(tuple, getattr(q, name)(spark, shuffled_root).collect()), key=repr)
    assert a == b


def test_rerun_gives_the_same_result(spark, odd):
    a = q.headline_kpis(spark, odd).collect()
    b = q.headline_kpis(spark, odd).collect()
    assert a == b and isinstance(a[0]["total_revenue"], Decimal)
