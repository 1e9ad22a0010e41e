"""Approximate queries against brute-force exact answers, and the least-squares model
against numpy's solver on the same training rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlake.plans import queries as q
from tests.conftest import data_dir, duck_over

FOLDERS = ["sf0.001", "sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("sf", FOLDERS)
def test_delivery_day_quantiles_within_rank_tolerance(spark, sf):
    root = f"{data_dir()}/{sf}"
    got = {r["month_year"]: r for r in q.approx_delivery_days_quantiles(spark, root).collect()}
    con = duck_over(root)
    exact = con.execute(
        """SELECT strftime(order_purchase_timestamp, '%Y-%m') AS m,
                  list(CAST(datediff('day', order_purchase_timestamp, order_delivered_customer_date) AS INTEGER)
                       ORDER BY 1) AS d
           FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
           GROUP BY 1"""
    ).fetchall()
    assert set(got) == {m for m, _ in exact}
    for month, days in exact:
        days = sorted(days)
        n = len(days)
        row = got[month]
        assert row["n_orders"] == n
        slack = max(1, math.floor(0.01 * n))
        for quantile, value in ((0.5, row["median_days"]), (0.9, row["p90_days"])):
            target = math.ceil(quantile * n)
            ranks = [i + 1 for i, v in enumerate(days) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (month, quantile, value)


@pytest.mark.parametrize("sf", FOLDERS)
def test_active_buyers_within_three_percent(spark, sf):
    root = f"{data_dir()}/{sf}"
    got = dict(tuple(r) for r in q.approx_monthly_active_buyers(spark, root).collect())
    exact = dict(
        duck_over(root)
        .execute(
            """SELECT strftime(o.order_purchase_timestamp, '%Y-%m'), count(DISTINCT c.customer_unique_id)
               FROM shop_orders o JOIN order_payments p ON p.order_id = o.order_id
               JOIN customers c ON c.customer_id = o.customer_id
               WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled' GROUP BY 1"""
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= max(1, 0.03 * n), (month, got[month], n)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_review_model_is_least_squares(spark, sf):
    root = f"{data_dir()}/{sf}"
    got = dict(tuple(r) for r in q.review_score_model(spark, root).collect())
    rows = [
        r
        for r in q.deliveries_reviews_mart(spark, root).collect()
        if r["delay_days"] is not None and r["review_score"] is not None
    ]
    x = np.array([[1.0, r["delay_days"], 1.0 if r["is_late"] else 0.0] for r in rows])
    y = np.array([float(r["review_score"]) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-9)
    assert got["delay_days"] == pytest.approx(beta[1], rel=1e-9)
    assert got["is_late"] == pytest.approx(beta[2], rel=1e-9)


def test_review_model_on_rows_built_here(spark):
    from marketlake.operators.analytics import review_score_model

    # made-up deliveries on an exact plane: score = 5 - 0.25 x days - 1 x late
    data = [(f"o{i}", d, late, int(5 - 0.25 * d - (1 if late else 0)))
            for i, (d, late) in enumerate([(0, False), (4, False), (8, True), (12, True), (4, True), (8, False)])]
    df = spark.createDataFrame(data, "order_id string, delay_days int, is_late boolean, review_score smallint")
    got = dict(tuple(r) for r in review_score_model(df).collect())
    assert got == pytest.approx({"intercept": 5.0, "delay_days": -0.25, "is_late": -1.0})
    singular = spark.createDataFrame([("a", 1, False, 4)], df.schema)
    assert all(v is None for v in dict(tuple(r) for r in review_score_model(singular).collect()).values())
