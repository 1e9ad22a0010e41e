"""Physical-plan checks: filters and projections reach the scan, no Python runs in any
query, no cross product is planned, and the large aggregate stays a hash aggregate."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from marketlake.plans import queries as q
from tests.test_reference_sql import SQL


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH = sorted(set(SQL) | {"bronze_audit", "approx_delivery_days_quantiles", "approx_monthly_active_buyers", "review_score_model"})


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_cross_product(spark, sf001, name):
    plan = plan_of(getattr(q, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_status_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(q.total_revenue(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,canceled))" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<order_id:string,order_status:string>" in schemas
    assert "struct<order_id:string,payment_value:double>" in schemas


def test_delivered_filter_is_pushed(spark, sf001):
    plan = plan_of(q.deliveries_reviews_mart(spark, sf001))
    assert "EqualTo(order_status,delivered)" in plan


def test_centroid_points_are_hash_aggregated(spark, sf001):
    plan = plan_of(q.zip_centroids(spark, sf001))
    first_agg = re.findall(r"\(\d+\) (\w+Aggregate)\s*\nInput \[\d+\]: \[geolocation_zip_code_prefix#\d+, geolocation_lat", plan)
    assert first_agg and set(first_agg) == {"HashAggregate"}


def test_fitted_gap_is_a_scalar_subquery(spark, sf001):
    plan = plan_of(q.repaired_orders(spark, sf001))
    assert "Subquery" in plan and "Join" not in plan
