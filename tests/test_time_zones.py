"""Results do not depend on the session time zone: month labels, day counts, gaps and
repairs read the zone-free timestamps directly."""

from __future__ import annotations

import pytest

from marketlake.compare import diff_rows
from marketlake.plans import queries
from tests.conftest import duck_over
from tests.test_reference_sql import SQL

TIME_QUERIES = ["mean_approval_gap", "repaired_orders", "monthly_revenue_share", "deliveries_reviews_mart",
                "approx_delivery_days_quantiles", "annual_revenue"]


@pytest.fixture
def sao_paulo(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", TIME_QUERIES)
def test_same_result_in_a_daylight_saving_zone(sao_paulo, sf001, name):
    df = getattr(queries, name)(sao_paulo, sf001)
    got = [tuple(r) for r in df.collect()]
    if name in SQL:
        expected = duck_over(sf001).execute(SQL[name]).fetchall()
    else:
        sao_paulo.conf.set("spark.sql.session.timeZone", "UTC")
        expected = [tuple(r) for r in getattr(queries, name)(sao_paulo, sf001).collect()]
    only_a, only_b = diff_rows(got, expected)
    assert not only_a and not only_b
