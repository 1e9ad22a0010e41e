"""Every query with reference SQL returns the same multiset of rows as DuckDB, at sf0.01
and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from marketlake.compare import diff_rows
from marketlake.plans import queries
from marketlake.plans.sql import all_query_sql
from tests.conftest import data_dir, duck_over

SQL = all_query_sql()
# The last bit may differ: of sin, cos and asin, and of products taken in another order.
ROUNDED = {"delivery_distance", "delivery_time_curve"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    root = f"{data_dir()}/{request.param}"
    return root, duck_over(root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, name):
    root, con = folder
    df = getattr(queries, name)(spark, root)
    result = con.execute(SQL[name])
    assert df.columns == [d[0] for d in result.description]
    expected = result.fetchall()
    rows = [tuple(r) for r in df.collect()]
    only_spark, only_duck = diff_rows(rows, expected, 12 if name in ROUNDED else None)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
