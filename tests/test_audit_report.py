"""The combined audit report holds the same figures as the single audits it gathers."""

from __future__ import annotations

import pytest

from marketlake.plans import queries as q


@pytest.fixture(scope="module", params=["sf001", "odd"])
def report(request, spark):
    root = request.getfixturevalue(request.param)
    rows = q.bronze_audit(spark, root).collect()
    return root, {(r["audit"], r["table"], r["subject"]): r["value"] for r in rows}


def test_report_matches_single_audits(spark, report):
    root, got = report
    for r in q.table_profile(spark, root).collect():
        assert got[("row_count", r["table"], None)] == r["n_rows"]
    nulls = {(r["table"], r["column"]): r["n_null"] for r in q.null_profile(spark, root).collect()}
    assert {(t, c): v for (a, t, c), v in got.items() if a == "null_count"} == nulls
    for r in q.order_date_violations(spark, root).collect():
        assert got[("date_violation", "shop_orders", r["rule"])] == r["n_rows"]
    for r in q.duplicate_rows(spark, root).collect():
        assert got[("duplicate_rows", r["table"], None)] == r["n_duplicates"]
    assert got[("zero_payments", "order_payments", None)] == q.zero_payments(spark, root).count()
    assert got[("repeated_zip_prefixes", "geolocation", None)] == q.duplicate_zip_prefixes(spark, root).count()
    (summary,) = q.geolocation_dedup_summary(spark, root).collect()
    assert got[("zip_collapse", "geolocation", "rows_before")] == summary["rows_before"]
    assert got[("zip_collapse", "geolocation", "rows_after")] == summary["rows_after"]
    for r in q.join_key_discovery(spark, root).collect():
        for measure in ("left_keys", "right_keys", "matched_keys"):
            assert got[("join_key", f"{r['left']}|{r['right']}", f"{r['key']}:{measure}")] == r[measure]
    for r in q.nulls_by_status(spark, root).collect():
        status = "<null>" if r["order_status"] is None else r["order_status"]
        assert got[("nulls_by_status", "shop_orders", f"null_approved={status}")] == r["null_approved"]
