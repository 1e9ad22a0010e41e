"""Raw CSV exports written here with Python's csv module (quotes doubled, CR LF and LF
inside quoted fields) load into bronze unchanged, and the layered lake replaces layers
whole: a run stopped before its commit stays invisible."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.compare import diff_rows
from marketlake.plans import jobs
from marketlake.schemas import RAW_TABLES
from marketlake.sources import read_layer, write_layer
from marketlake.sources.lake import ConcurrentWrite, find_run, latest_run
from tests import micro

# Made-up review texts exercising what a CSV export must carry through.
ODD_TEXTS = [
    'said "great"\nsecond line',
    "crlf line one\r\nline two",
    "  leading and trailing  ",
    "comma, inside",
    "emoji 🎉 and accents ação",
    "   ",
    "",
    None,
]


def _csv_value(v):
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def write_raw(root, tables):
    for name, rows in tables.items():
        folder = root / name
        folder.mkdir(parents=True)
        cols = [c.strip().split(" ")[0] for c in micro.RAW_DDL[name].split(",")]
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
            w.writerow(cols)
            for r in rows:
                # an empty string is written quoted so it reads back as "" rather than null
                w.writerow(['""' if v == "" else _csv_value(v) for v in r])
    # csv.writer doubles the quotes of '""'; undo that for the empty-string marker
    for name in tables:
        p = root / name / f"{name}.csv"
        with open(p, encoding="utf-8", newline="") as f:
            text = f.read()
        with open(p, "w", encoding="utf-8", newline="") as f:
            f.write(text.replace('""""""', '""'))


@pytest.fixture(scope="module")
def raw_tables():
    tables = micro.rows_typed()
    reviews = list(tables["order_reviews"])
    for i, text in enumerate(ODD_TEXTS):
        reviews.append((f"x{i}", "o1", 3, None, text, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)))
    tables["order_reviews"] = reviews
    return tables


@pytest.fixture(scope="module")
def lake(tmp_path_factory, raw_tables):
    root = tmp_path_factory.mktemp("lake")
    write_raw(root / "raw", raw_tables)
    return root


@pytest.fixture(scope="module")
def bronze_report(spark, lake):
    """Bronze built once for the module's tests, with its report."""
    return dict(map(tuple, jobs.build_bronze(spark, str(lake / "raw"), str(lake / "lake")).collect()))


@pytest.fixture(scope="module")
def silver_report(spark, lake, bronze_report):
    return dict(map(tuple, jobs.build_silver(spark, str(lake / "lake")).collect()))


def test_bronze_equals_source(spark, lake, raw_tables, bronze_report):
    report = bronze_report
    assert report == {name: len(rows) for name, rows in raw_tables.items()}
    bronze = read_layer(spark, str(lake / "lake"), "bronze", RAW_TABLES)
    for name, rows in raw_tables.items():
        got = [tuple(r) for r in bronze[name].collect()]
        only_bronze, only_source = diff_rows(got, rows)
        assert not only_bronze and not only_source, (name, list(only_bronze)[:2], list(only_source)[:2])
    texts = [r[0] for r in bronze["order_reviews"].select("review_comment_message").collect()]
    assert "crlf line one\r\nline two" in texts and "" in texts and "   " in texts


def test_silver_and_gold_keep_counts_and_rerun_replaces(spark, lake, raw_tables, silver_report):
    lake_root = str(lake / "lake")
    silver = silver_report
    assert silver == {n: len(raw_tables[n]) for n in silver} and len(silver) == 7
    gold = dict(map(tuple, jobs.build_gold(spark, lake_root).collect()))
    first = latest_run(spark, lake_root, "gold")
    again = dict(map(tuple, jobs.build_gold(spark, lake_root).collect()))
    assert gold == again and latest_run(spark, lake_root, "gold") > first
    # the fixture's marts, plus the eight extra reviews of delivered order o1
    assert gold == {"sales": 7, "sales_items": 9, "deliveries_reviews": 5 + 8, "products_sellers": 7, "geo_customers": 7}


def test_uncommitted_run_is_invisible(spark, lake, silver_report):
    lake_root = str(lake / "lake")
    before = read_layer(spark, lake_root, "silver", ["shop_orders"])["shop_orders"].count()
    # a run that wrote a table and stopped before its commit marker
    partial = spark.range(3).withColumn("order_id", F.col("id").cast("string"))
    partial.write.parquet(f"{lake_root}/silver/99999999999999999999-stopped/shop_orders")
    assert read_layer(spark, lake_root, "silver", ["shop_orders"])["shop_orders"].count() == before


def test_write_layer_commits_each_table_version(spark, tmp_path):
    root = str(tmp_path)
    a = write_layer({"t": spark.range(2)}, root, "x")
    b = write_layer({"t": spark.range(5), "u": spark.range(1)}, root, "x")
    c = write_layer({"u": spark.range(4)}, root, "x")
    assert a < b < c
    got = read_layer(spark, root, "x", ["t", "u"])
    assert got["t"].count() == 5 and got["u"].count() == 4


def test_a_write_does_not_undo_another_job_s(spark, tmp_path):
    root, rows = str(tmp_path), lambda n: {"orders": spark.range(n)}
    assert find_run(spark, root, "silver", "orders") is None
    first = write_layer(rows(1), root, "silver", replaces={"orders": None})
    second = write_layer(rows(2), root, "silver", replaces={"orders": first})
    for stale in (None, first):
        with pytest.raises(ConcurrentWrite):
            write_layer(rows(3), root, "silver", replaces={"orders": stale})
    assert find_run(spark, root, "silver", "orders") == second
    assert read_layer(spark, root, "silver", ["orders"])["orders"].count() == 2


def test_published_audit_is_the_report(spark, lake, bronze_report):
    lake_root = str(lake / "lake")
    report = jobs.publish_bronze_audit(spark, lake_root)
    got = {(r["audit"], r["table"], r["subject"]): r["value"] for r in report.collect()}
    assert got[("row_count", "shop_orders", None)] == 8
    assert got[("duplicate_rows", "geolocation", None)] == 1
    assert got[("date_violation", "shop_orders", "delivered_no_approval")] == 2
    assert got[("zip_collapse", "geolocation", "rows_after")] == 2
    assert got[("join_key", "customers|geolocation", "zip_code_prefix:matched_keys")] == 2


def test_gold_sales_are_month_partitioned_and_feed_kpis(spark, lake, silver_report):
    from marketlake.plans import queries

    lake_root = str(lake / "lake")
    jobs.build_gold(spark, lake_root)
    gold = jobs.read_gold(spark, lake_root)
    assert gold["sales"].columns == ["order_id", "customer_id", "payment_value", "payment_type", "month_year"]
    months = gold["sales"].where("month_year = '2018-04'")
    assert "PartitionFilters: [isnotnull(month_year" in _plan(months) and months.count() == 1
    raw_root = str(lake / "raw_parquet")
    micro.write_tables(spark, raw_root)
    from_gold = jobs.headline_from_gold(spark, lake_root).collect()
    # the lake also holds eight extra reviews of o1, so only sales figures are compared
    fresh = queries.headline_kpis(spark, raw_root).collect()
    for field in ("total_revenue", "average_cart", "top_category", "top_category_pct", "top_payment_type", "top_payment_pct"):
        assert from_gold[0][field] == fresh[0][field], field


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _contents(spark, lake_root):
    gold = jobs.read_gold(spark, lake_root)
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in gold.items()}


def test_run_lake_rerun_after_a_stop_equals_a_clean_run(spark, lake, tmp_path):
    raw_root = str(lake / "raw")
    clean_root, stopped_root = str(tmp_path / "clean"), str(tmp_path / "stopped")
    report = {(r[0], r[1]): r[2] for r in jobs.run_lake(spark, raw_root, clean_root).collect()}
    assert len(report) == 9 + 7 + 5
    clean = _contents(spark, clean_root)
    # a run that finished bronze and silver, then stopped after writing one gold table
    jobs.build_bronze(spark, raw_root, stopped_root).collect()
    jobs.build_silver(spark, stopped_root).collect()
    half = read_layer(spark, stopped_root, "silver", ["shop_orders"])["shop_orders"]
    half.write.parquet(f"{stopped_root}/gold/99999999999999999999-stopped/sales")
    rerun = {(r[0], r[1]): r[2] for r in jobs.run_lake(spark, raw_root, stopped_root).collect()}
    assert rerun == report
    assert _contents(spark, stopped_root) == clean
