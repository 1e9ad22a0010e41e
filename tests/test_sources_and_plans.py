"""Raw exports with quoted line breaks, tables opened on demand, and the plan of the seller report."""

import io
from contextlib import redirect_stdout

import pytest

from marketlake.plans import queries as q
from marketlake.sources import read_tables


def test_only_named_tables_are_opened(spark, sf0001, monkeypatch):
    opened = []
    real = type(spark.read).parquet
    monkeypatch.setattr(type(spark.read), "parquet", lambda self, *paths: opened.extend(paths) or real(self, *paths))
    q.typed_payments(spark, sf0001)
    assert [p.rsplit("/", 1)[1] for p in opened] == ["order_payments.parquet"]
    assert len(read_tables(spark, sf0001)) == 9


def test_lines_are_summed_before_they_move_to_their_seller(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = io.StringIO()
        with redirect_stdout(text):
            q.top_sellers(spark, sf0001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = text.getvalue().splitlines()
    at = next(i for i, x in enumerate(lines) if "Exchange hashpartitioning(seller_id" in x)
    assert "partial_sum" in lines[at + 1]


def test_single_line_exports_are_split_across_tasks(spark, tmp_path):
    from marketlake.plans import jobs
    from marketlake.sources import read_layer

    folder = tmp_path / "raw" / "category_names"
    folder.mkdir(parents=True)
    lines = [f"name{i},english{i}" for i in range(2000)]
    (folder / "export.csv").write_text("\n".join(["product_category_name,product_category_name_english", *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        parts = {}
        for single in ((), ("category_names",)):
            lake = str(tmp_path / f"lake{len(single)}")
            jobs.build_bronze(spark, str(tmp_path / "raw"), lake, {"category_names": "category_names"}, single_line_tables=single)
            names = read_layer(spark, lake, "bronze", ["category_names"])["category_names"]
            assert names.distinct().count() == 2000
            parts[single] = len(names.inputFiles())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts[()] == 1 and parts[("category_names",)] > 1
