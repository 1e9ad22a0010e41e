"""The command line runs a named query to Parquet and the layer jobs on raw exports."""

from __future__ import annotations

from marketlake.__main__ import main, named_queries
from marketlake.sources import read_layer
from tests import micro
from tests.test_lake import write_raw


def test_query_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "total")
    assert main(["query", "total_revenue", "--tables", sf0001, "--out", out]) == 0
    (row,) = spark.read.parquet(out).collect()
    assert row["total"] is not None
    assert "headline_kpis" in named_queries() and len(named_queries()) >= 69


def test_layer_commands(spark, tmp_path):
    raw, lake = tmp_path / "raw", str(tmp_path / "lake")
    write_raw(raw, micro.rows_typed())
    for argv in (["bronze", "--raw", str(raw), "--lake", lake], ["silver", "--lake", lake],
                 ["gold", "--lake", lake], ["audit", "--lake", lake]):
        assert main(argv) == 0
    assert read_layer(spark, lake, "gold", ["sales"])["sales"].count() == 7
