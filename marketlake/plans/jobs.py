"""Layer jobs: raw CSV exports to bronze, bronze to silver, silver to gold, and all three
in order. Every layer is written with the commit-marker scheme of `sources.lake`, so a
job stopped part-way leaves the previous layer readable and a rerun replaces it in full.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import cleaning, kpis, marts, quality
from marketlake.schemas import GOLD_TABLES, RAW_TABLES, SILVER_TABLES
from marketlake.sources import read_layer, read_raw_exports, write_layer
from marketlake.sources.lake import reusable

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


def layer_report(spark: SparkSession, lake_root: str, layer: str, names: Iterable[str], run_id: str) -> DataFrame:
    """(table, n_rows) of the tables written by one run, counted from what is on disk."""
    tables = read_layer(spark, lake_root, layer, names, run_id=run_id)
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def build_bronze(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    manifest: Mapping[str, str] | None = None,
    infer: bool = False,
    single_line_tables: Collection[str] = (),
) -> DataFrame:
    """Load the raw CSV exports into bronze unchanged, one Parquet table per export, and
    report their row counts. Types are declared unless `infer` is set. Large files are split
    across tasks, after an extra pass unless `single_line_tables` says that no text holds a line break."""
    raw = read_raw_exports(spark, raw_root, manifest, infer=infer, single_line_tables=single_line_tables)
    run_id = write_layer(raw, lake_root, BRONZE)
    return layer_report(spark, lake_root, BRONZE, raw.keys(), run_id)


def build_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    """Type, repair and enrich the nine bronze tables into seven silver tables and report
    their row counts, which equal the bronze ones: no row is filtered, added or merged.

    The approval gap is fitted once on the bronze orders inside the orders write; the zip
    centroids feed both customers and sellers, so they are materialised once.
    """
    bronze = read_layer(spark, lake_root, BRONZE, RAW_TABLES)
    centroids = reusable(cleaning.zip_centroids(bronze["geolocation"]))
    silver = dict(cleaning.silver_tables(bronze, centroids))
    run_id = write_layer(silver, lake_root, SILVER)
    return layer_report(spark, lake_root, SILVER, SILVER_TABLES, run_id)


# Gold marts written partitioned by purchase month, so monthly reports prune partitions.
MONTH_PARTITIONED = {"sales": ["month_year"], "sales_items": ["month_year"]}


def build_gold(spark: SparkSession, lake_root: str, partition_by_month: bool = True) -> DataFrame:
    """Write the five gold marts from the latest silver layer and report their row counts.

    With `partition_by_month`, the two sales marts are written in one folder per purchase
    month. A rebalance hint on the month lets adaptive execution split a busy month into
    several files and merge small ones before the write, instead of one task per month.
    """
    silver = read_layer(spark, lake_root, SILVER, SILVER_TABLES)
    gold = dict(marts.gold_tables(silver))
    partition_by = MONTH_PARTITIONED if partition_by_month else {}
    for name, cols in partition_by.items():
        gold[name] = gold[name].hint("rebalance", *cols)
    run_id = write_layer(gold, lake_root, GOLD, partition_by=partition_by)
    return layer_report(spark, lake_root, GOLD, GOLD_TABLES, run_id)


def read_gold(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The five gold marts of the latest gold run, with their columns in mart order
    (partition columns come back last from Parquet, so they are put back in place)."""
    tables = read_layer(spark, lake_root, GOLD, GOLD_TABLES)
    order = {
        "sales": ["order_id", "customer_id", "payment_value", "payment_type", "month_year"],
        "sales_items": ["order_id", "customer_id", "payment_type", "payment_value", "price", "month_year"],
    }
    return {name: df.select(*order[name]) if name in order else df for name, df in tables.items()}


def headline_from_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    """Headline KPIs computed from the written gold marts, without redoing the joins."""
    gold = read_gold(spark, lake_root)
    return kpis.headline_kpis(gold["sales"], gold["deliveries_reviews"], gold["products_sellers"])


def run_lake(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    manifest: Mapping[str, str] | None = None,
    single_line_tables: Collection[str] = (),
) -> DataFrame:
    """Raw to bronze, bronze to silver, silver to gold, each layer re-read from the one
    written before it. Returns (layer, table, n_rows) for every written table. For
    `single_line_tables` see `build_bronze`."""
    reports = [
        (BRONZE, build_bronze(spark, raw_root, lake_root, manifest, single_line_tables=single_line_tables)),
        (SILVER, build_silver(spark, lake_root)),
        (GOLD, build_gold(spark, lake_root)),
    ]
    return reduce(
        lambda a, b: a.unionByName(b),
        [r.select(F.lit(layer).alias("layer"), "table", "n_rows") for layer, r in reports],
    )


AUDIT = "audit"


def publish_bronze_audit(spark: SparkSession, lake_root: str) -> DataFrame:
    """Run every data-quality audit over the latest bronze layer in one job, write the
    report as the `bronze_audit` table of the audit layer, and return it as written.
    Audits that concern repairs see the typed and repaired tables."""
    raw = read_layer(spark, lake_root, BRONZE, RAW_TABLES)
    run_id = write_layer({"bronze_audit": quality.audit_report(raw, audit_inputs(raw))}, lake_root, AUDIT)
    return read_layer(spark, lake_root, AUDIT, ["bronze_audit"], run_id=run_id)["bronze_audit"]


def audit_inputs(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw tables after typing and repair, before geolocation is collapsed, plus the typed
    payments before recoding, as the repair audits expect them."""
    return {
        "shop_orders": cleaning.repaired_orders(raw["shop_orders"]),
        "order_items": cleaning.typed_order_items(raw["order_items"]),
        "order_payments": cleaning.recode_payment_types(raw["order_payments"]),
        "order_reviews": cleaning.typed_reviews(raw["order_reviews"]),
        "customers": raw["customers"],
        "sellers": raw["sellers"],
        "products": cleaning.typed_products(raw["products"]),
        "category_names": raw["category_names"],
        "geolocation": raw["geolocation"],
        "order_payments_typed": cleaning.typed_payments(raw["order_payments"]),
    }
