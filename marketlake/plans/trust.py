"""Rows whose references resolve, apart from those whose references don't.

Joined reports silently lose a line whose product, seller, order or customer is missing. Here each row is
judged once. Accepted and quarantined rows of a table are written by the same job under one commit, so
together they always make up the input.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources import read_layer, write_layer
from marketlake.sources.lake import reusable

LAYER, ACCEPTED = "trusted", "is_accepted"

#: The table that each column refers to. Orders come first, as the others refer to accepted orders.
REFERENCES = {
    "shop_orders": {"customer_id": "customers"},
    "order_items": {"order_id": "shop_orders", "product_id": "products", "seller_id": "sellers"},
    "order_payments": {"order_id": "shop_orders"},
    "order_reviews": {"order_id": "shop_orders"},
}
#: What tells the rows of one order apart.
LINES = {"order_items": "order_item_id", "order_payments": "payment_sequential", "order_reviews": "review_id"}


def judge(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of the referring tables with `broken`, the names of the columns whose reference doesn't
    resolve, and is_accepted, whether there are none. A null resolves to nothing, and an order that isn't
    accepted resolves nothing either."""
    keys = {name: tables[name].select(key).distinct() for name, key in (("customers", "customer_id"), ("products", "product_id"), ("sellers", "seller_id"))}
    judged = {}
    for name, references in REFERENCES.items():
        rows = tables[name]
        columns = rows.columns
        for column, target in references.items():
            rows = rows.join(keys[target].withColumn(f"_{column}", F.lit(True)), column, "left")
        broken = F.array_compact(F.array(*(F.when(F.col(f"_{c}").isNull(), F.lit(c)) for c in sorted(references))))
        judged[name] = rows.select(*columns, broken.alias("broken")).withColumn(ACCEPTED, F.size("broken") == 0)
        if name == "shop_orders":
            keys[name] = reusable(judged[name].where(ACCEPTED).select("order_id").distinct())
    return judged


def build_trusted(tables: Mapping[str, DataFrame], lake_root: str) -> str:
    """Judge the rows and write them to the layer `trusted`; returns the id of the run."""
    return write_layer(judge(tables), lake_root, LAYER)


def accepted(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The accepted rows of each referring table."""
    stored = read_layer(spark, lake_root, LAYER, REFERENCES)
    return {name: df.where(ACCEPTED).drop("broken", ACCEPTED) for name, df in stored.items()}


def quarantine(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The quarantined rows of each referring table, with the reason in `broken`. The scan skips blocks of
    accepted rows."""
    return {name: df.where(~F.col(ACCEPTED)).drop(ACCEPTED) for name, df in read_layer(spark, lake_root, LAYER, REFERENCES).items()}


def quarantine_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per distinct quarantined row: its table, order_id and line, the broken columns, and n_rows,
    how often it occurs."""
    parts = []
    for name, df in quarantine(spark, lake_root).items():
        line = F.col(LINES[name]).cast("string") if name in LINES else F.lit(None).cast("string")
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counted.select(F.lit(name).alias("table"), "order_id", line.alias("line"), "broken", "n_rows"))
    return reduce(DataFrame.unionAll, parts)
