"""Upkeep of silver and gold from exports that hold only new and changed rows.

Silver orders, payments and reviews and the gold marts made of them are kept by the purchase month
of their order. A load finds the orders that it changes, reads the months in which they lie and
writes those anew. A late review thereby reaches the mart row of its old order, and every month
without a change stays as it is on disk.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import month_year
from marketlake.operators import cleaning, marts
from marketlake.sources.lake import new_run_id, reusable
from marketlake.sources.months import MONTH, NO_MONTH, commit_run, read_months, write_run

#: What tells the rows of each table apart.
KEYS = {
    "shop_orders": ["order_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id", "review_id"],
}


def _typed(export: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of an export as silver holds them, once per key."""
    typed = {"shop_orders": lambda df: df, "order_payments": cleaning.recode_payment_types, "order_reviews": cleaning.typed_reviews}
    return {name: typed[name](export[name]).dropDuplicates(keys) for name, keys in KEYS.items()}


def _placed(rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All rows with the purchase month of their order."""
    orders = rows["shop_orders"].withColumn(MONTH, month_year())
    places = orders.select("order_id", MONTH)
    rest = {name: df.join(places, "order_id", "left").fillna(NO_MONTH, [MONTH]) for name, df in rows.items() if name != "shop_orders"}
    return {"shop_orders": orders} | rest


def _values(months: DataFrame) -> set[str]:
    """Distinct months; there are few, however many rows."""
    return {r[0] for r in months.distinct().collect()}


def load_changes(spark: SparkSession, export: Mapping[str, DataFrame], lake_root: str) -> set[str]:
    """Take an export of shop_orders, order_payments and order_reviews into silver and gold, and
    return the months that were written.

    A row whose key is stored replaces the stored one. Repeated rows count once, and rows that are
    stored already change nothing, so loading an export again writes nothing. Payments and reviews
    of an unknown order wait until it arrives. One load runs at a time; one that is stopped leaves
    the lake as it was. Approval times stay as exported, since the mean gap that repairs them moves
    with every load; `cleaning.repaired_orders` mends them on reading."""
    incoming = _typed(export)
    known = read_months(spark, lake_root, "silver/shop_orders")
    if known is not None:
        # of all stored orders, only ids and months are read, to learn where the export belongs
        near = _months_of(known, incoming) | {NO_MONTH}
        for name, df in incoming.items():
            stored = read_months(spark, lake_root, f"silver/{name}", near)
            if stored is not None:
                same = reduce(lambda a, b: a & b, [df[c].eqNullSafe(stored[c]) for c in df.columns])
                incoming[name] = df.join(stored, (df["order_id"] == stored["order_id"]) & same, "left_anti")
    changed = {name: reusable(df) for name, df in incoming.items()}
    if all(df.isEmpty() for df in changed.values()):
        return set()
    months = _values(changed["shop_orders"].select(month_year())) | {NO_MONTH}
    if known is not None:
        months |= _months_of(known, changed)
    merged = {name: _merged(read_months(spark, lake_root, f"silver/{name}", months), df, KEYS[name]) for name, df in changed.items()}
    run = new_run_id()
    silver = write_run({f"silver/{name}": df for name, df in _placed(merged).items()}, lake_root, run)
    gold = write_run({f"gold/{name}": df for name, df in _marts(silver).items()}, lake_root, run)
    commit_run(silver | gold, months, lake_root, run)
    return months


def _months_of(orders: DataFrame, rows: Mapping[str, DataFrame]) -> set[str]:
    """Months of the stored orders to which any of these rows belong."""
    ids = reduce(DataFrame.unionAll, [df.select("order_id") for df in rows.values()])
    return _values(orders.select("order_id", MONTH).join(ids, "order_id", "left_semi").select(MONTH))


def _merged(stored: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows, with those of the new rows' keys replaced."""
    return new if stored is None else stored.drop(MONTH).join(new.select(*keys), keys, "left_anti").unionByName(new)


def _marts(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    orders = silver["silver/shop_orders"]
    sales = marts.sales(orders, silver["silver/order_payments"])
    deliveries = marts.deliveries_reviews(orders, silver["silver/order_reviews"])
    return {
        "sales": sales.withColumn(MONTH, F.col("month_year")),
        "deliveries_reviews": deliveries.join(orders.select("order_id", MONTH), "order_id"),
    }


def monthly_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Revenue of each month of the sales mart, with the reviews and late deliveries among the
    orders purchased in it."""
    sales, deliveries = (read_months(spark, lake_root, f"gold/{name}") for name in ("sales", "deliveries_reviews"))
    revenue = sales.groupBy("month_year").agg(F.sum("payment_value").alias("monthly_CA"))
    reviews = deliveries.groupBy(F.col(MONTH).alias("month_year")).agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if("is_late").alias("n_late"))
    return revenue.join(reviews, "month_year", "left").fillna(0, ["n_reviews", "n_late"])
