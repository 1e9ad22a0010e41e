"""Scores of buyers by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import is_sale
from marketlake.sources.lake import reusable

#: Distinct values that are ranked in one task, about.
VALUES_PER_TASK = 1_000_000


def rows_below(rows: DataFrame, value: str, alias: str) -> DataFrame:
    """(value, alias) per distinct value of a column, where alias is the number of rows with a smaller
    value. Nulls play no part.

    Rows are counted per distinct value. The values are dealt out in order, each part makes its
    running total, and the totals of the parts before it are added. So no task ranks all values, and
    equal values get the same number however the rows are spread."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    parts = counts.count() // VALUES_PER_TASK + 1
    dealt = reusable(counts.repartitionByRange(parts, value).withColumn("_part", F.spark_partition_id()))
    # one row per part, not per value
    totals = dealt.groupBy("_part").agg(F.sum("_n").alias("_total"))
    before = totals.select("_part", (F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")).alias("_before"))
    inside = F.sum("_n").over(Window.partitionBy("_part").orderBy(value)) - F.col("_n")
    return dealt.withColumn("_inside", inside).join(before, "_part").select(value, (F.col("_inside") + F.col("_before")).alias(alias))


def buyer_rfm_scores(shop_orders: DataFrame, typed_payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Every buyer with recency_days, n_orders and total_spent, and a score from 1 (worst) to 5 for
    each: r_score, f_score and m_score.

    Purchases are the payments of non-canceled orders whose customer record is known; a repeated row
    counts each time. Recency counts the calendar days from a buyer's latest purchase to the latest
    of all. A score is 1 plus the fifths of all buyers that are strictly worse, rounded down."""
    # summed per order first, so that a buyer with very many payments is no hot key of the joins
    spent = typed_payments.groupBy("order_id").agg(F.sum("payment_value").alias("spent"))
    orders = shop_orders.where(is_sale()).groupBy("order_id", "customer_id").agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("day"), F.count(F.lit(1)).alias("copies")
    )
    people = customers.select("customer_id", "customer_unique_id")
    bought = orders.join(spent, "order_id").join(people, "customer_id")
    buyers = reusable(
        bought.groupBy("customer_unique_id").agg(
            F.max("day").alias("last"),
            F.count(F.lit(1)).alias("n_orders"),
            F.sum(F.col("spent") * F.col("copies")).cast("decimal(20,2)").alias("total_spent"),
        )
    )
    all_ = buyers.agg(F.max("last").alias("latest"), F.count(F.lit(1)).alias("n"))
    scored = buyers
    for value, name in (("last", "r_score"), ("n_orders", "f_score"), ("total_spent", "m_score")):
        fifths = F.floor(F.col("_worse") * 5 / all_.select("n").scalar())
        scores = rows_below(buyers, value, "_worse").select(value, (fifths + 1).cast("int").alias(name))
        scored = scored.join(scores, value)
    recency = F.datediff(all_.select("latest").scalar(), F.col("last")).alias("recency_days")
    return scored.select("customer_unique_id", recency, "n_orders", "total_spent", "r_score", "f_score", "m_score")
