"""The shop day by day: orders under way, and the revenue to expect in the coming weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import is_delivered, is_sale
from marketlake.operators.promises import OPEN
from marketlake.sources.lake import reusable

#: Days before and after a day whose mean revenue is the level that it is compared with.
NEAR = 28


def calendar(first: Column | str, last: Column | str) -> Column:
    """One row `day` for each day from the first to the last; none where one of them is null."""
    return F.explode(F.sequence(first, last)).alias("day")


def daily_open_orders(shop_orders: DataFrame) -> DataFrame:
    """For every day from the first to the last purchase: n_open, the orders under way at its end,
    n_with_carrier, those that the carrier has by then, and n_overdue, those whose promised date has come.

    An order is under way from its purchase to its delivery. Repeated rows count once; delivered orders
    without a delivery date and those neither delivered nor open are left out. No row without orders."""
    arrived = is_delivered() & F.col("order_delivered_customer_date").isNotNull()
    orders = shop_orders.where(arrived | F.col("order_status").isin(*OPEN))
    bought, end = F.to_date("order_purchase_timestamp"), F.when(arrived, F.to_date("order_delivered_customer_date"))
    since = {
        "n_open": bought,
        "n_with_carrier": F.to_date("order_delivered_carrier_date"),
        "n_overdue": F.to_date("order_estimated_delivery_date"),
    }
    # an order adds one to a figure on the day from which it counts, and takes one away on the day of delivery
    steps = []
    for name, day in since.items():
        start = F.when(day.isNotNull(), F.greatest(day, bought))
        counts = start.isNotNull() & (end.isNull() | (start < end))
        steps += [F.struct(F.when(counts, when).alias("day"), F.lit(name).alias("figure"), F.lit(n).alias("n")) for when, n in ((start, 1), (end, -1))]
    changes = orders.dropDuplicates(["order_id"]).select(F.inline(F.array(*steps))).where("day IS NOT NULL")
    per_day = changes.groupBy("day").agg(*(F.sum(F.when(F.col("figure") == name, F.col("n"))).alias(name) for name in since))
    days = orders.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).select(calendar("first", "last"))
    # from here on there is one row per day, however many orders there are
    so_far = Window.orderBy("day")
    return days.join(per_day, "day", "left").select("day", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in since))


def is_black_friday(day: str | Column) -> Column:
    """The day after the fourth Thursday of November."""
    return (F.month(day) == 11) & (F.weekday(day) == 4) & F.dayofmonth(day).between(23, 29)


def revenue_forecast(shop_orders: DataFrame, typed_payments: DataFrame, weeks: int = 52, sale_day: Column | None = None) -> DataFrame:
    """Expected payment revenue of each of the days after the last sale, with the range from `low` to
    `high` in which four of five days lie. A year is the default, so that the next sale days are in it.

    A day's revenue is taken as the recent level times the usual share of its kind: one of the seven
    weekdays or, where `sale_day` (a condition on the column `day`; Black Friday by default) holds, a sale
    day. Shares are learnt by comparing each past day with the ordinary days around it, so growth doesn't
    distort them and sale days don't lift the level. A kind that never occurred counts as an ordinary day.
    Sales are payments of orders that aren't canceled; days without any count as 0. Empty without sales."""
    sale = F.coalesce(is_black_friday("day") if sale_day is None else sale_day, F.lit(False))
    kind = F.when(sale, F.lit(7)).otherwise(F.weekday("day"))
    orders = shop_orders.where(is_sale()).select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
    sums = reusable(orders.join(typed_payments.select("order_id", "payment_value"), "order_id").groupBy("day").agg(F.sum("payment_value").cast("double").alias("revenue")))
    # from here on there is one row per day, however many sales there are
    span = sums.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    past = span.select(calendar("first", "last")).join(sums, "day", "left").fillna(0.0, ["revenue"]).withColumn("kind", kind)
    ordinary = F.when(F.col("kind") < 7, F.col("revenue"))
    around = Window.orderBy("day").rowsBetween(-NEAR, NEAR)
    compared = past.withColumn("share", F.try_divide(F.col("revenue"), F.avg(ordinary).over(around)))
    shares = compared.groupBy("kind").agg(F.avg("share").alias("usual"))
    spread = compared.join(shares, "kind").agg(F.percentile(F.try_divide("share", "usual"), F.array(F.lit(0.1), F.lit(0.9))).alias("spread"))
    recent = past.join(span, F.col("day") > F.date_sub("last", 2 * NEAR)).agg(F.avg(ordinary).alias("level"))
    ahead = span.select(calendar(F.date_add("last", 1), F.date_add("last", 7 * weeks))).withColumn("kind", kind)
    expected = F.col("level") * F.coalesce("usual", F.lit(1.0))
    return ahead.join(shares, "kind", "left").join(recent.join(spread)).select(
        "day",
        (F.col("kind") == 7).alias("is_sale_day"),
        F.round(expected, 2).alias("revenue"),
        F.round(expected * F.col("spread")[0], 2).alias("low"),
        F.round(expected * F.col("spread")[1], 2).alias("high"),
    )
