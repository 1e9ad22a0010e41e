"""Delivery promises: the risk of open orders to arrive late, and how long deliveries take."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import delay_days, is_delivered, is_late
from marketlake.sources.lake import reusable

#: Statuses of orders that are still under way.
OPEN = ("created", "approved", "processing", "invoiced", "shipped")

#: The fit ends when no coefficient moves by more than this, or after so many steps.
SETTLED, STEPS = 1e-11, 60


def fit_logistic(rows: DataFrame, features: list[str], n: str, hits: str) -> list[float] | None:
    """Intercept and coefficients of the logistic model with the largest likelihood, by Newton's method.

    Each row stands for n cases, of which `hits` are positive. The cluster sums up slopes and
    curvature of the likelihood in each step, and only these few sums reach the caller. None without
    rows. Where no finite maximum exists, the coefficients of the last step come back."""
    moments = [F.sum(n)] + [F.sum(F.col(n) * F.pow(f, F.lit(k))) for f in features for k in (1, 2)]
    total, *sums = rows.agg(*moments).head()
    if not total:
        return None
    mean = np.array(sums[::2]) / total
    spread = np.sqrt(np.maximum(np.array(sums[1::2]) / total - mean**2, 0))
    spread[spread <= 1e-9 * (1 + np.abs(mean))] = np.inf  # a constant feature tells nothing
    x = [F.lit(1.0)] + [(F.col(f) - float(m)) / float(s) for f, m, s in zip(features, mean, spread)]
    weights, step, before = np.zeros(len(x)), np.zeros(len(x)), -np.inf
    for _ in range(STEPS):
        score = sum((float(w) * c for w, c in zip(weights, x)), F.lit(0.0))
        p = 1 / (1 + F.exp(-score))
        off, flat = F.col(hits) - F.col(n) * p, F.col(n) * p * (1 - p)
        likelihood = F.col(hits) * score - F.col(n) * (F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))))
        corner = [(i, j) for i in range(len(x)) for j in range(i + 1)]
        found = rows.agg(F.sum(likelihood), *(F.sum(off * c) for c in x), *(F.sum(flat * x[i] * x[j]) for i, j in corner)).head()
        if found[0] < before - 1e-9 * abs(before):  # too far: go back half the way
            step = step / 2
            weights = weights - step
            continue
        before, slope, curve = found[0], np.array(found[1 : len(x) + 1]), np.zeros((len(x), len(x)))
        for (i, j), value in zip(corner, found[len(x) + 1 :]):
            curve[i, j] = curve[j, i] = value
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        weights = weights + step
        if np.abs(step).max() <= SETTLED * (1 + np.abs(weights).max()):
            break
    slopes = weights[1:] / spread
    return [float(weights[0] - (slopes * mean).sum()), *map(float, slopes)]


def open_order_risk(shop_orders: DataFrame, typed_items: DataFrame) -> DataFrame:
    """Orders still under way with promised_days, the calendar days from purchase to the promised
    date, and late_probability, their risk of arriving after it.

    The risk comes from a logistic model of promised_days and freight, fitted on all delivered orders.
    Repeated rows count once. Without any delivered order the risk is null."""
    freight = typed_items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id").agg(F.sum("freight_value").cast("double").alias("freight"))
    orders = shop_orders.where(is_delivered() | F.col("order_status").isin(*OPEN)).dropDuplicates(["order_id"])
    facts = orders.join(freight, "order_id", "left").select(
        "order_id",
        "order_status",
        F.datediff("order_estimated_delivery_date", "order_purchase_timestamp").alias("promised_days"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"),
        F.col("order_delivered_customer_date").isNotNull().alias("arrived"),
        is_late().alias("late"),
    )
    past = facts.where(is_delivered() & F.col("arrived"))
    # equal orders are one row, so the steps of the fit run over far fewer rows than there are orders
    cases = reusable(past.groupBy("promised_days", "freight").agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late")))
    model = fit_logistic(cases, ["promised_days", "freight"], "n", "n_late")
    risk = F.lit(None).cast("double")
    if model:
        risk = 1 / (1 + F.exp(-(F.lit(model[0]) + model[1] * F.col("promised_days") + model[2] * F.col("freight"))))
    return facts.where(F.col("order_status").isin(*OPEN)).select("order_id", "promised_days", risk.alias("late_probability"))


def delivery_time_curve(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and number of days on which an order arrived: n_at_risk, the orders that
    took that long or longer, n_delivered, those that arrived then, and share_delivered, the share of
    orders that arrive within so many days.

    Orders under way count for as long as they have been seen waiting (the Kaplan-Meier estimate), up
    to the latest time in `shop_orders`. To leave them out would promise too much. Repeated rows count
    once; orders of unknown customers and those neither delivered nor open are left out."""
    seen = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    latest = shop_orders.agg(F.max(F.greatest(*seen))).scalar()
    arrived = is_delivered() & F.col("order_delivered_customer_date").isNotNull()
    orders = shop_orders.where(arrived | F.col("order_status").isin(*OPEN)).dropDuplicates(["order_id"])
    days = F.when(arrived, delay_days()).otherwise(F.datediff(latest, "order_purchase_timestamp"))
    times = orders.select("customer_id", days.alias("delay_days"), arrived.alias("arrived")).join(customers.select("customer_id", "customer_state"), "customer_id")
    counts = times.groupBy("customer_state", "delay_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("arrived").alias("n_delivered"))
    # from here on there is one row per state and number of days
    longer = Window.partitionBy("customer_state").orderBy(F.desc("delay_days"))
    so_far = Window.partitionBy("customer_state").orderBy("delay_days")
    steps = counts.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_delivered > 0")
    waiting = F.product(1 - F.col("n_delivered") / F.col("n_at_risk")).over(so_far)
    return steps.select("customer_state", "delay_days", "n_at_risk", "n_delivered", (1 - waiting).alias("share_delivered"))
