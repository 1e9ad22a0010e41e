"""Analyses beyond the headline KPIs: seller lateness, delivery distance, review scores by
category, approximate quantiles and distinct counts, and a least-squares review model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import delay_days, haversine_km, is_delivered, is_late, month_year, percentage


def seller_lateness(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per seller: distinct delivered orders it had a line in, how many arrived late, and
    the late share in percent. Sellers missing from the catalogue are kept.

    Orders are first reduced to one lateness flag per order_id; the (seller, order) step
    then reuses that hash partitioning on order_id, and the per-seller count is combined
    map-side, so a seller holding a large share of the lines never lands in one task.
    """
    late_by_order = (
        shop_orders.where(is_delivered())
        .select("order_id", is_late().alias("late"))
        .groupBy("order_id")
        .agg(F.bool_or("late").alias("late"))
    )
    per_order = (
        order_items.select("order_id", "seller_id")
        .join(late_by_order, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(F.bool_or("late").alias("late"))
    )
    return (
        per_order.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if("late").alias("n_late"))
        .withColumn("lateness_pct", percentage(F.col("n_late"), F.col("n_orders")))
        .orderBy(F.desc("n_orders"), F.asc_nulls_first("seller_id"))
    )


def delivery_distance(
    shop_orders: DataFrame,
    order_items: DataFrame,
    customers_with_coords: DataFrame,
    sellers_with_coords: DataFrame,
) -> DataFrame:
    """Haversine distance between seller and customer for each distinct (delivered order,
    seller), beside the order's lead time in days. Pairs where either side lacks
    coordinates are absent."""
    # Both sides are deduplicated before the join, so copies of an order or of a line
    # never multiply each other; the distinct pairs then need no further shuffle.
    orders = (
        shop_orders.where(is_delivered())
        .select("order_id", "customer_id", delay_days().alias("delay_days"))
        .distinct()
    )
    pairs = order_items.select("order_id", "seller_id").distinct().join(orders, "order_id")
    cust = customers_with_coords.where(
        F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    ).select("customer_id", F.col("geolocation_lat").alias("_c_lat"), F.col("geolocation_lng").alias("_c_lng"))
    sell = sellers_with_coords.where(
        F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    ).select("seller_id", F.col("geolocation_lat").alias("_s_lat"), F.col("geolocation_lng").alias("_s_lng"))
    return (
        pairs.join(cust, "customer_id")
        .join(sell, "seller_id")
        .select(
            "order_id",
            "seller_id",
            haversine_km("_s_lat", "_s_lng", "_c_lat", "_c_lng").alias("distance_km"),
            "delay_days",
        )
    )


def category_review_scores(
    deliveries: DataFrame, order_items: DataFrame, products_with_english: DataFrame
) -> DataFrame:
    """Review volume and mean score per English category. Each deliveries-mart row is
    credited once to every distinct category (null included) among its order's lines with
    a known product. Largest volume first, ties by category with null first."""
    categories = (
        order_items.select("order_id", "product_id")
        .join(products_with_english.select("product_id", "product_category_name_english"), "product_id")
        .select("order_id", "product_category_name_english")
        .distinct()
    )
    return (
        deliveries.join(categories, "order_id")
        .groupBy("product_category_name_english")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score"))
        .orderBy(F.desc("n_reviews"), F.asc_nulls_first("product_category_name_english"))
    )


def approx_delivery_days_quantiles(shop_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per purchase month of delivered orders with a delivery date: exact row count and
    approximate median and 90th percentile of lead time. The sketch's rank error is at most
    n / accuracy, and sketches merge map-side, so a busy month costs no more than others."""
    d = shop_orders.where(is_delivered() & F.col("order_delivered_customer_date").isNotNull()).select(
        month_year().alias("month_year"), delay_days().alias("delay_days")
    )
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    return (
        d.groupBy("month_year")
        .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
        .select(
            "month_year",
            "n_orders",
            F.col("_q")[0].cast("int").alias("median_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
        .orderBy("month_year")
    )


def approx_monthly_active_buyers(sales_mart: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers (customer_unique_id) per purchase month of non-canceled
    sales, by HyperLogLog++ with relative standard deviation `rsd`."""
    people = customers.select("customer_id", "customer_unique_id")
    return (
        sales_mart.select("customer_id", "month_year")
        .distinct()
        .join(people, "customer_id")
        .groupBy("month_year")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("n_buyers"))
        .orderBy("month_year")
    )


def review_score_model(deliveries: DataFrame) -> DataFrame:
    """Ordinary least squares of review_score on delay_days and lateness (1 when late).

    One aggregate collects the exact integer sums of the normal equations; the centred
    moments are formed exactly in decimals and the 2 x 2 slope system is solved in double,
    so the fit needs one pass and no data on the driver. Rows lacking a lead time or a
    score are left out. Coefficients are null when the design is singular.
    """
    x = F.col("delay_days").cast("decimal(38,0)")
    l_ = F.when(F.col("is_late"), 1).otherwise(0).cast("decimal(38,0)")
    y = F.col("review_score").cast("decimal(38,0)")
    rows = deliveries.where(F.col("delay_days").isNotNull() & F.col("review_score").isNotNull())
    s = rows.agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"),
        F.sum(x).alias("sx"),
        F.sum(l_).alias("sl"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * l_).alias("sxl"),
        F.sum(l_ * l_).alias("sll"),
        F.sum(x * y).alias("sxy"),
        F.sum(l_ * y).alias("sly"),
    )
    c = F.col

    def centred(a: str, b: str, ab: str):
        return (c("n") * c(ab) - c(a) * c(b)).cast("double")

    moments = s.select(
        "n",
        "sx",
        "sl",
        "sy",
        centred("sx", "sx", "sxx").alias("A"),
        centred("sx", "sl", "sxl").alias("B"),
        centred("sl", "sl", "sll").alias("C"),
        centred("sx", "sy", "sxy").alias("D"),
        centred("sl", "sy", "sly").alias("E"),
    )
    det = c("A") * c("C") - c("B") * c("B")
    solved = moments.select(
        "n",
        "sx",
        "sl",
        "sy",
        F.try_divide(c("D") * c("C") - c("B") * c("E"), F.when(det != 0, det)).alias("b1"),
        F.try_divide(c("A") * c("E") - c("B") * c("D"), F.when(det != 0, det)).alias("b2"),
    )
    fitted = solved.select(
        F.try_divide(
            c("sy").cast("double") - c("b1") * c("sx").cast("double") - c("b2") * c("sl").cast("double"),
            F.when(c("n") > 0, c("n").cast("double")),
        ).alias("b0"),
        "b1",
        "b2",
    )
    return fitted.select(
        F.explode(
            F.array(
                F.struct(F.lit("intercept").alias("term"), c("b0").alias("coefficient")),
                F.struct(F.lit("delay_days").alias("term"), c("b1").alias("coefficient")),
                F.struct(F.lit("is_late").alias("term"), c("b2").alias("coefficient")),
            )
        ).alias("_t")
    ).select("_t.term", "_t.coefficient")


def delivery_performance_by_state(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: distinct delivered orders, their mean lead time in days (orders
    with a delivery date), how many arrived late and the late share in percent.

    Repeated raw order rows are copies, so orders are taken once each; orders whose
    customer record is unknown are left out. Ascending by state.
    """
    orders = (
        shop_orders.where(is_delivered())
        .select("order_id", "customer_id", delay_days().alias("delay_days"), is_late().alias("late"))
        .distinct()
    )
    places = customers.select("customer_id", "customer_state")
    return (
        orders.join(places, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.avg("delay_days").alias("avg_delivery_days"),
            F.count_if("late").alias("n_late"),
        )
        .withColumn("lateness_pct", percentage(F.col("n_late"), F.col("n_orders")))
        .orderBy(F.asc_nulls_first("customer_state"))
    )


def repeat_buyers(sales_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase year of non-canceled sales: distinct buyers (customer_unique_id), those
    with two or more distinct orders that year, and their share in percent.

    Orders per (year, buyer) are counted distinct after a shuffle on the order too, and the
    per-buyer counts combine map-side, so one buyer with a large share of the orders never
    fills one task.
    """
    people = customers.select("customer_id", "customer_unique_id")
    per_buyer = (
        sales_mart.select("order_id", "customer_id", F.substring("month_year", 1, 4).cast("int").alias("year"))
        .join(people, "customer_id")
        .groupBy("year", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return (
        per_buyer.groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_buyers"), F.count_if(F.col("_orders") >= 2).alias("n_repeat"))
        .withColumn("repeat_pct", percentage(F.col("n_repeat"), F.col("n_buyers")))
        .orderBy("year")
    )


def payment_reconciliation(shop_orders: DataFrame, typed_items: DataFrame, typed_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their lines, to the cent:
    order_id, order_status, billed, paid and difference (paid minus billed).

    Copies of a row count once. An order without lines has a null billed, one without payments
    a null paid; either counts as 0 in the difference. Orders unknown to `shop_orders` are kept."""
    nothing = F.lit(None).cast("decimal(11,2)")
    lines = typed_items.select("order_id", "order_item_id", "price", "freight_value").distinct()
    payments = typed_payments.select("order_id", "payment_sequential", "payment_value").distinct()
    amounts = lines.select("order_id", (F.col("price") + F.col("freight_value")).alias("billed"), nothing.alias("paid")).unionByName(
        payments.select("order_id", nothing.alias("billed"), F.col("payment_value").cast("decimal(11,2)").alias("paid"))
    )
    totals = amounts.groupBy("order_id").agg(*(F.sum(c).cast("decimal(20,2)").alias(c) for c in ("billed", "paid")))
    difference = F.coalesce("paid", F.lit(0)) - F.coalesce("billed", F.lit(0))
    off = totals.withColumn("difference", difference.cast("decimal(20,2)")).where(F.col("difference") != 0)
    known = shop_orders.select("order_id", "order_status").distinct()
    return off.join(known, "order_id", "left").select("order_id", "order_status", "billed", "paid", "difference")


def buyer_retention(sales_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """How many buyers of each first-purchase month buy again later: cohort_month, months_since
    (0 is the first month itself), n_buyers and retention_pct, their share of the cohort.

    Sales are reduced to one row per customer record and month before the join. A buyer holds
    at most one entry per calendar month, so a busy buyer stays small."""
    people = customers.select("customer_id", "customer_unique_id")
    active = sales_mart.select("customer_id", "month_year").distinct().join(people, "customer_id")
    buyers = active.groupBy("customer_unique_id").agg(F.min("month_year").alias("cohort_month"), F.collect_set("month_year").alias("months"))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    visits = buyers.select("cohort_month", F.explode("months").alias("month"))
    counts = visits.groupBy("cohort_month", (number(F.col("month")) - number(F.col("cohort_month"))).alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_buyers")
    )
    # the window runs over one row per cohort and month, and a cohort's first month has all its buyers
    size = F.max("n_buyers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention_pct", percentage(F.col("n_buyers"), size)).orderBy("cohort_month", "months_since")


def review_word_scores(order_reviews: DataFrame) -> DataFrame:
    """Every word of the review titles and messages, with the number of scored reviews that hold
    it and their mean score. Words are runs of letters in lower case; accents count."""
    words = lambda text: F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\p{L}+)"), 1)
    said = F.concat(words("review_comment_title"), words("review_comment_message"))
    held = order_reviews.where(F.col("review_score").isNotNull()).select(
        "review_score", F.explode(F.array_distinct(F.transform(said, F.lower))).alias("word")
    )
    return held.groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score"))


def category_pairs(products_sellers_mart: DataFrame) -> DataFrame:
    """Pairs of English product categories that occur together in an order: category_a (the smaller),
    category_b, n_orders that hold both, and lift, above 1 where that is more often than by chance.

    Several lines of one category count once, and lines without a category don't count. Orders with
    the same categories are counted together before they are paired, and an order has at most as many
    categories as there are, so an order with very many lines makes no more pairs than others."""
    held = products_sellers_mart.where(F.col("product_category_name_english").isNotNull())
    baskets = held.groupBy("order_id").agg(F.array_sort(F.collect_set("product_category_name_english")).alias("held"))
    baskets = baskets.groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    after = lambda a, i: F.transform(F.slice("held", i + 1, F.size("held")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = baskets.select("n", F.inline(F.flatten(F.transform("held", after)))).groupBy("a", "b").agg(F.sum("n").alias("n_orders"))
    # a category paired with itself gives the orders that hold it
    alone = pairs.where("a = b")
    first, second = (alone.select(c, F.col("n_orders").alias(f"n_{c}")) for c in ("a", "b"))
    lift = F.col("n_orders") * baskets.agg(F.sum("n")).scalar() / (F.col("n_a") * F.col("n_b"))
    both = pairs.where("a < b").join(first, "a").join(second, "b")
    return both.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "n_orders", lift.alias("lift"))
