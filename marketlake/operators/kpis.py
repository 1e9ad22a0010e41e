"""Business KPIs over the gold marts: revenue totals and series, shares, payment mix,
delivery figures and top-n rankings.

Every total and per-group sum is an exact decimal sum in cents. Shares divide by a total
taken as a scalar subquery over the grouped result, which Spark evaluates once per action;
there is no cross join and no single-partition window over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import exact_mean_double, percentage, year_of_month


def _total(df: DataFrame, column: str) -> Column:
    return df.agg(F.sum(column)).scalar()


def with_share(grouped: DataFrame, part: str, total: Column | None = None, alias: str = "percentage") -> DataFrame:
    """Add 100 x part / total rounded half up to 2 decimals. The total defaults to the sum
    of `part` over the grouped result itself.

    The total is bound to a column once, so the plan holds a single scalar subquery, and
    Spark reuses the grouped result's exchange inside it instead of recomputing the input.
    """
    total = total if total is not None else _total(grouped, part)
    return (
        grouped.withColumn("_share_total", total)
        .withColumn(alias, percentage(F.col(part), F.col("_share_total")))
        .drop("_share_total")
    )


# ---- payment revenue over a sales mart (non-canceled `sales` or delivered `sales_items`) ----


def total_revenue(sales_mart: DataFrame) -> DataFrame:
    """One row: total payment revenue, every mart row counted; null when the mart is empty."""
    return sales_mart.agg(F.sum("payment_value").alias("total"))


def annual_revenue(sales_mart: DataFrame) -> DataFrame:
    """Payment revenue per purchase year (first four characters of month_year), ascending."""
    return (
        sales_mart.groupBy(year_of_month().alias("year"))
        .agg(F.sum("payment_value").alias("annual_CA"))
        .orderBy("year")
    )


def annual_revenue_share(sales_mart: DataFrame) -> DataFrame:
    """Annual revenue with each year's share of the total revenue, ascending by year."""
    grouped = sales_mart.groupBy(year_of_month().alias("year")).agg(F.sum("payment_value").alias("annual_CA"))
    return with_share(grouped, "annual_CA").orderBy("year")


def monthly_revenue(sales_mart: DataFrame) -> DataFrame:
    """Payment revenue per purchase month (unordered)."""
    return sales_mart.groupBy("month_year").agg(F.sum("payment_value").alias("monthly_CA"))


def monthly_revenue_share(sales_mart: DataFrame) -> DataFrame:
    """Revenue per purchase month with its share of the total, every month, ascending."""
    return with_share(monthly_revenue(sales_mart), "monthly_CA").orderBy("month_year")


def monthly_revenue_growth(sales_mart: DataFrame) -> DataFrame:
    """Month-over-month change: each month's revenue beside the revenue of the calendar
    month just before (null when that month had no sales) and the change in percent.

    The previous month is found by an equi-join of the monthly series with itself shifted
    one month, so gaps in the calendar give null rather than the last month with sales.
    Both sides come from one aggregate, whose exchange Spark reuses.
    """
    months = monthly_revenue(sales_mart)
    shifted = months.select(
        F.date_format(F.add_months(F.to_date(F.concat("month_year", F.lit("-01"))), 1), "yyyy-MM").alias(
            "month_year"
        ),
        F.col("monthly_CA").alias("prev_CA"),
    )
    return (
        months.join(shifted, "month_year", "left")
        .select(
            "month_year",
            "monthly_CA",
            "prev_CA",
            percentage(F.col("monthly_CA") - F.col("prev_CA"), F.col("prev_CA")).alias("growth_pct"),
        )
        .orderBy("month_year")
    )


def payment_mix(sales_mart: DataFrame) -> DataFrame:
    """Rows per payment type with their share of all rows; largest first, ties by type."""
    grouped = sales_mart.groupBy("payment_type").agg(F.count(F.lit(1)).alias("count"))
    return with_share(grouped, "count").orderBy(F.desc("count"), F.asc_nulls_first("payment_type"))


def orders_by_payment_type(sales_mart: DataFrame) -> DataFrame:
    """Distinct orders per payment type (an order paid two ways counts under each);
    largest first, ties by type."""
    return (
        sales_mart.groupBy("payment_type")
        .agg(F.count_distinct("order_id").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("payment_type"))
    )


def average_cart(df: DataFrame, value: str, order_key: str = "order_id") -> DataFrame:
    """One row: mean over distinct orders of the order's summed `value`, as double."""
    per_order = df.groupBy(order_key).agg(F.sum(value).alias("_order_total"))
    return per_order.agg(
        exact_mean_double(F.sum("_order_total"), F.count(F.lit(1))).alias("average_cart")
    )


def average_cart_payments(sales_mart: DataFrame) -> DataFrame:
    """Average cart from payments: mean of per-order payment totals."""
    return average_cart(sales_mart, "payment_value")


# ---- revenue by customer location ----


def _located_revenue(sales_mart: DataFrame, customers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Payment revenue per (customer_id, *by), joined to the customer's state and city.

    Payments are summed per customer record first, so repeated copies of an order, which
    share one customer, combine map-side before any shuffle; the join then reuses that
    partitioning by customer_id. Unknown customers drop out in the inner join.
    """
    per_customer = sales_mart.groupBy("customer_id", *by).agg(F.sum("payment_value").alias("_ca"))
    places = customers.select("customer_id", "customer_state", "customer_city")
    return per_customer.join(places, "customer_id")


def _ca(column: str = "_ca") -> Column:
    # a sum of per-customer sums, typed back to the money total of the rows themselves
    return F.sum(column).cast("decimal(20,2)").alias("CA")


def revenue_by_state(sales_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Payment revenue per customer state (exact text); unknown customers are left out.
    Largest first, ties by state."""
    return (
        _located_revenue(sales_mart, customers)
        .groupBy("customer_state")
        .agg(_ca())
        .orderBy(F.desc("CA"), F.asc_nulls_first("customer_state"))
    )


def revenue_by_city(sales_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Payment revenue per (state, city) as stored; spellings that differ are different
    cities. Largest first, ties by state then city."""
    return (
        _located_revenue(sales_mart, customers)
        .groupBy("customer_state", "customer_city")
        .agg(_ca())
        .orderBy(F.desc("CA"), F.asc_nulls_first("customer_state"), F.asc_nulls_first("customer_city"))
    )


def monthly_revenue_by_state(sales_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Payment revenue per (purchase month, customer state), ascending by both."""
    return (
        _located_revenue(sales_mart, customers, ("month_year",))
        .groupBy("month_year", "customer_state")
        .agg(_ca())
        .orderBy("month_year", F.asc_nulls_first("customer_state"))
    )


def revenue_rollup_by_location(sales_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct orders at city, state and grand-total level in one result.

    Payments are first summed per (customer, order), so the rollup sees one row per order
    of a customer. The level comes from grouping_id, so a null city or state in the data
    is never mistaken for a subtotal.
    """
    rolled = (
        _located_revenue(sales_mart, customers, ("order_id",))
        .rollup("customer_state", "customer_city")
        .agg(
            _ca(),
            F.count_distinct("order_id").alias("n_orders"),
            F.grouping_id().alias("_level"),
        )
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("city"))
        .when(F.col("_level") == 1, F.lit("state"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "customer_state", "customer_city", "CA", "n_orders")


# ---- item revenue over the sales-with-items mart ----


def total_item_revenue(item_prices: DataFrame) -> DataFrame:
    """One row: total item revenue (freight excluded) over item price rows."""
    return item_prices.agg(F.sum("price").alias("total_CA"))


def monthly_item_revenue(item_prices: DataFrame) -> DataFrame:
    """Item revenue per purchase month, every month, ascending."""
    return item_prices.groupBy("month_year").agg(F.sum("price").alias("monthly_CA")).orderBy("month_year")


def average_cart_items(item_prices: DataFrame) -> DataFrame:
    """Average cart from item prices: mean of per-order summed prices."""
    return average_cart(item_prices, "price")


# ---- deliveries ----


def delivery_kpis(deliveries: DataFrame) -> DataFrame:
    """One row over the deliveries mart: mean lead time (non-null), lateness rate in percent
    (late rows over all rows, unrounded) and mean review score (non-null)."""
    n = F.count(F.lit(1))
    late = F.count_if(F.col("is_late"))
    return deliveries.agg(
        F.avg("delay_days").alias("avg_delivery_days"),
        F.when(n == 0, F.lit(None).cast("double"))
        .otherwise((late * F.lit(100)).cast("double") / n.cast("double"))
        .alias("lateness_rate_pct"),
        F.avg("review_score").alias("avg_review_score"),
    )


def lateness_impact(deliveries: DataFrame) -> DataFrame:
    """Mean review score of on-time against late rows, on-time first."""
    return deliveries.groupBy("is_late").agg(F.avg("review_score").alias("avg_score")).orderBy("is_late")


def lateness_impact_share(deliveries: DataFrame) -> DataFrame:
    """On-time against late rows: count, share of all rows and mean score, on-time first."""
    grouped = deliveries.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("count"), F.avg("review_score").alias("avg_score")
    )
    return with_share(grouped, "count").select("is_late", "count", "avg_score", "percentage").orderBy("is_late")


# ---- products and sellers ----


def product_revenue_total(products_sellers_mart: DataFrame) -> DataFrame:
    """One row: total item revenue over the product-sales mart, the share denominator."""
    return products_sellers_mart.agg(F.sum("price").alias("total"))


def _category_revenue(products_sellers_mart: DataFrame) -> DataFrame:
    return products_sellers_mart.groupBy("product_category_name_english").agg(F.sum("price").alias("CA"))


def _seller_revenue(products_sellers_mart: DataFrame) -> DataFrame:
    return products_sellers_mart.groupBy("seller_id", "seller_city", "seller_state").agg(
        F.sum("price").alias("CA")
    )


def _category_order() -> tuple[Column, ...]:
    return (F.desc("CA"), F.asc_nulls_first("product_category_name_english"))


def _seller_order() -> tuple[Column, ...]:
    return (
        F.desc("CA"),
        F.asc_nulls_first("seller_id"),
        F.asc_nulls_first("seller_city"),
        F.asc_nulls_first("seller_state"),
    )


def top_categories(products_sellers_mart: DataFrame, n: int = 10) -> DataFrame:
    """The n English categories (null is one) with the largest item revenue; ties by name
    with null first, also at the cut."""
    return _category_revenue(products_sellers_mart).orderBy(*_category_order()).limit(n)


def top_sellers(products_sellers_mart: DataFrame, n: int = 10) -> DataFrame:
    """The n sellers with the largest item revenue; ties by seller id, also at the cut."""
    return best_sellers(_seller_revenue(products_sellers_mart), n)


def best_sellers(revenue: DataFrame, n: int = 10) -> DataFrame:
    """The n first rows of revenue per seller (CA), ties by seller id."""
    return revenue.orderBy(*_seller_order()).limit(n)


def top_categories_share(products_sellers_mart: DataFrame, n: int = 10) -> DataFrame:
    """Top n categories with their share of all item revenue (not of the top n)."""
    grouped = _category_revenue(products_sellers_mart)
    return with_share(grouped, "CA").orderBy(*_category_order()).limit(n)


def top_sellers_share(products_sellers_mart: DataFrame, n: int = 10) -> DataFrame:
    """Top n sellers with their share of the revenue of all sellers."""
    return best_sellers(with_share(_seller_revenue(products_sellers_mart), "CA"), n)


def headline_kpis(
    sales_mart: DataFrame, deliveries: DataFrame, products_sellers_mart: DataFrame
) -> DataFrame:
    """One row of headline figures: revenue and average cart of non-canceled sales, the
    delivery KPIs, the top category with its share and the top payment type with its
    share. Each figure is one scalar subquery of the query that defines it; the top rows
    come back as structs so each ranking runs once."""
    top_cat = top_categories_share(products_sellers_mart, 1).select(
        F.struct(F.col("product_category_name_english").alias("name"), F.col("percentage").alias("pct"))
    )
    top_pay = payment_mix(sales_mart).limit(1).select(
        F.struct(F.col("payment_type").alias("name"), F.col("percentage").alias("pct"))
    )
    return (
        delivery_kpis(deliveries)
        .withColumns(
            {
                "total_revenue": total_revenue(sales_mart).scalar(),
                "average_cart": average_cart_payments(sales_mart).scalar(),
                "_top_cat": top_cat.scalar(),
                "_top_pay": top_pay.scalar(),
            }
        )
        .select(
            "total_revenue",
            "average_cart",
            "avg_delivery_days",
            "lateness_rate_pct",
            "avg_review_score",
            F.col("_top_cat.name").alias("top_category"),
            F.col("_top_cat.pct").alias("top_category_pct"),
            F.col("_top_pay.name").alias("top_payment_type"),
            F.col("_top_pay.pct").alias("top_payment_pct"),
        )
    )
