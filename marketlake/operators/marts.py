"""Gold marts: denormalised, unaggregated joins of silver tables.

Inputs are silver tables (typed, repaired, recoded, enriched). Each mart states its grain;
repeated raw rows are kept and multiply like any other row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import delay_days, is_delivered, is_late, is_sale, month_year
from marketlake.lazy import LazyTables


def sales(shop_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """One row per (order row, payment row) of an order whose status is present and not
    exactly 'canceled', with the purchase month. Orders without payments are absent.

    Grain: payment of a non-canceled order.
    """
    orders = shop_orders.where(is_sale()).select(
        "order_id", "customer_id", month_year().alias("month_year")
    )
    payments = order_payments.select("order_id", "payment_value", "payment_type")
    return orders.join(payments, "order_id").select(
        "order_id", "customer_id", "payment_value", "payment_type", "month_year"
    )


def sales_items(shop_orders: DataFrame, order_payments: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every payment of a delivered order repeated once per item line of that order.

    Grain: payment x item line of a delivered order; payment totals are inflated by the
    item count on purpose, to mirror the notebook figures. Both joins are on order_id, so
    Spark shuffles each input once and the second join reuses the first one's partitioning.
    """
    orders = shop_orders.where(is_delivered()).select(
        "order_id", "customer_id", month_year().alias("month_year")
    )
    payments = order_payments.select("order_id", "payment_type", "payment_value")
    items = order_items.select("order_id", "price")
    return (
        orders.join(payments, "order_id")
        .join(items, "order_id")
        .select("order_id", "customer_id", "payment_type", "payment_value", "price", "month_year")
    )


def deliveries_reviews(shop_orders: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """One row per (delivered order row, review row): calendar-day lead time, lateness
    against the promised time, and the review score. Unreviewed orders are absent.

    Grain: review of a delivered order (an order reviewed twice counts twice).
    """
    orders = shop_orders.where(is_delivered()).select(
        "order_id", delay_days().alias("delay_days"), is_late().alias("is_late")
    )
    reviews = order_reviews.select("order_id", "review_score")
    return orders.join(reviews, "order_id").select("order_id", "delay_days", "is_late", "review_score")


def products_sellers(order_items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per item line whose product and seller are both known, in any order status.

    Grain: item line. Products and sellers are catalogues; Spark broadcasts them when their
    measured size is under the broadcast threshold, which also keeps a seller holding a
    large share of the lines from landing in one task.
    """
    items = order_items.select("order_id", "product_id", "seller_id", "price")
    prods = products.select("product_id", "product_category_name_english")
    sells = sellers.select("seller_id", "seller_city", "seller_state")
    return (
        items.join(prods, "product_id")
        .join(sells, "seller_id")
        .select(
            "order_id",
            "product_id",
            "product_category_name_english",
            "price",
            "seller_id",
            "seller_city",
            "seller_state",
        )
    )


def geo_customers(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order row with a known customer record, in any status, with the
    customer's zip prefix, city and state as stored.

    Grain: order row.
    """
    orders = shop_orders.select("order_id", "customer_id")
    places = customers.select(
        "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )
    return orders.join(places, "customer_id").select(
        "order_id", "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


def seller_revenue(order_items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item revenue of each known seller over lines with a known product: seller_id, seller_city,
    seller_state and CA.

    Lines are summed per seller before the catalogue is joined. A seller with a large share of
    all lines is combined within each task, and only one row per seller meets the catalogue."""
    lines = order_items.select("product_id", "seller_id", "price").join(products.select("product_id"), "product_id")
    totals = lines.groupBy("seller_id").agg(F.sum("price").alias("CA"))
    return totals.join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id").select(
        "seller_id", "seller_city", "seller_state", "CA"
    )


def gold_tables(silver: Mapping[str, DataFrame]) -> LazyTables:
    """The five gold marts from the silver tables, each derived when it is asked for."""
    return LazyTables(
        {
            "sales": lambda: sales(silver["shop_orders"], silver["order_payments"]),
            "sales_items": lambda: sales_items(silver["shop_orders"], silver["order_payments"], silver["order_items"]),
            "deliveries_reviews": lambda: deliveries_reviews(silver["shop_orders"], silver["order_reviews"]),
            "products_sellers": lambda: products_sellers(silver["order_items"], silver["products"], silver["sellers"]),
            "geo_customers": lambda: geo_customers(silver["shop_orders"], silver["customers"]),
        }
    )


def item_prices(sales_items_mart: DataFrame) -> DataFrame:
    """Distinct (order, month, price) triples of the sales-with-items mart. Two lines of one
    order with equal price collapse into one triple; item_prices_exact keeps them."""
    return sales_items_mart.select("order_id", "month_year", "price").distinct()


def item_prices_exact(shop_orders: DataFrame, order_payments: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per item line of a delivered order that has at least one payment, with the
    order's purchase month: no payment fan-out and no price collapse.

    The orders side is reduced to one row per (order, month) and semi-joined to payments,
    so neither repeated order rows nor several payments multiply the lines.
    """
    orders = (
        shop_orders.where(is_delivered())
        .select("order_id", month_year().alias("month_year"))
        .distinct()
        .join(order_payments.select("order_id"), "order_id", "left_semi")
    )
    return order_items.select("order_id", "price").join(orders, "order_id").select(
        "order_id", "month_year", "price"
    )
