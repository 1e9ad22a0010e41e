"""Named queries over a folder holding the nine raw tables as `<name>.parquet`.

Each function takes a SparkSession and the folder and returns a lazy DataFrame. Silver and
gold inputs are derived on the fly from the raw tables with the same operators the layer
jobs write, so every query reads the whole tables and its work grows with them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import analytics, buyers, cleaning, days, kpis, marts, places, promises, quality
from marketlake.plans import jobs
from marketlake.schemas import RAW_TABLES
from marketlake.sources import read_tables


def _raw(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    return read_tables(spark, root, RAW_TABLES)


def _silver(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    return cleaning.silver_tables(_raw(spark, root))


def _gold(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    return marts.gold_tables(_silver(spark, root))


def _seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    silver = _silver(spark, root)
    return marts.seller_revenue(silver["order_items"], silver["products"], silver["sellers"])


def _repaired(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw tables after typing and repair, before geolocation is collapsed."""
    repaired = jobs.audit_inputs(_raw(spark, root))
    repaired.pop("order_payments_typed")
    return repaired


# ---- audits ----


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and column list of each raw table."""
    return quality.table_profile(_raw(spark, root))


def join_key_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Shared column names and how well each pair of tables matches on them."""
    return quality.join_keys(_raw(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of every raw table, only columns that have some."""
    return quality.null_profile(_raw(spark, root))


def nulls_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Missing approval, carrier and customer dates per order status."""
    return quality.nulls_by_status(_raw(spark, root)["shop_orders"])


def order_date_violations(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders lacking an approval, customer date or carrier date."""
    return quality.order_date_violations(_raw(spark, root)["shop_orders"])


def zero_payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments of exactly zero."""
    return quality.zero_payments(cleaning.typed_payments(_raw(spark, root)["order_payments"]))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fully repeated rows per table after typing and repairs."""
    return quality.duplicate_rows(_repaired(spark, root))


def duplicate_zip_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Zip prefixes with more than one geolocation point."""
    return quality.duplicate_zip_prefixes(_raw(spark, root)["geolocation"])


def geolocation_dedup_summary(spark: SparkSession, root: str) -> DataFrame:
    """Geolocation rows before and after collapsing to one row per zip prefix."""
    return quality.geolocation_dedup_summary(_raw(spark, root)["geolocation"])


def bronze_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every audit of the raw and typed tables in one long report."""
    raw = _raw(spark, root)
    return quality.audit_report(raw, jobs.audit_inputs(raw))


# ---- typing, repairs, enrichment ----


def typed_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Item lines typed: smallint line number, money price and freight."""
    return cleaning.typed_order_items(_raw(spark, root)["order_items"])


def typed_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments typed: smallint sequence and instalments, money amount."""
    return cleaning.typed_payments(_raw(spark, root)["order_payments"])


def typed_products(spark: SparkSession, root: str) -> DataFrame:
    """Product catalogue with its six measures as smallint."""
    return cleaning.typed_products(_raw(spark, root)["products"])


def typed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with a smallint score; texts untouched."""
    return cleaning.typed_reviews(_raw(spark, root)["order_reviews"])


def mean_approval_gap(spark: SparkSession, root: str) -> DataFrame:
    """Mean purchase-to-approval time in whole seconds."""
    return cleaning.mean_approval_gap(_raw(spark, root)["shop_orders"])


def fill_missing_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders without approval get purchase plus the mean gap."""
    return cleaning.fill_missing_approvals(_raw(spark, root)["shop_orders"])


def fix_inverted_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Approvals before the purchase become purchase plus the mean gap."""
    return cleaning.fix_inverted_approvals(_raw(spark, root)["shop_orders"])


def repaired_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders with both approval repairs."""
    return _silver(spark, root)["shop_orders"]


def recode_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Silver payments, undefined type recoded as voucher."""
    return _silver(spark, root)["order_payments"]


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """One row per zip prefix: mean coordinates, smallest city and state."""
    return cleaning.zip_centroids(_raw(spark, root)["geolocation"])


def products_with_english_category(spark: SparkSession, root: str) -> DataFrame:
    """Silver products with the English category name."""
    return _silver(spark, root)["products"]


def customers_with_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers with their zip prefix's mean coordinates."""
    return _silver(spark, root)["customers"]


def sellers_with_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Silver sellers with their zip prefix's mean coordinates."""
    return _silver(spark, root)["sellers"]


# ---- marts ----


def sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Payments of non-canceled orders with the purchase month."""
    return _gold(spark, root)["sales"]


def sales_items_mart(spark: SparkSession, root: str) -> DataFrame:
    """Payments of delivered orders repeated once per item line."""
    return _gold(spark, root)["sales_items"]


def deliveries_reviews_mart(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of delivered orders with lead time and lateness."""
    return _gold(spark, root)["deliveries_reviews"]


def products_sellers_mart(spark: SparkSession, root: str) -> DataFrame:
    """Item lines with known product and seller."""
    return _gold(spark, root)["products_sellers"]


def geo_customers_mart(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a known customer record and its location."""
    return _gold(spark, root)["geo_customers"]


# ---- payment revenue ----


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total payment revenue of non-canceled sales."""
    return kpis.total_revenue(_gold(spark, root)["sales"])


def total_revenue_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Total payment revenue over the delivered sales-with-items mart, fan-out included."""
    return kpis.total_revenue(_gold(spark, root)["sales_items"])


def annual_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payment revenue per purchase year."""
    return kpis.annual_revenue(_gold(spark, root)["sales"])


def annual_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Payment revenue per year with its share of the total."""
    return kpis.annual_revenue_share(_gold(spark, root)["sales"])


def annual_revenue_share_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Annual revenue and share over the delivered sales-with-items mart."""
    return kpis.annual_revenue_share(_gold(spark, root)["sales_items"])


def monthly_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Payment revenue per month with its share of the total."""
    return kpis.monthly_revenue_share(_gold(spark, root)["sales"])


def monthly_revenue_share_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and share over the delivered sales-with-items mart."""
    return kpis.monthly_revenue_share(_gold(spark, root)["sales_items"])


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of payment revenue."""
    return kpis.monthly_revenue_growth(_gold(spark, root)["sales"])


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of payment rows per type over non-canceled sales."""
    return kpis.payment_mix(_gold(spark, root)["sales"])


def payment_mix_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows per payment type over the delivered sales-with-items mart."""
    return kpis.payment_mix(_gold(spark, root)["sales_items"])


def orders_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-canceled orders per payment type."""
    return kpis.orders_by_payment_type(_gold(spark, root)["sales"])


def orders_by_payment_type_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Distinct delivered orders per payment type."""
    return kpis.orders_by_payment_type(_gold(spark, root)["sales_items"])


def average_cart_payments(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-order payment total over non-canceled orders."""
    return kpis.average_cart_payments(_gold(spark, root)["sales"])


def average_cart_payments_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-order payment total over the delivered sales-with-items mart."""
    return kpis.average_cart_payments(_gold(spark, root)["sales_items"])


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Payment revenue per customer state."""
    silver = _silver(spark, root)
    return kpis.revenue_by_state(marts.sales(silver["shop_orders"], silver["order_payments"]), silver["customers"])


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Payment revenue per customer city within its state."""
    silver = _silver(spark, root)
    return kpis.revenue_by_city(marts.sales(silver["shop_orders"], silver["order_payments"]), silver["customers"])


def monthly_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Payment revenue per purchase month and customer state."""
    silver = _silver(spark, root)
    return kpis.monthly_revenue_by_state(
        marts.sales(silver["shop_orders"], silver["order_payments"]), silver["customers"]
    )


def revenue_rollup_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders at city, state and total level."""
    silver = _silver(spark, root)
    return kpis.revenue_rollup_by_location(
        marts.sales(silver["shop_orders"], silver["order_payments"]), silver["customers"]
    )


def approx_monthly_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per purchase month."""
    silver = _silver(spark, root)
    return analytics.approx_monthly_active_buyers(
        marts.sales(silver["shop_orders"], silver["order_payments"]), silver["customers"]
    )


# ---- item revenue ----


def _item_prices(spark: SparkSession, root: str) -> DataFrame:
    return marts.item_prices(_gold(spark, root)["sales_items"])


def item_prices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (order, month, price) triples of delivered sales with items."""
    return _item_prices(spark, root)


def item_prices_exact(spark: SparkSession, root: str) -> DataFrame:
    """Item lines of delivered orders with a payment, without fan-out or collapse."""
    silver = _silver(spark, root)
    return marts.item_prices_exact(silver["shop_orders"], silver["order_payments"], silver["order_items"])


def total_item_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue over distinct price triples."""
    return kpis.total_item_revenue(_item_prices(spark, root))


def total_item_revenue_exact(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue over every item line of delivered orders with a payment."""
    return kpis.total_item_revenue(item_prices_exact(spark, root))


def monthly_item_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue per purchase month over distinct price triples."""
    return kpis.monthly_item_revenue(_item_prices(spark, root))


def average_cart_items(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-order sum of distinct item prices."""
    return kpis.average_cart_items(_item_prices(spark, root))


# ---- deliveries ----


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Mean lead time, lateness rate and mean score over reviewed deliveries."""
    return kpis.delivery_kpis(_gold(spark, root)["deliveries_reviews"])


def lateness_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean score of late against on-time deliveries."""
    return kpis.lateness_impact(_gold(spark, root)["deliveries_reviews"])


def lateness_impact_share(spark: SparkSession, root: str) -> DataFrame:
    """Late against on-time deliveries: rows, share and mean score."""
    return kpis.lateness_impact_share(_gold(spark, root)["deliveries_reviews"])


def approx_delivery_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of lead time per month."""
    return analytics.approx_delivery_days_quantiles(_raw(spark, root)["shop_orders"])


def review_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model of review score on lead time and lateness."""
    return analytics.review_score_model(_gold(spark, root)["deliveries_reviews"])


def seller_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, late orders and late share per seller."""
    silver = _silver(spark, root)
    return analytics.seller_lateness(silver["shop_orders"], silver["order_items"])


def delivery_distance(spark: SparkSession, root: str) -> DataFrame:
    """Seller-to-customer distance per delivered order and seller."""
    silver = _silver(spark, root)
    return analytics.delivery_distance(
        silver["shop_orders"], silver["order_items"], silver["customers"], silver["sellers"]
    )


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Review volume and mean score per English category."""
    silver = _silver(spark, root)
    deliveries = marts.deliveries_reviews(silver["shop_orders"], silver["order_reviews"])
    return analytics.category_review_scores(deliveries, silver["order_items"], silver["products"])


# ---- products and sellers ----


def product_revenue_total(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue over lines with known product and seller."""
    return kpis.product_revenue_total(_gold(spark, root)["products_sellers"])


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten English categories with the largest item revenue."""
    return kpis.top_categories(_gold(spark, root)["products_sellers"])


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten sellers with the largest item revenue."""
    return kpis.best_sellers(_seller_revenue(spark, root))


def top_categories_share(spark: SparkSession, root: str) -> DataFrame:
    """The ten top categories with their share of all item revenue."""
    return kpis.top_categories_share(_gold(spark, root)["products_sellers"])


def top_sellers_share(spark: SparkSession, root: str) -> DataFrame:
    """The ten top sellers with their share of all item revenue."""
    return kpis.best_sellers(kpis.with_share(_seller_revenue(spark, root), "CA"))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline business figures."""
    gold = _gold(spark, root)
    return kpis.headline_kpis(gold["sales"], gold["deliveries_reviews"], gold["products_sellers"])


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, mean lead time and late share per customer state."""
    silver = _silver(spark, root)
    return analytics.delivery_performance_by_state(silver["shop_orders"], silver["customers"])


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Buyers with two or more orders per purchase year, and their share."""
    silver = _silver(spark, root)
    return analytics.repeat_buyers(marts.sales(silver["shop_orders"], silver["order_payments"]), silver["customers"])


def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyers of each first-purchase month who come back in later months."""
    silver = _silver(spark, root)
    return analytics.buyer_retention(marts.sales(silver["shop_orders"], silver["order_payments"]), silver["customers"])


# ---- payments and reviews ----


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments don't add up to the price and freight of their lines."""
    raw = _raw(spark, root)
    items, payments = cleaning.typed_order_items(raw["order_items"]), cleaning.typed_payments(raw["order_payments"])
    return analytics.payment_reconciliation(raw["shop_orders"], items, payments)


def review_word_scores(spark: SparkSession, root: str) -> DataFrame:
    """Words of review texts with the mean score of the reviews that hold them."""
    return analytics.review_word_scores(_raw(spark, root)["order_reviews"])


# ---- buyers, places and promises ----


def buyer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and money of every buyer, with a score from 1 to 5 for each."""
    raw, silver = _raw(spark, root), _silver(spark, root)
    return buyers.buyer_rfm_scores(raw["shop_orders"], silver["order_payments"], raw["customers"])


def city_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The standard name of every city as it is spelt in customers, sellers and GPS points."""
    return places.city_spellings(_raw(spark, root))


def open_order_risk(spark: SparkSession, root: str) -> DataFrame:
    """Orders still under way with their risk of arriving late."""
    raw = _raw(spark, root)
    return promises.open_order_risk(raw["shop_orders"], cleaning.typed_order_items(raw["order_items"]))


def delivery_time_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders that arrive within so many days, per customer state."""
    raw = _raw(spark, root)
    return promises.delivery_time_curve(raw["shop_orders"], raw["customers"])


def category_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product categories that are bought together in one order."""
    return analytics.category_pairs(_gold(spark, root)["products_sellers"])


# ---- day by day ----


def daily_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders under way, with the carrier and overdue at the end of every day."""
    return days.daily_open_orders(_raw(spark, root)["shop_orders"])


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected payment revenue of each day of the coming year, sale days included."""
    raw = _raw(spark, root)
    return days.revenue_forecast(raw["shop_orders"], cleaning.typed_payments(raw["order_payments"]))
