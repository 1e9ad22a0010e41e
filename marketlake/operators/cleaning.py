"""Typing, repairs and enrichment that turn raw tables into silver tables.

No operator here drops, adds or merges rows: silver keeps every raw row, repeats included.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import is_delivered, round_half_even_ratio
from marketlake.lazy import LazyTables
from marketlake.schemas import (
    ORDER_ITEM_TYPES,
    PAYMENT_TYPE_RECODE,
    PAYMENT_TYPES,
    PRODUCT_TYPES,
    REVIEW_TYPES,
)


def cast_columns(df: DataFrame, types: Mapping[str, str], safe: bool = False) -> DataFrame:
    """Cast the named columns in place, keeping column order. Under ANSI mode a value that
    does not fit raises; `safe=True` turns such values into nulls instead."""
    cast = (lambda c, t: F.col(c).try_cast(t)) if safe else (lambda c, t: F.col(c).cast(t))
    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def typed_order_items(order_items: DataFrame) -> DataFrame:
    """Line number as smallint; price and freight as money (half up from decimal text)."""
    return cast_columns(order_items, ORDER_ITEM_TYPES)


def typed_payments(order_payments: DataFrame) -> DataFrame:
    """Sequence and instalments as smallint; amount as money. Types are not recoded."""
    return cast_columns(order_payments, PAYMENT_TYPES)


def typed_products(products: DataFrame) -> DataFrame:
    """The six size and count measures as smallint; weight stays int (it exceeds 32,767)."""
    return cast_columns(products, PRODUCT_TYPES)


def typed_reviews(order_reviews: DataFrame) -> DataFrame:
    """Score as smallint; titles and messages are kept byte for byte."""
    return cast_columns(order_reviews, REVIEW_TYPES)


def recode(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact values of one column; other values and nulls stay."""
    c = F.col(column)
    expr: Column = c
    for old, new in mapping.items():
        expr = F.when(c == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def recode_payment_types(order_payments: DataFrame) -> DataFrame:
    """Silver payments: typed, with 'not_defined' recoded as 'voucher'. Zero amounts stay."""
    return recode(typed_payments(order_payments), "payment_type", PAYMENT_TYPE_RECODE)


def mean_gap(
    df: DataFrame,
    start: str = "order_purchase_timestamp",
    end: str = "order_approved_at",
    alias: str = "gap_seconds",
) -> DataFrame:
    """One row: mean of (end - start) in whole seconds over rows where end is present,
    negative gaps included, rounded half to even; null when no row has an end time.

    The sum and count are exact integers, so the rounding is exact at any row count.
    """
    gap = F.unix_timestamp(F.col(end)) - F.unix_timestamp(F.col(start))
    stats = df.where(F.col(end).isNotNull()).agg(
        F.sum(gap.cast("decimal(38,0)")).alias("total"), F.count(F.lit(1)).alias("n")
    )
    return stats.select(round_half_even_ratio("total", "n").alias(alias))


def mean_approval_gap(shop_orders: DataFrame) -> DataFrame:
    """Mean purchase-to-approval time in whole seconds, fitted on the raw orders."""
    return mean_gap(shop_orders)


def _shift(ts: str, gap: Column) -> Column:
    return F.col(ts) + F.make_dt_interval(secs=gap.cast("decimal(18,6)"))


def fill_missing_time(
    df: DataFrame, start: str, end: str, gap: Column, where: Column | None = None
) -> DataFrame:
    """Set a null `end` to `start + gap` where `where` holds; when gap is null nothing changes."""
    cond = F.col(end).isNull() & gap.isNotNull()
    if where is not None:
        cond = cond & where
    return df.withColumn(end, F.when(cond, _shift(start, gap)).otherwise(F.col(end)))


def fix_inverted_time(df: DataFrame, start: str, end: str, gap: Column) -> DataFrame:
    """Set an `end` strictly before `start`, in any row, to `start + gap`."""
    cond = (F.col(end) < F.col(start)) & gap.isNotNull()
    return df.withColumn(end, F.when(cond, _shift(start, gap)).otherwise(F.col(end)))


def _with_gap(shop_orders: DataFrame) -> DataFrame:
    # The fitted gap is a scalar subquery bound to one column, so Spark evaluates the
    # one-row fit once per action and no repair repeats it.
    return shop_orders.withColumn("_gap", mean_approval_gap(shop_orders).scalar())


_APPROVAL = ("order_purchase_timestamp", "order_approved_at")


def fill_missing_approvals(shop_orders: DataFrame) -> DataFrame:
    """Delivered orders without an approval get purchase time plus the mean gap."""
    df = _with_gap(shop_orders)
    return fill_missing_time(df, *_APPROVAL, F.col("_gap"), where=is_delivered()).drop("_gap")


def fix_inverted_approvals(shop_orders: DataFrame) -> DataFrame:
    """Approvals before the purchase, in any status, become purchase plus the mean gap."""
    df = _with_gap(shop_orders)
    return fix_inverted_time(df, *_APPROVAL, F.col("_gap")).drop("_gap")


def repaired_orders(shop_orders: DataFrame) -> DataFrame:
    """Silver orders: fill missing delivered approvals, then fix inverted ones, both with
    one gap fitted on the raw rows before either repair."""
    df = _with_gap(shop_orders)
    filled = fill_missing_time(df, *_APPROVAL, F.col("_gap"), where=is_delivered())
    return fix_inverted_time(filled, *_APPROVAL, F.col("_gap")).drop("_gap")


# Decimal places kept when summing coordinates exactly; degrees need at most 15.
COORD_SCALE = 18


def zip_centroids(
    geolocation: DataFrame,
    zip_col: str = "geolocation_zip_code_prefix",
    lat: str = "geolocation_lat",
    lng: str = "geolocation_lng",
    city: str = "geolocation_city",
    state: str = "geolocation_state",
) -> DataFrame:
    """One row per zip prefix: mean coordinates over all its points (repeats and outliers
    included) and the smallest (city, state) pair by code point.

    Two stages keep the large stage a hash aggregate: points are first summed per
    (prefix, city, state) spelling, which map-side combining shrinks to a few rows per
    prefix even when one prefix holds a large share of the points; the string minimum is
    then taken over that small result.

    Coordinates are summed exactly as decimals (each double by its shortest decimal text,
    as a CSV export prints it) and divided once, so the mean does not depend on how the
    points are partitioned or in which order partial sums merge.
    """
    exact = f"decimal(38,{COORD_SCALE})"
    spellings = geolocation.groupBy(zip_col, city, state).agg(
        F.sum(F.col(lat).cast(exact)).alias("_lat_sum"),
        F.sum(F.col(lng).cast(exact)).alias("_lng_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    n = F.sum("_n")
    merged = spellings.groupBy(zip_col).agg(
        (F.sum("_lat_sum") / n).cast(exact).cast("double").alias(lat),
        (F.sum("_lng_sum") / n).cast(exact).cast("double").alias(lng),
        F.min(F.struct(F.col(city).alias("c"), F.col(state).alias("s"))).alias("_place"),
    )
    return merged.select(
        zip_col, lat, lng, F.col("_place.c").alias(city), F.col("_place.s").alias(state)
    )


def translate_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Add product_category_name_english by exact category name; null when the category is
    null or untranslated. Products keep their columns and order; none is dropped or repeated
    (category names are unique)."""
    names = category_names.select(
        F.col("product_category_name").alias("_category"), "product_category_name_english"
    )
    joined = products.join(names, products["product_category_name"] == names["_category"], "left")
    return joined.select(*[products[c] for c in products.columns], "product_category_name_english")


def products_with_english_category(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Silver products: typed catalogue plus the English category name."""
    return translate_categories(typed_products(products), category_names)


def attach_coordinates(df: DataFrame, centroids: DataFrame, zip_col: str) -> DataFrame:
    """Add geolocation_lat and geolocation_lng of the centroid whose prefix equals `zip_col`;
    null for a prefix without points. The centroid's key, city and state are not carried."""
    coords = centroids.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"), "geolocation_lat", "geolocation_lng"
    )
    joined = df.join(coords, df[zip_col] == coords["_zip"], "left")
    return joined.select(*[df[c] for c in df.columns], "geolocation_lat", "geolocation_lng")


def customers_with_coordinates(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Silver customers: each record with the mean coordinates of its zip prefix."""
    return attach_coordinates(customers, centroids, "customer_zip_code_prefix")


def sellers_with_coordinates(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Silver sellers: each seller with the mean coordinates of its zip prefix."""
    return attach_coordinates(sellers, centroids, "seller_zip_code_prefix")


def silver_tables(raw: Mapping[str, DataFrame], centroids: DataFrame | None = None) -> LazyTables:
    """The seven silver tables from the nine raw ones, each derived when it is asked for. Pass
    precomputed `centroids` to share one zip collapse between customers and sellers."""
    places = LazyTables({"zip": lambda: centroids if centroids is not None else zip_centroids(raw["geolocation"])})
    return LazyTables(
        {
            "shop_orders": lambda: repaired_orders(raw["shop_orders"]),
            "order_items": lambda: typed_order_items(raw["order_items"]),
            "order_payments": lambda: recode_payment_types(raw["order_payments"]),
            "order_reviews": lambda: typed_reviews(raw["order_reviews"]),
            "products": lambda: products_with_english_category(raw["products"], raw["category_names"]),
            "customers": lambda: customers_with_coordinates(raw["customers"], places["zip"]),
            "sellers": lambda: sellers_with_coordinates(raw["sellers"], places["zip"]),
        }
    )
