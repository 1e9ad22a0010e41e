"""Table names, declared schemas, cast maps and the status values the logic depends on."""

from __future__ import annotations

# The nine raw exports, in the order they are reported.
RAW_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "sellers",
    "products",
    "category_names",
    "geolocation",
)

# Silver keeps seven tables: category names and GPS points are folded into
# products, customers and sellers.
SILVER_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "customers",
    "sellers",
)

# Gold marts, unaggregated.
GOLD_TABLES = ("sales", "sales_items", "deliveries_reviews", "products_sellers", "geo_customers")

MONEY = "decimal(10,2)"
SMALL = "smallint"

# Order status values the logic depends on; they are compared exactly.
DELIVERED = "delivered"
CANCELED = "canceled"

# Payment types recoded in silver: undefined payments count as vouchers.
PAYMENT_TYPE_RECODE = {"not_defined": "voucher"}

# Declared raw schemas, so CSV readers need no inference pass.
RAW_DDL = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    "products": (
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "category_names": "product_category_name string, product_category_name_english string",
    "geolocation": (
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
}

# Silver casts. Money rounds half up from the double's shortest decimal text.
ORDER_ITEM_TYPES = {"order_item_id": SMALL, "price": MONEY, "freight_value": MONEY}
PAYMENT_TYPES = {"payment_sequential": SMALL, "payment_installments": SMALL, "payment_value": MONEY}
PRODUCT_TYPES = {
    "product_name_lenght": SMALL,
    "product_description_lenght": SMALL,
    "product_photos_qty": SMALL,
    "product_length_cm": SMALL,
    "product_height_cm": SMALL,
    "product_width_cm": SMALL,
}
REVIEW_TYPES = {"review_score": SMALL}


def raw_schema(table: str) -> str:
    """Declared schema of a raw table, as DDL accepted by DataFrameReader.schema."""
    return RAW_DDL[table]
