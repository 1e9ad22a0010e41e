"""A hand-sized marketplace, invented for the tests, whose results can be read off by hand.

Order o1: two payments x three items, two at one price; multi-line review with quotes.
o2: missing approval; delivered across midnight, one minute late; two reviews.
o3: approval before purchase; no delivery dates; zero 'not_defined' payment; untranslated category.
o4: canceled, approval stays null. o5: shipped. o6: delivered exactly at the estimate, no
payment, unknown product, makes the mean gap end in .5. o7: null status, unknown customer.
o8: delivered late, no items and no review.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from marketlake.schemas import RAW_DDL


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def ts_like(s: str) -> bool:
    """Whether a fixture value is a 'YYYY-MM-DD HH:MM:SS' time."""
    return len(s) == 19 and s[4] == "-" and s[10] == " " and s[13] == ":"


ORDERS = [
    ("o1", "c1", "delivered", "2017-01-10 10:00:00", "2017-01-10 11:00:00", "2017-01-11 09:00:00", "2017-01-15 12:00:00", "2017-01-20 00:00:00"),
    ("o2", "c2", "delivered", "2017-01-31 23:59:00", None, "2017-02-01 00:00:30", "2017-02-01 00:01:00", "2017-02-01 00:00:00"),
    ("o3", "c3", "delivered", "2018-03-05 08:00:00", "2018-03-05 07:00:00", None, None, "2018-03-20 00:00:00"),
    ("o4", "c1", "canceled", "2018-03-06 09:00:00", None, None, None, "2018-03-25 00:00:00"),
    ("o5", "c2", "shipped", "2018-04-01 12:00:00", "2018-04-01 14:00:00", "2018-04-02 12:00:00", None, "2018-04-15 00:00:00"),
    ("o6", "c3", "delivered", "2018-04-02 10:00:00", "2018-04-02 10:00:02", "2018-04-03 10:00:00", "2018-04-12 00:00:00", "2018-04-12 00:00:00"),
    ("o7", "c9", None, "2018-05-01 10:00:00", None, None, None, "2018-05-10 00:00:00"),
    ("o8", "c1", "delivered", "2018-05-02 10:00:00", None, "2018-05-03 10:00:00", "2018-05-30 10:00:00", "2018-05-10 00:00:00"),
]
SHIP = "2017-01-01 00:00:00"
ITEMS = [
    ("o1", 1, "p1", "s1", SHIP, 10.00, 1.00),
    ("o1", 2, "p1", "s1", SHIP, 10.00, 1.00),
    ("o1", 3, "p2", "s2", SHIP, 30.00, 3.00),
    ("o2", 1, "p2", "s2", SHIP, 40.00, 5.00),
    ("o3", 1, "p3", "s1", SHIP, 25.00, 0.00),
    ("o4", 1, "p1", "s1", SHIP, 10.00, 2.00),
    ("o5", 1, "p4", "s2", SHIP, 60.00, 10.00),
    ("o6", 1, "p9", "s1", SHIP, 15.00, 1.50),
]
PAYMENTS = [
    ("o1", 1, "credit_card", 2, 50.00),
    ("o1", 2, "voucher", 1, 5.00),
    ("o2", 1, "credit_card", 1, 45.00),
    ("o3", 1, "boleto", 1, 25.00),
    ("o3", 2, "not_defined", 1, 0.00),
    ("o4", 1, "credit_card", 1, 12.00),
    ("o5", 1, "boleto", 1, 70.00),
    ("o7", 1, "credit_card", 1, 9.00),
    ("o8", 1, "credit_card", 1, 20.00),
]
REVIEWED = "2018-06-01 00:00:00"
REVIEWS = [
    ("r1", "o1", 5, "t", 'said "great"\nsecond line', REVIEWED, REVIEWED),
    ("r2", "o2", 1, "t", None, REVIEWED, REVIEWED),
    ("r3", "o2", 2, "t", "late, sadly", REVIEWED, REVIEWED),
    ("r4", "o3", 4, "t", None, REVIEWED, REVIEWED),
    ("r5", "o4", 1, "t", None, REVIEWED, REVIEWED),
    ("r6", "o6", 3, "t", None, REVIEWED, REVIEWED),
]
CUSTOMERS = [("c1", "u1", 1001, "alpha", "AA"), ("c2", "u2", 20002, "beta", "BB"), ("c3", "u3", 99999, "gamma", "BB")]
SELLERS = [("s1", 1001, "alpha", "AA"), ("s2", 88888, "delta", "CC")]
PRODUCTS = [
    ("p1", "livros", 10, 100, 1, 500, 20, 5, 15),
    ("p2", "jogos", 12, 200, 2, 600, 30, 10, 20),
    ("p3", "raros", 8, 50, 1, 700, 10, 10, 10),
    ("p4", None, None, None, None, 800, 40, 20, 30),
]
GEOLOCATION = [
    (1001, -23.0, -46.0, "alpha", "AA"),
    (1001, -23.0, -46.0, "alpha", "AA"),
    (1001, -26.0, -49.0, "alfa", "AA"),
    (20002, -22.0, -43.0, "beta", "BB"),
]
CATEGORY_NAMES = [("livros", "books"), ("jogos", "games")]

_TS_COLUMNS = {
    "shop_orders": range(3, 8),
    "order_items": [4],
    "order_reviews": [5, 6],
}

ROWS = {
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "geolocation": GEOLOCATION,
}


def frames(spark: SparkSession):
    out = {}
    for name, rows in ROWS.items():
        idx = set(_TS_COLUMNS.get(name, []))
        typed = [tuple(ts(v) if i in idx else v for i, v in enumerate(r)) for r in rows]
        out[name] = spark.createDataFrame(typed, RAW_DDL[name])
    return out


def write_tables(spark: SparkSession, root: str) -> str:
    """Write the fixture as `<root>/<table>.parquet` and return root."""
    for name, df in frames(spark).items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
    return root


def rows_typed() -> dict[str, list[tuple]]:
    """The fixture rows with their time strings as datetimes."""
    return {
        name: [tuple(ts(v) if isinstance(v, str) and ts_like(v) else v for v in r) for r in rows]
        for name, rows in ROWS.items()
    }
