"""Days, quarantined rows and order versions on small tables worked out by hand, and the forecast on
days that it hasn't seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import cleaning, days
from marketlake.plans import order_history, trust
from marketlake.schemas import RAW_DDL
from marketlake.sources import read_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def order(name, status="delivered", bought=1, carrier=None, arrived=None, promised=9, customer="c"):
    at = lambda day: None if day is None else dt.datetime(2022, 11, day, 23, 59)
    return (name, customer, status, at(bought), None, at(carrier), at(arrived), at(promised))


def orders(spark, *found):
    return spark.createDataFrame(list(found), RAW_DDL["shop_orders"])


def test_open_orders_of_each_day(spark):
    table = orders(
        spark,
        order("a", carrier=2, arrived=4, promised=3), order("a", carrier=2, arrived=4, promised=3),
        order("same day", bought=2, carrier=2, arrived=2),
        order("never ends", "shipped", bought=3, carrier=None, promised=3),
        order("carrier before purchase", bought=5, carrier=1, arrived=6),
        order("lost date", bought=1), order("left out", "canceled", bought=8), order("null", None, bought=8),
    )
    assert [r[1:] for r in rows(days.daily_open_orders(table))] == [(1, 0, 0), (1, 1, 0), (2, 1, 2), (1, 0, 1), (2, 1, 1)]
    assert rows(days.daily_open_orders(table.where("order_id = 'null'"))) == []


def test_black_friday_follows_the_fourth_thursday(spark):
    every = spark.sql("SELECT explode(sequence(DATE'2018-01-01', DATE'2024-12-31')) AS day")
    found = [r[0].isoformat() for r in every.where(days.is_black_friday("day")).orderBy("day").collect()]
    assert found == ["2018-11-23", "2019-11-29", "2020-11-27", "2021-11-26", "2022-11-25", "2023-11-24", "2024-11-29"]


def test_forecast_of_a_steady_shop(spark):
    # 10 a day, 20 on Mondays and 100 on the first of two Black Fridays; the second is to be foreseen
    every = spark.sql("SELECT explode(sequence(TIMESTAMP_NTZ'2021-06-01', TIMESTAMP_NTZ'2022-10-30', INTERVAL 1 DAY)) AS order_purchase_timestamp")
    table = every.selectExpr("string(order_purchase_timestamp) AS order_id", "'delivered' AS order_status", "order_purchase_timestamp")
    value = F.when(F.to_date("order_id") == "2021-11-26", 100).when(F.weekday(F.to_date("order_id")) == 0, 20).otherwise(10)
    found = {r["day"]: r for r in days.revenue_forecast(table, table.select("order_id", value.alias("payment_value")), weeks=4).collect()}
    assert min(found) == dt.date(2022, 10, 31) and len(found) == 28
    for day, r in found.items():
        expected = 100 if day == dt.date(2022, 11, 25) else 20 if day.weekday() == 0 else 10
        assert r["is_sale_day"] == (expected == 100) and r["low"] <= r["revenue"] <= r["high"]
        assert r["revenue"] == pytest.approx(expected, rel=0.03)
    assert rows(days.revenue_forecast(table.limit(0), table.selectExpr("order_id", "1 AS payment_value"))) == []


def test_forecast_of_unseen_days_beats_the_recent_mean(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    tables = read_tables(spark, root)
    table, payments = tables["shop_orders"].where("order_status <> 'canceled'"), cleaning.typed_payments(tables["order_payments"])
    true = dict(table.join(payments, "order_id").groupBy(F.to_date("order_purchase_timestamp")).agg(F.sum("payment_value").cast("double")).collect())
    cut = dt.date(2023, 10, 2)
    ahead = days.revenue_forecast(table.where(F.col("order_purchase_timestamp") < F.lit(cut)), payments, weeks=12).collect()
    recent = sum(true.get(cut - dt.timedelta(d), 0) for d in range(1, 57)) / 56
    errors = [(abs(true[r["day"]] - r["revenue"]), abs(true[r["day"]] - recent)) for r in ahead]
    ours, naive = (sum(e) for e in zip(*errors))
    inside = sum(r["low"] <= true[r["day"]] <= r["high"] for r in ahead) / len(ahead)
    assert len(ahead) == 84 and sum(r["is_sale_day"] for r in ahead) == 1
    assert ours < naive and 0.65 <= inside <= 0.95, (ours, naive, inside)


def test_rows_with_broken_references_are_set_aside(spark, tmp_path):
    item = lambda o, n, p, s: (o, n, p, s, dt.datetime(2022, 1, 1), 1.0, 1.0)
    review = lambda r, o: (r, o, 5, None, None, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1))
    tables = {
        "customers": spark.createDataFrame([("c",), ("c",), (None,)], "customer_id string"),
        "products": spark.createDataFrame([("p",), (None,)], "product_id string"),
        "sellers": spark.createDataFrame([("s",)], "seller_id string"),
        "shop_orders": orders(spark, order("a"), order("a"), order("b", customer="C"), order("b", customer="C"), order("d", customer=None)),
        "order_items": spark.createDataFrame(
            [item("a", 1, "p", "s"), item("a", 2, None, "S"), item("b", 1, "p", "?"), item("b", 1, "p", "?"), item("x", 1, "p", "s")], RAW_DDL["order_items"]
        ),
        "order_payments": spark.createDataFrame([("a", 1, "boleto", 1, 1.0), ("d", 1, "boleto", 1, 1.0)], RAW_DDL["order_payments"]),
        "order_reviews": spark.createDataFrame([review("r", "a"), review("r", "b")], RAW_DDL["order_reviews"]),
    }
    trust.build_trusted(tables, str(tmp_path))
    assert rows(trust.quarantine_report(spark, str(tmp_path))) == sorted([
        ("shop_orders", "b", None, ["customer_id"], 2), ("shop_orders", "d", None, ["customer_id"], 1),
        ("order_items", "a", "2", ["product_id", "seller_id"], 1), ("order_items", "b", "1", ["order_id", "seller_id"], 2),
        ("order_items", "x", "1", ["order_id"], 1), ("order_payments", "d", "1", ["order_id"], 1), ("order_reviews", "b", "r", ["order_id"], 1),
    ], key=repr)
    kept, aside = trust.accepted(spark, str(tmp_path)), trust.quarantine(spark, str(tmp_path))
    trust.build_trusted({name: df.limit(0) for name, df in tables.items()}, str(tmp_path / "empty"))
    assert rows(trust.quarantine_report(spark, str(tmp_path / "empty"))) == []
    for name in trust.REFERENCES:
        assert rows(kept[name].unionAll(aside[name].drop("broken"))) == rows(tables[name])


def test_versions_of_orders(spark, tmp_path):
    root, day = str(tmp_path), lambda n: dt.date(2022, 12, n)
    first = [order("a", "created"), order("b", "created"), order("b", "created")]
    second = [order("a", "shipped", carrier=2), order("b", "created"), order("new")]
    third = [order("a", "shipped", carrier=2), order("new")]
    for n, export in ((1, first), (2, second), (3, third)):
        assert order_history.load_export(orders(spark, *export), day(n), root)
        assert not order_history.load_export(orders(spark, *export), day(n), root)
    assert order_history.load_export(orders(spark, *second), day(4), root)  # b is back
    found = [(r["order_id"], r["order_status"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in order_history.versions(spark, root).collect()]
    assert sorted(found) == [("a", "created", 1, 2), ("a", "shipped", 2, None), ("b", "created", 1, 3), ("b", "created", 4, None), ("new", "delivered", 2, None)]
    for n, export in ((1, first), (2, second), (3, third), (4, second)):
        assert rows(order_history.orders_as_of(spark, root, day(n))) == rows(orders(spark, *export).distinct())
    # a corrected export takes the place of the first, even where nothing is left to change
    assert order_history.load_export(orders(spark, *third), day(4), root)
    assert rows(order_history.orders_as_of(spark, root, day(4))) == rows(orders(spark, *third))
    with pytest.raises(ValueError):
        order_history.load_export(orders(spark, *first), day(2), root)


def test_history_of_no_orders(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        order_history.versions(spark, str(tmp_path))
    order_history.load_export(orders(spark, order("a")).limit(0), dt.date(2022, 1, 1), str(tmp_path))
    assert rows(order_history.versions(spark, str(tmp_path))) == []
