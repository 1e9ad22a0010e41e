"""CSV exports as streams: odd but readable rows load as they are, unreadable ones are set aside with
their text, and a restart repeats none."""

from __future__ import annotations

from marketlake.streaming import exports

HEADER = "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"

# Deliberately damaged rows: a bad time and a missing field.
FIRST = HEADER + '"a\nb",c,"",2022-01-01T10:00:00,,,,2022-01-09T00:00:00\n' + "bad,c,created,unknown,,,,2022-01-09T00:00:00\n"
SECOND = HEADER + 'd, c ,"said ""so"", twice",2022-01-02T10:00:00,,,,2022-01-09T00:00:00\n' + "short,c,created\n"


def test_odd_rows_load_and_unreadable_ones_are_kept_aside(spark, tmp_path):
    source, bronze, checkpoints = (str(tmp_path / name) for name in ("in", "bronze", "checkpoints"))
    for name, text in (("1", FIRST), ("2", SECOND)):
        folder = tmp_path / "in" / "shop_orders" / name
        folder.mkdir(parents=True)
        (folder / "export.csv").write_text(text)
        exports.ingest_exports(spark, source, bronze, checkpoints, ["shop_orders"])
    exports.ingest_exports(spark, source, bronze, checkpoints, ["shop_orders"])  # nothing new
    rows = sorted(tuple(r) for r in exports.read_bronze(spark, bronze, "shop_orders").select("order_id", "customer_id", "order_status", "order_approved_at").collect())
    assert rows == [("a\nb", "c", "", None), ("d", " c ", 'said "so", twice', None)]
    aside = sorted(r[0].strip() for r in exports.read_quarantine(spark, bronze, "shop_orders").collect())
    assert aside == ["bad,c,created,unknown,,,,2022-01-09T00:00:00", "short,c,created"]
    assert [tuple(r) for r in exports.ingest_report(spark, bronze, ["shop_orders"]).collect()] == [("shop_orders", 2, 2, 1, 6)]
