"""Data-quality audits that return DataFrames instead of printing.

Null counts and duplicate counts are one aggregate per table. Join-key discovery scans a table
once for each of its shared keys and measures all of them in one shuffle.
Feed them unrepaired tables, except duplicate_rows, which audits typed and repaired ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import is_delivered

ZIP_SUFFIX = "zip_code_prefix"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: name, row count (repeats counted), column count and column names
    in table order."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"),
            "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return _union(rows)


def key_name(column: str) -> str:
    """Columns ending in 'zip_code_prefix' count as the one key 'zip_code_prefix'."""
    return ZIP_SUFFIX if column.endswith(ZIP_SUFFIX) else column


def join_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column names shared by two or more tables, measured on the data.

    One row per key and pair of tables holding it (left before right by name): distinct
    non-null values on each side and values present in both, compared exactly as text.
    Every (key, value) is tagged with a bit per table holding it; one aggregation ORs the
    bits per value, so a single shuffle measures all keys and pairs at once.
    """
    names = sorted(tables)
    bit = {t: 1 << i for i, t in enumerate(names)}
    holders: dict[str, list[tuple[str, str]]] = defaultdict(list)
    for t in names:
        for c in tables[t].columns:
            holders[key_name(c)].append((t, c))
    shared = {k: v for k, v in holders.items() if len({t for t, _ in v}) >= 2}
    if not shared:
        raise ValueError("no column name is shared by two tables")
    tagged = _union(
        [
            tables[t].select(
                F.lit(k).alias("key"), F.col(c).cast("string").alias("value"), F.lit(bit[t]).alias("bit")
            ).where(F.col("value").isNotNull())
            for k, cols in sorted(shared.items())
            for t, c in cols
        ]
    )
    masks = tagged.groupBy("key", "value").agg(F.bit_or("bit").alias("mask"))
    per_key = masks.groupBy("key").agg(
        *[
            F.count_if((F.col("mask").bitwiseAND(F.lit(bit[a] | bit[b]))) == F.lit(bit[a] | bit[b])).alias(
                f"m_{a}__{b}"
            )
            for a, b in combinations(names, 2)
        ],
        *[F.count_if(F.col("mask").bitwiseAND(F.lit(bit[t])) != 0).alias(f"n_{t}") for t in names],
    )
    # One projection over the per-key row turns it into one row per pair of tables; a
    # filter per pair would be pushed into the scans and split the job into copies.
    pairs = None
    for k, cols in sorted(shared.items()):
        held = sorted({t for t, _ in cols})
        structs = F.array(
            *[
                F.struct(
                    F.lit(a).alias("left"),
                    F.lit(b).alias("right"),
                    F.col(f"n_{a}").alias("left_keys"),
                    F.col(f"n_{b}").alias("right_keys"),
                    F.col(f"m_{a}__{b}").alias("matched_keys"),
                )
                for a, b in combinations(held, 2)
            ]
        )
        pairs = F.when(F.col("key") == F.lit(k), structs) if pairs is None else pairs.when(F.col("key") == F.lit(k), structs)
    return per_key.select("key", F.explode(pairs).alias("_pair")).select("key", "_pair.*")


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """(table, column, n_null) for every column of one table, in one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column", "n_null").select(
        F.lit(name).alias("table"), "column", "n_null"
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls per column of every table, keeping only columns that have some. Empty or
    white-space text is not null."""
    return _union([null_counts(n, df) for n, df in tables.items()]).where(F.col("n_null") > 0)


def nulls_by_group(df: DataFrame, by: str, columns: Mapping[str, str]) -> DataFrame:
    """Per exact value of `by` (null is its own group), the nulls of each column, named by
    the mapping's keys; ascending with null first."""
    return (
        df.groupBy(by)
        .agg(*[F.count_if(F.col(c).isNull()).alias(alias) for alias, c in columns.items()])
        .orderBy(F.asc_nulls_first(by))
    )


def nulls_by_status(shop_orders: DataFrame) -> DataFrame:
    """Missing approval, carrier and customer delivery dates per order status."""
    return nulls_by_group(
        shop_orders,
        "order_status",
        {
            "null_approved": "order_approved_at",
            "null_carrier": "order_delivered_carrier_date",
            "null_customer": "order_delivered_customer_date",
        },
    )


# Delivered orders missing a date, by rule name and the column that is missing.
DELIVERY_DATE_RULES = {
    "delivered_no_approval": "order_approved_at",
    "delivered_no_customer_date": "order_delivered_customer_date",
    "delivered_no_carrier_date": "order_delivered_carrier_date",
}


def violations(df: DataFrame, rules: Mapping[str, object]) -> DataFrame:
    """(rule, n_rows) counting rows that break each rule (a boolean Column per rule), all
    rules in one pass; a rule no row breaks has 0."""
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    return counts.unpivot([], list(rules), "rule", "n_rows")


def order_date_violations(shop_orders: DataFrame) -> DataFrame:
    """Delivered orders lacking an approval, a customer delivery date or a carrier date."""
    rules = {name: is_delivered() & F.col(c).isNull() for name, c in DELIVERY_DATE_RULES.items()}
    return violations(shop_orders, rules)


def zero_payments(typed_payments: DataFrame) -> DataFrame:
    """Typed payments of exactly 0.00, listed for review; they stay in the data."""
    return typed_payments.where(F.col("payment_value") == 0)


def duplicate_count(name: str, df: DataFrame) -> DataFrame:
    """(table, n_duplicates): rows minus distinct rows over all columns, nulls equal. One scan
    and one shuffle per table; copies within a task are combined before the shuffle."""
    counts = df.groupBy(*df.columns).count()
    return counts.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("n_duplicates")).select(
        F.lit(name).alias("table"), "n_duplicates"
    )


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fully repeated rows per table. Reports only; nothing is removed."""
    return _union([duplicate_count(n, df) for n, df in tables.items()])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur in more than one row, with their row counts."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def duplicate_zip_prefixes(geolocation: DataFrame) -> DataFrame:
    """Zip prefixes with more than one geolocation point."""
    return duplicate_keys(geolocation, ["geolocation_zip_code_prefix"])


def dedup_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows before, and distinct key values after collapsing on `keys`."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.sum("_n").cast("bigint").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")).select(
        F.coalesce("rows_before", F.lit(0).cast("bigint")).alias("rows_before"), "rows_after"
    )


def geolocation_dedup_summary(geolocation: DataFrame) -> DataFrame:
    """Geolocation size before and after collapsing to one row per zip prefix."""
    return dedup_summary(geolocation, ["geolocation_zip_code_prefix"])


AUDIT_SCHEMA = "audit string, table string, subject string, value bigint"


def audit_report(raw: Mapping[str, DataFrame], repaired: Mapping[str, DataFrame]) -> DataFrame:
    """Every audit in one long report, (audit, table, subject, value), computed as one
    Spark job: row counts, nulls per column, nulls per order status, delivered-date
    violations, zero payments, duplicate rows after repair, repeated zip prefixes, the
    geolocation collapse and join-key coverage."""
    orders = raw["shop_orders"]
    geo = raw["geolocation"]
    parts = [
        table_profile(raw).select(F.lit("row_count").alias("audit"), "table", F.lit(None).cast("string").alias("subject"), F.col("n_rows").alias("value")),
        null_profile(raw).select(F.lit("null_count").alias("audit"), "table", F.col("column").alias("subject"), F.col("n_null").alias("value")),
        nulls_by_status(orders)
        .unpivot("order_status", ["null_approved", "null_carrier", "null_customer"], "measure", "value")
        .select(
            F.lit("nulls_by_status").alias("audit"),
            F.lit("shop_orders").alias("table"),
            F.concat_ws("=", F.col("measure"), F.coalesce(F.col("order_status"), F.lit("<null>"))).alias("subject"),
            "value",
        ),
        order_date_violations(orders).select(F.lit("date_violation").alias("audit"), F.lit("shop_orders").alias("table"), F.col("rule").alias("subject"), F.col("n_rows").alias("value")),
        zero_payments(repaired["order_payments_typed"]).agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("zero_payments").alias("audit"), F.lit("order_payments").alias("table"), F.lit(None).cast("string").alias("subject"), "value"
        ),
        duplicate_rows({k: v for k, v in repaired.items() if k != "order_payments_typed"}).select(
            F.lit("duplicate_rows").alias("audit"), "table", F.lit(None).cast("string").alias("subject"), F.col("n_duplicates").alias("value")
        ),
        duplicate_zip_prefixes(geo).agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("repeated_zip_prefixes").alias("audit"), F.lit("geolocation").alias("table"), F.lit(None).cast("string").alias("subject"), "value"
        ),
        geolocation_dedup_summary(geo)
        .unpivot([], ["rows_before", "rows_after"], "subject", "value")
        .select(F.lit("zip_collapse").alias("audit"), F.lit("geolocation").alias("table"), "subject", "value"),
        join_keys(raw)
        .unpivot(["key", "left", "right"], ["left_keys", "right_keys", "matched_keys"], "measure", "value")
        .select(
            F.lit("join_key").alias("audit"),
            F.concat_ws("|", "left", "right").alias("table"),
            F.concat_ws(":", "key", "measure").alias("subject"),
            "value",
        ),
    ]
    return _union(parts)
