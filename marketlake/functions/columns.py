"""Column expressions built from Spark built-ins only, so they stay inside whole-stage codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import CANCELED, DELIVERED, MONEY

EARTH_RADIUS_KM = 6371.0
_DEGREE = math.pi / 180.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: str | Column) -> Column:
    """Double to decimal(10,2). Spark reads the double through its shortest decimal text and
    rounds half up, so 35.005 becomes 35.01. Under ANSI mode an overflow raises."""
    return _col(c).cast(MONEY)


def month_year(ts: str | Column = "order_purchase_timestamp") -> Column:
    """Purchase month as 'yyyy-MM', read from the zone-free timestamp's own text, so the
    session time zone never shifts a purchase into another month."""
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 7)


def year_of_month(month: str | Column = "month_year") -> Column:
    """Integer year from the first four characters of a 'yyyy-MM' label."""
    return F.substring(_col(month), 1, 4).cast("int")


def is_delivered(status: str | Column = "order_status") -> Column:
    """Exactly 'delivered': case and spaces count; a null status is null, which filters
    and conditional counts treat as false. Kept as a plain comparison so Parquet scans
    receive it as a pushed filter."""
    return _col(status) == F.lit(DELIVERED)


def is_sale(status: str | Column = "order_status") -> Column:
    """A sale is any order whose status is present and not exactly 'canceled'."""
    s = _col(status)
    return s.isNotNull() & (s != F.lit(CANCELED))


def delay_days(
    delivered: str | Column = "order_delivered_customer_date",
    purchased: str | Column = "order_purchase_timestamp",
) -> Column:
    """Calendar days from purchase to delivery (two minutes across midnight is 1); null
    without a delivery date."""
    return F.datediff(_col(delivered), _col(purchased))


def is_late(
    delivered: str | Column = "order_delivered_customer_date",
    estimated: str | Column = "order_estimated_delivery_date",
) -> Column:
    """Delivered strictly after the promised time; a missing delivery date is not late."""
    return F.coalesce(_col(delivered) > _col(estimated), F.lit(False))


def _floor_div(n: Column, d: Column) -> Column:
    """Exact floor(n / d) for decimals or integers with d > 0, as bigint."""
    r = F.pmod(n, d)
    return ((n - r) / d).cast("bigint")


def percentage(part: str | Column, total: str | Column) -> Column:
    """100 x part / total rounded half up (away from zero) to 2 decimals, computed exactly
    on decimals and returned as double; null when the total is 0 or null.

    With p = |part| and t = |total|, the rounded value in hundredths is
    floor((20000 p + t) / (2 t)), which needs no floating point at all.
    """
    p_signed = _col(part).cast("decimal(30,2)")
    t_signed = _col(total).cast("decimal(30,2)")
    p, t = F.abs(p_signed), F.abs(t_signed)
    hundredths = _floor_div(p * F.lit(20000) + t, t * F.lit(2))
    negative = (p_signed < 0) != (t_signed < 0)
    signed = F.when(negative & (p > 0), -hundredths).otherwise(hundredths)
    return F.when(t_signed.isNull() | (t_signed == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(100.0)
    )


def round_half_even_ratio(total: str | Column, count: str | Column) -> Column:
    """total / count rounded half to even to an integer, exactly, as bigint.

    floor division gives q and a remainder 0 <= r < count; the result is q + 1 when
    2r > count, or when 2r == count and q is odd. Null when count is 0 or null.
    """
    s = _col(total).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    r = F.pmod(s, n)
    q = ((s - r) / n).cast("bigint")
    twice = r * F.lit(2)
    bump = F.when((twice > n) | ((twice == n) & (F.pmod(q, F.lit(2)) == 1)), F.lit(1)).otherwise(F.lit(0))
    return F.when(n.isNull() | (n == 0), F.lit(None).cast("bigint")).otherwise(q + bump)


def exact_mean_double(total: str | Column, count: str | Column) -> Column:
    """Mean of an exact decimal or integer total over a count, as double: the total is
    converted once (correctly rounded) and divided once. Null when count is 0."""
    n = _col(count)
    return F.when(n == 0, F.lit(None).cast("double")).otherwise(_col(total).cast("double") / n.cast("double"))


def haversine_km(lat1: str | Column, lng1: str | Column, lat2: str | Column, lng2: str | Column) -> Column:
    """Great-circle distance in km between two (lat, lng) points in degrees, on a sphere
    of radius 6371.0 km."""
    deg = F.lit(_DEGREE)
    p1, p2 = _col(lat1) * deg, _col(lat2) * deg
    dphi = (_col(lat2) - _col(lat1)) * deg
    dlmb = (_col(lng2) - _col(lng1)) * deg
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
