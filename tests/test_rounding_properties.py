"""The exact rounding helpers agree with rational arithmetic on generated inputs."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.functions import percentage, round_half_even_ratio

cents = st.integers(min_value=-10**15, max_value=10**15)


def half_up_hundredths(part: Fraction, total: Fraction) -> float | None:
    if total == 0:
        return None
    value = 100 * part / total * 100
    magnitude = abs(value)
    rounded = int(magnitude + Fraction(1, 2))
    return (rounded if value >= 0 else -rounded) / 100


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=60))
def test_percentage_matches_fractions(spark, pairs):
    rows = [(Decimal(p) / 100, Decimal(t) / 100) for p, t in pairs]
    df = spark.createDataFrame(rows, "p decimal(20,2), t decimal(20,2)")
    got = [r[0] for r in df.select(percentage(F.col("p"), F.col("t"))).collect()]
    want = [half_up_hundredths(Fraction(p), Fraction(t)) for p, t in pairs]
    assert got == [None if w is None else w + 0.0 for w in want]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=60))
def test_half_even_ratio_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "s bigint, n bigint")
    got = [r[0] for r in df.select(round_half_even_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [round(Fraction(s, n)) for s, n in pairs]
