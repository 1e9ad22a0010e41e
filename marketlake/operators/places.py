"""One name for each city, whatever way it is spelt."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The columns with the state and city of each table.
PLACES = {
    "customers": ("customer_state", "customer_city"),
    "sellers": ("seller_state", "seller_city"),
    "geolocation": ("geolocation_state", "geolocation_city"),
}


#: What Unicode counts as white space.
_SPACE = r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


@cache
def _accents() -> tuple[str, str]:
    """Letters with accents and the same letters without, then the accents that stand alone."""
    letters, marks = {}, []
    for c in map(chr, range(128, sys.maxunicode + 1)):
        if unicodedata.category(c).startswith("M"):
            marks.append(c)
        elif unicodedata.decomposition(c)[:1] not in ("", "<"):
            base = "".join(d for d in unicodedata.normalize("NFD", c) if not unicodedata.category(d).startswith("M"))
            if len(base) == 1:
                letters[c] = base
    return "".join([*letters, *marks]), "".join(letters.values())


def _trimmed(city: Column) -> Column:
    return F.regexp_replace(city, rf"\A{_SPACE}|{_SPACE}\z", "")


def _plain(city: Column) -> Column:
    """What all spellings of a city share."""
    accented, bare = _accents()
    return F.translate(F.lower(F.regexp_replace(_trimmed(city), _SPACE, " ")), accented, bare)


def city_spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every (state, city) of customers, sellers and GPS points, with standard_city and n_rows.

    Spellings that differ in case, accents or white space mean one city of their state. Its standard
    name is the most frequent spelling, white space at both ends aside; ties go to the smallest.
    Rows without a city are left out. Misspelt letters are not mended.

    Rows are counted per spelling first, so a city with very many rows costs no more than others."""
    pairs = [tables[name].select(F.upper(state).alias("state"), F.col(city).alias("city")) for name, (state, city) in PLACES.items()]
    counts = reduce(DataFrame.unionAll, pairs).where("city is not null").groupBy("state", "city").agg(F.count(F.lit(1)).alias("n_rows"))
    named = counts.select("*", _plain(F.col("city")).alias("plain"), _trimmed(F.col("city")).alias("trimmed"))
    own = F.sum("n_rows").over(Window.partitionBy("state", "plain", "trimmed"))
    best = F.min(F.struct((-F.col("own")).alias("n"), "trimmed")).over(Window.partitionBy("state", "plain"))
    return named.withColumn("own", own).select("state", "city", best["trimmed"].alias("standard_city"), "n_rows")
