"""Column expressions shared by the jobs: cleaning, casts, keys, rounding and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Text values that mean "missing" in the raw files (suppressed or not available).
MISSING_TEXT = ("", "*", "N/D")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column, sentinels: Iterable[str] = MISSING_TEXT) -> Column:
    """Trim, and turn empty or sentinel values into NULL."""
    t = F.trim(col_(c))
    return F.when(t.isin(list(sentinels)), F.lit(None).cast("string")).otherwise(t)


def int_from_text(c: str | Column) -> Column:
    """Read text as an integer through a double, truncating ('1026.0' -> 1026); NULL when unreadable."""
    return clean_text(c).try_cast("double").try_cast("int")


def decimal_from_text(c: str | Column, precision: int, scale: int) -> Column:
    """Read text as DECIMAL(p, s), rounding half up; NULL when unreadable or too large."""
    return clean_text(c).try_cast(DecimalType(precision, scale))


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Round a number half up to ``scale`` places as DECIMAL(p, s); NULL on overflow."""
    return col_(c).try_cast(DecimalType(precision, scale))


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``scale * num / den``; NULL on a NULL input or a zero base."""
    return F.try_divide(col_(num) * F.lit(scale), col_(den))


def pad_district(c: str | Column) -> Column:
    """District code left-padded with zeros to three characters ('2' -> '002')."""
    return F.lpad(F.trim(col_(c)), 3, "0")


def zone_key(ent: str | Column, mun: str | Column, loc: str | Column, ageb: str | Column) -> Column:
    """13-character zone key: state 2 + district 3 + locality 4 + tract 4; NULL if any part is NULL."""
    return F.concat(F.trim(col_(ent)), pad_district(mun), F.trim(col_(loc)), F.trim(col_(ageb)))


def month_start(c: str | Column) -> Column:
    """First day of the month written 'YYYY-MM' or 'YYYY-M'; NULL for anything else."""
    s = F.trim(col_(c))
    y = F.regexp_extract(s, r"^(\d{4})-(\d{1,2})$", 1)
    m = F.regexp_extract(s, r"^(\d{4})-(\d{1,2})$", 2)
    ok = (y != "") & m.try_cast("int").between(1, 12)
    return F.when(ok, F.make_date(y.try_cast("int"), m.try_cast("int"), F.lit(1)))


def edition_start_date(edition: str | Column) -> Column:
    """First day of the month of an edition written 'YYYY_MM'."""
    e = col_(edition)
    return F.make_date(F.substring(e, 1, 4).try_cast("int"), F.substring(e, 6, 2).try_cast("int"), F.lit(1))


def half_year(edition: str | Column) -> Column:
    """'YYYY-S1' for months 1-6 of an edition 'YYYY_MM', else 'YYYY-S2'."""
    e = col_(edition)
    return F.concat(F.substring(e, 1, 4), F.when(F.substring(e, 6, 2).try_cast("int") <= 6, F.lit("-S1"))
                    .otherwise(F.lit("-S2")))


def half_year_index(label: str | Column) -> Column:
    """Ordinal of a half-year label 'YYYY-S1/S2' (2 per year), for regular calendars."""
    c = col_(label)
    return F.substring(c, 1, 4).try_cast("int") * 2 + F.substring(c, 7, 1).try_cast("int") - 1


def half_year_label(index: str | Column) -> Column:
    """Inverse of :func:`half_year_index`."""
    i = col_(index)
    return F.concat(F.floor(i / 2).cast("string"), F.lit("-S"), (i % 2 + 1).cast("string"))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 UTC as a double, independent of the session time zone."""
    return F.unix_micros(col_(ts)) / F.lit(1_000_000.0)


def utc_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def literal_map(mapping: Mapping[str, object]) -> Column:
    """A literal MAP column for small code lookups."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def with_labels(df: DataFrame, labels: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """``df`` with the codes of each named column replaced by their labels; a code without one stays as it is."""
    return df.withColumns({c: F.coalesce(literal_map(names)[F.col(c)], F.col(c)) for c, names in labels.items()})


def code_type(code: str | Column) -> Column:
    """Care establishment type of a (trimmed) care code, NULL for other codes."""
    from carelens.functions.codes import CARE_TYPE_BY_PREFIX

    return literal_map(CARE_TYPE_BY_PREFIX)[F.substring(col_(code), 1, 5)]


def sector_of(code: str | Column) -> Column:
    """'Público' for care codes ending in 2, else 'Privado'."""
    return F.when(F.substring(col_(code), 6, 1) == "2", F.lit("Público")).otherwise(F.lit("Privado"))
