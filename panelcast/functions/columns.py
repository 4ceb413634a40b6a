"""Column expressions. Everything here stays JVM-side and inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "None"


def null_as_text(col: str | Column) -> Column:
    """A key as text, with NULL printed as 'None'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def series_label(keys, sep: str = "_") -> Column:
    """The series label: the keys as text joined by ``sep``.

    The label is lossy (``('a_b', 'c')`` and ``('a', 'b_c')`` collide), so windows
    partition by the real keys and use the label only where its order is wanted.
    """
    return F.concat_ws(sep, *[null_as_text(k) for k in keys])


def clamp(col: str | Column, lo: Column, hi: Column) -> Column:
    """Clamp to [lo, hi]; a missing value stays missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.least(F.greatest(c, lo), hi))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den != 0, num / den)


def all_present(cols) -> Column:
    return F.expr(" AND ".join(["true", *(f"`{c}` IS NOT NULL" for c in cols)]))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def canonical_key(key: str | Column) -> Column:
    """A key without white space around it, in Unicode upper case; null stays null."""
    return F.upper(F.regexp_replace(key, r"(?U)^\s+|\s+$", ""))
