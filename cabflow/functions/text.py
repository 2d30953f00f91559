"""Rendering values as text for keys and fingerprints, and small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(col: Column) -> Column:
    """Text of a value, with null as the empty string."""
    return F.coalesce(col.cast("string"), F.lit(""))


def int_text(col: Column) -> Column:
    return text_or_empty(col.cast("bigint"))


def time_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp; null as empty."""
    return F.coalesce(F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def money_text(col: Column) -> Column:
    """Text with exactly two decimals (rounded half up); null as empty."""
    return text_or_empty(col.cast("decimal(38,2)"))


def route_label(a: Column, b: Column) -> Column:
    """``A / B``; null when either side is null."""
    return F.concat(a, F.lit(" / "), b)


def id_as_int(col: Column) -> Column:
    """A text id read as a trimmed decimal integer; anything else gives null (no error)."""
    t = F.trim(col)
    return F.when(F.regexp_like(t, F.lit(r"^[+-]?[0-9]+$")), t.try_cast("int"))


def strip_gz(col: Column) -> Column:
    """File name without a trailing ``.gz``."""
    return F.regexp_replace(col, r"\.gz$", "")
