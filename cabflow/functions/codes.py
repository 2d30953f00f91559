"""Derived codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_code(base: Column) -> Column:
    """Coded dispatching base id.

    Drops the first character, reads the rest (trimmed) as a decimal integer n, and
    gives ``s/`` if n divides by 7, else ``a/`` if by 3, else ``e/``, followed by n in
    lower-case hex padded to at least three digits: ``B00021`` -> ``s/015``,
    ``B00012`` -> ``a/00c``, ``B05000`` -> ``e/1388``.  Null or unreadable bases give null.
    """
    rest = F.trim(F.substring(base, 2, 1 << 30))
    n = F.when(F.regexp_like(rest, F.lit(r"^[+-]?[0-9]+$")), rest.try_cast("bigint"))
    prefix = (
        F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    )
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))


def base_code_py(base):
    """The same rule as plain Python, for use as a per-value function."""
    if base is None:
        return None
    rest = base[1:].strip()
    try:
        n = int(rest, 10)
    except ValueError:
        return None
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return f"{prefix}{n:03x}"
