"""Parsing green monthly CSV files that arrive as a table of text lines.

A CSV file is delivered as rows ``(file_name, line_no, line)``.  Parsing is done
entirely with native column expressions (``split``, ``regexp_like``, ``try_cast``)
so the whole parse stays inside whole-stage code generation and scales with the
number of lines; no Python runs per line.

Each line is classified as one of

* ``header``  - the header, optionally prefixed by a byte-order mark,
* ``skip``    - an empty line or a ``#`` comment (lenient mode only),
* ``row``     - a well-formed data line, typed into the 20 green columns,
* ``bad``     - a malformed line, kept for quarantine.

Two dialects are supported:

* lenient (file conversion): integers may be written as integral decimals (``1.0``),
  timestamps may use ``T`` as the separator, fields past the 20th must be empty and
  are ignored, empty and comment lines are skipped;
* strict (bulk load): integers are plain digits with an optional sign, timestamps
  use a space, a line must have exactly 20 fields, and empty or comment lines are bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.schemas import GREEN_COLUMNS, GREEN_HEADER, GREEN_NAMES

BOM = "\ufeff"  # byte-order mark that may open a file
N_FIELDS = len(GREEN_COLUMNS)

def _unquote(field: Column) -> Column:
    """Removes one pair of surrounding double quotes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


_INT_LENIENT = r"^[+-]?[0-9]+(\.0*)?$"
_INT_STRICT = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIME_LENIENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TIME_STRICT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _parse(raw: Column, kind: str, strict: bool) -> Column:
    """Typed value of one unquoted field; null when empty or unparsable.

    A value is cast only after its text matched the column's pattern, so casts
    never fail (a failing cast costs far more than the match).
    """
    if kind == "int":
        pattern = _INT_STRICT if strict else _INT_LENIENT
        value = F.when(F.regexp_like(raw, F.lit(pattern)), F.substring_index(raw, ".", 1).try_cast("int"))
    elif kind == "double":
        value = F.when(F.regexp_like(raw, F.lit(_NUMBER)), raw.try_cast("double"))
    elif kind == "timestamp":
        pattern = _TIME_STRICT if strict else _TIME_LENIENT
        value = F.when(F.regexp_like(raw, F.lit(pattern)), F.translate(raw, "T", " ").try_cast("timestamp_ntz"))
    else:
        value = raw
    return F.when(raw != F.lit(""), value)


def classify_green_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Adds ``kind`` and the 20 typed green columns to a table of CSV lines.

    Typed columns are null unless ``kind = 'row'``.  The input needs ``line``; all
    its other columns are kept.  The parse runs as narrow projections (split, unquote
    each field, type each field, then classify) so every field is parsed a single
    time, everything stays in generated code, and the generated methods stay small.
    """
    keep = [F.col(f"`{c}`") for c in lines.columns]
    staged = lines.withColumn("_f", F.split(F.col("line"), ",", -1))

    raws = [F.coalesce(_unquote(F.get(F.col("_f"), i)), F.lit("")) for i in range(N_FIELDS)]
    staged = staged.select(
        *keep, "_f",
        *[raw.alias(f"_r{i}") for i, raw in enumerate(raws)],
    )
    staged = staged.select(
        *keep, "_f", *[f"_r{i}" for i in range(N_FIELDS)],
        *[_parse(F.col(f"_r{i}"), t, strict).alias(f"_v{i}") for i, (_, t) in enumerate(GREEN_COLUMNS)],
    )

    all_ok = F.lit(True)
    for i in range(N_FIELDS):
        all_ok = all_ok & ((F.col(f"_r{i}") == F.lit("")) | F.col(f"_v{i}").isNotNull())
    n = F.size(F.col("_f"))
    line = F.col("line")
    if strict:
        shape_ok = n == N_FIELDS
        skip = F.lit(False)
    else:
        # fields past the 20th must be empty (or an empty quoted pair)
        surplus = F.concat_ws(",", F.slice(F.col("_f"), N_FIELDS + 1, 1 << 30))
        empty_surplus = (surplus == F.lit("")) | F.regexp_like(surplus, F.lit(r'^("")?(,("")?)*$'))
        shape_ok = (n >= N_FIELDS) & empty_surplus
        skip = (line == F.lit("")) | line.startswith("#")
    no_bom = F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)
    is_header = no_bom == F.lit(GREEN_HEADER)
    kind = (
        F.when(is_header, F.lit("header"))
        .when(skip, F.lit("skip"))
        .when(shape_ok & all_ok, F.lit("row"))
        .otherwise(F.lit("bad"))
    )
    staged = staged.withColumn("kind", kind)
    is_row = F.col("kind") == F.lit("row")
    parsed = F.struct(
        F.col("kind").alias("kind"),
        *[F.when(is_row, F.col(f"_v{i}")).alias(name) for i, name in enumerate(GREEN_NAMES)],
    )
    # The one-element ``inline`` fences the parse: a later filter on ``kind`` stays
    # above it instead of being pushed down and inlined into every field's parse.
    return staged.select(*keep, F.inline(F.array(parsed)))


def file_period(file_name: Column) -> tuple[Column, Column]:
    """(year, month) of the period named in a monthly file name."""
    year = F.regexp_extract(file_name, r"(\d{4})-(\d{2})", 1).try_cast("int")
    month = F.regexp_extract(file_name, r"(\d{4})-(\d{2})", 2).try_cast("int")
    return year, month


def green_trips(lines: DataFrame) -> DataFrame:
    """Well-formed green lines as typed trips with ``file_name``, ``line_no``, ``year``, ``month``."""
    year, month = file_period(F.col("file_name"))
    return (
        classify_green_lines(lines.select("file_name", "line_no", "line"))
        .where(F.col("kind") == F.lit("row"))
        .select("file_name", "line_no", *GREEN_NAMES, year.alias("year"), month.alias("month"))
    )


def green_malformed(lines: DataFrame) -> DataFrame:
    """Malformed green lines, ``(file_name, line_no, line)``, for quarantine."""
    return (
        classify_green_lines(lines.select("file_name", "line_no", "line"))
        .where(F.col("kind") == F.lit("bad"))
        .select("file_name", "line_no", "line")
    )


def _duckdb_field(i: int, kind: str, strict: bool) -> tuple[str, str]:
    """(value, ok) DuckDB expressions for field ``i`` (1-based) of the unquoted list ``u``."""
    v = f"coalesce(u[{i}], '')"
    if kind == "int":
        pattern = "[+-]?[0-9]+" if strict else "[+-]?[0-9]+(\\.0*)?"
        val = (
            f"CASE WHEN regexp_full_match({v}, '{pattern}') "
            f"THEN TRY_CAST(regexp_extract({v}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
        )
    elif kind == "double":
        val = (
            f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({v} AS DOUBLE) END"
        )
    elif kind == "timestamp":
        sep = " " if strict else "[ T]"
        val = (
            f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{sep}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST(replace({v}, 'T', ' ') AS TIMESTAMP) END"
        )
    else:
        val = v
    val = f"(CASE WHEN {v} <> '' THEN {val} END)"
    return val, f"({v} = '' OR {val} IS NOT NULL)"


def _duckdb_classified_sql(strict: bool) -> str:
    """DuckDB SQL classifying every green line: is_header, is_skip, ok and typed values."""
    fields = [_duckdb_field(i + 1, t, strict) for i, (_, t) in enumerate(GREEN_COLUMNS)]
    values = ",\n    ".join(f"{val} AS {name}" for (val, _), name in zip(fields, GREEN_NAMES))
    oks = " AND ".join(ok for _, ok in fields)
    if strict:
        shape = f"n = {N_FIELDS}"
        skip = "false"
    else:
        shape = f"n >= {N_FIELDS} AND len(list_filter(u[{N_FIELDS + 1}:], lambda x: x <> '')) = 0"
        skip = "(line = '' OR starts_with(line, '#'))"
    return f"""
SELECT file_name, line_no, line,
    regexp_replace(line, '^\\x{{FEFF}}', '') = '{GREEN_HEADER}' AS is_header,
    {skip} AS is_skip,
    ({shape} AND {oks}) AS ok,
    {values},
    CAST(regexp_extract(file_name, '(\\d{{4}})-(\\d{{2}})', 1) AS INTEGER) AS year,
    CAST(regexp_extract(file_name, '(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER) AS month
FROM (
  SELECT file_name, line_no, line, len(f) AS n,
         list_transform(f, lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS u
  FROM (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM green_csv_lines)
)
"""


# DuckDB SQL for the well-formed green lines as typed trips (same rules as ``green_trips``).
GREEN_TRIPS_SQL = f"""SELECT file_name, line_no, {", ".join(GREEN_NAMES)}, year, month
FROM ({_duckdb_classified_sql(False)}) WHERE NOT is_header AND NOT is_skip AND ok"""

# DuckDB SQL for the malformed green lines (same rules as ``green_malformed``).
# DuckDB SQL for the strict per-file load report (same rules as ``strict_file_report``).
GREEN_STRICT_REPORT_SQL = f"""SELECT file_name,
  COUNT(*) FILTER (WHERE NOT is_header) AS data_lines,
  COUNT(*) FILTER (WHERE NOT is_header AND NOT ok) AS bad_lines,
  MIN(line_no) FILTER (WHERE NOT is_header AND NOT ok) AS first_bad_line,
  COUNT(*) FILTER (WHERE NOT is_header AND NOT ok) = 0 AS loaded
FROM ({_duckdb_classified_sql(True)}) GROUP BY file_name"""
