"""Column expressions for positional text records.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal integer: optional minus sign, then digits; no spaces, no plus sign.
DECIMAL_INTEGER = r"^-?[0-9]+\z"

# A decimal number such as 12, 12.5, .5, -3.25 or 3e-05 (no words).
DECIMAL_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Leading or trailing white space, including tabs and carriage returns.
_EDGE_SPACE = r"^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column, sep: str = ",") -> Column:
    """Split on every separator, keeping empty and trailing empty fields."""
    return F.split(col(line), _regex_literal(sep), -1)


def with_split_fields(df: DataFrame, line: str | Column, name: str, sep: str = ",") -> DataFrame:
    """Add ``name``: the split fields of ``line``, computed once per row.

    Filters on the fields would otherwise be pushed below the projection with
    the split inlined into every reference, splitting each line many times.
    Producing the array from a one-element ``explode`` (a generator) keeps it
    a materialized column that later filters and projections read.
    """
    return df.select("*", F.explode(F.array(split_fields(line, sep))).alias(name))


def field(fields: Column, pos: int) -> Column:
    """Field at 0-based ``pos``; null when the record is shorter."""
    return F.get(fields, pos)


def strict_long(text: str | Column) -> Column:
    """Text to bigint when it is a decimal integer that fits 64 bits, else null.

    Spark's own cast also accepts padding and a plus sign, so the text is
    matched first and only then converted with ``try_cast``.
    """
    t = col(text)
    return F.when(t.rlike(DECIMAL_INTEGER), t.try_cast("bigint"))


def is_long(text: str | Column) -> Column:
    """True when ``strict_long`` would give a value (false for null text)."""
    return F.coalesce(strict_long(text).isNotNull(), F.lit(False))


def strip_space(text: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, newlines)."""
    return F.regexp_replace(col(text), _EDGE_SPACE, "")


def decimal_or_null(text: str | Column) -> Column:
    """Trimmed text read as a double when it is a decimal number, else null."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def join_fields(cols, sep: str = ",") -> Column:
    """Join columns with ``sep``, writing null as an empty field so positions hold."""
    return F.concat_ws(sep, *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])


def before_first(text: str | Column, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(col(text), sep, 1)


def between_first_and_second(text: str | Column, sep: str) -> Column:
    """Text between the first and second ``sep``, or to the end if there is no second.

    Null when the text holds no ``sep`` at all.
    """
    t = col(text)
    pos = F.instr(t, sep)
    rest = F.when(pos > 0, F.substr(t, pos + F.lit(len(sep))))
    return F.substring_index(rest, sep, 1)


def _regex_literal(sep: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
