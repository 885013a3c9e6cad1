"""Null-safe column expressions.

Spark runs in ANSI mode, where division by zero raises and NaN compares
above every number.  The panel follows one policy instead: an undefined
result is SQL NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of delivered labels.
WHITESPACE = " \t\r\n\f\v"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value passes through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col(num), col(den))


def safe_log(c: str | Column) -> Column:
    """Natural log, NULL for values <= 0 or NULL."""
    x = col(c)
    return F.when(x > 0, F.log(x))


def trim_label(c: str | Column) -> Column:
    """Trim surrounding white space; an empty label becomes NULL."""
    trimmed = F.btrim(col(c), F.lit(WHITESPACE))
    return F.when(trimmed != F.lit(""), trimmed)


def exceeds_magnitude(c: str | Column, power_of_ten: int) -> Column:
    """|c| > 10 ** power_of_ten."""
    return F.abs(col(c)) > F.pow(F.lit(10.0), F.lit(float(power_of_ten)))


def substring_label(c: str | Column, start: int, stop: int | None = None) -> Column:
    """Characters start..stop of a label, 1-based with inclusive end; to the end when stop is None."""
    s = col(c)
    if stop is None:
        return F.substring(s, start, 1 << 30)
    return F.substring(s, start, max(stop - start + 1, 0))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove a literal prefix from a label where present."""
    s = col(c)
    return F.when(s.startswith(prefix), F.substring(s, len(prefix) + 1, 1 << 30)).otherwise(s)


def linear_predictor(coefficients: Mapping[str, float | None], intercept: float | None = None) -> Column:
    """Row-wise dot product with coefficients matched by column name.

    Terms whose coefficient is None (dropped as aliased) contribute nothing.
    """
    expr = F.lit(float(intercept) if intercept is not None else 0.0)
    for name, value in coefficients.items():
        if value is None:
            continue
        expr = expr + F.col(name) * F.lit(float(value))
    return expr


def null_if_any(columns: Sequence[str], value: Column) -> Column:
    """value, or NULL when any of the columns is NULL."""
    cond = None
    for name in columns:
        c = F.col(name).isNull()
        cond = c if cond is None else (cond | c)
    return value if cond is None else F.when(~cond, value)


def sum_of(columns: Sequence[str]) -> Column:
    """Plain sum of columns; NULL if any is NULL."""
    total = None
    for name in columns:
        total = F.col(name) if total is None else total + F.col(name)
    return total


def sum_nulls_as_zero(columns: Sequence[str]) -> Column:
    total = None
    for name in columns:
        term = F.coalesce(F.col(name), F.lit(0.0))
        total = term if total is None else total + term
    return total
