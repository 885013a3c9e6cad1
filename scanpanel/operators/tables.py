"""General table operators.

Where Spark already is the operator (select, drop, where, unionByName,
groupBy().agg) callers use it directly.  The helpers here add behaviour:
deterministic first-row picks, null-safe shares, z-scores without an
unpartitioned window, stacked-chart bounds, prefixed pivots and broadcasts
that are taken only behind a size check.

Order never comes from row position: every order-dependent helper takes
explicit ordering columns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.functions.scalar import safe_div

# Dimension tables up to this many rows may be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       bound: DataFrame | None = None) -> DataFrame:
    """Mark df for broadcast only when it provably holds at most max_rows rows.

    The check reads at most max_rows + 1 rows, so it stays cheap whatever the
    size.  ``bound`` is a table known to have at least as many rows as df
    (df before a distinct or an aggregate, say); counting it instead needs
    no shuffle.  Larger tables are returned unchanged and joined by shuffle.
    """
    probe = df if bound is None else bound
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# ---- projections -----------------------------------------------------------

def select_matching(df: DataFrame, *, contains: str | None = None, ends_with: str | None = None,
                    regex: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Keep the named columns plus those whose name matches.

    ``contains`` and ``ends_with`` ignore case; ``regex`` is a Python regex
    searched in the name.
    """
    return df.select(*keep, *matching_columns(df, contains=contains, ends_with=ends_with, regex=regex,
                                             exclude=keep))


def matching_columns(df: DataFrame, *, contains: str | None = None, ends_with: str | None = None,
                     regex: str | None = None, exclude: Sequence[str] = ()) -> list[str]:
    out = []
    for name in df.columns:
        if name in exclude:
            continue
        low = name.lower()
        if contains is not None and contains.lower() not in low:
            continue
        if ends_with is not None and not low.endswith(ends_with.lower()):
            continue
        if regex is not None and re.search(regex, name) is None:
            continue
        out.append(name)
    return out


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the integer and floating columns, in schema order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*numeric_columns(df))


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Keep or reorder columns by 1-based position."""
    names = df.columns
    return df.select(*[names[p - 1] for p in positions])


def derive_columns(df: DataFrame, exprs: Sequence[tuple[str, Column | Callable[[DataFrame], Column]]]) -> DataFrame:
    """Add or overwrite columns in order; each expression sees the ones before it."""
    for name, expr in exprs:
        df = df.withColumn(name, expr(df) if callable(expr) else expr)
    return df


def rename_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str] | Callable[[str], str]) -> DataFrame:
    """Rename from a full list, a mapping, or a rule applied to every name."""
    if callable(names):
        return df.toDF(*[names(c) for c in df.columns])
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def as_category(df: DataFrame, column: str) -> DataFrame:
    """Treat a numeric code as a label."""
    return df.withColumn(column, F.col(column).cast("string"))


# ---- joins -----------------------------------------------------------------

def inner_join(x: DataFrame, y: DataFrame, on: Sequence[str], suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner equi-join; non-key names present on both sides get suffixes."""
    clash = (set(x.columns) & set(y.columns)) - set(on)
    x2 = x.withColumnsRenamed({c: c + suffixes[0] for c in clash}) if clash else x
    y2 = y.withColumnsRenamed({c: c + suffixes[1] for c in clash}) if clash else y
    return x2.join(y2, list(on), "inner")


def full_join(x: DataFrame, y: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer equi-join with the keys merged into one column each."""
    return x.join(y, list(on), "full")


def attach_scalar(df: DataFrame, scalar_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row result on every row.

    ``scalar_row`` must be a global aggregate (exactly one row).  Each column
    becomes a scalar subquery, evaluated once and inlined as a constant;
    the optimizer merges subqueries over the same aggregate into one job.
    """
    return df.withColumns({c: scalar_row.select(c).scalar() for c in scalar_row.columns})


def bind_columns(x: DataFrame, y: DataFrame, key: Sequence[str]) -> DataFrame:
    """Side-by-side placement of aligned columns, aligned on a row key."""
    return x.join(y, list(key), "inner")


# ---- aggregation -----------------------------------------------------------

def group_max_across(columns: Sequence[str]) -> Column:
    """Maximum over all rows and all listed columns of a group; nulls skipped."""
    return F.max(F.greatest(*[F.col(c) for c in columns]))


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: count, mean and sample deviation of every column, one pass."""
    exprs = []
    for c in columns:
        exprs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                  F.stddev_samp(c).alias(f"{c}__sd")]
    return df.agg(*exprs)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  values: Sequence[str], where: Column | None = None) -> DataFrame:
    """The values of each key's first row by ``order_by`` (ascending).

    Computed as a partial-then-final aggregate of a struct minimum, so a key
    holding a large share of the rows never lands whole in one task.
    ``where`` restricts the candidate rows.
    """
    src = df if where is None else df.where(where)
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                       *[F.col(v).alias(v) for v in values])
    picked = src.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[v].alias(v) for v in values])


def group_total(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    """Attach the group-wide sum of several columns to every row.

    The totals are a partial-then-final aggregate (one row per group) joined
    back on the keys, not a window: a window would hold a hot group whole in
    one task, while AQE can split a skewed join partition.  Each column's sum
    skips NULLs; the total is NULL when a column has no value in the group.
    Rows with a NULL key form one group of their own, as in a window.
    """
    keys = list(keys)
    sums = df.groupBy(*keys).agg(*[F.sum(c).alias(f"_t{i}") for i, c in enumerate(columns)])
    total = None
    for i in range(len(columns)):
        term = F.col(f"_t{i}")
        total = term if total is None else total + term
    totals = sums.select(*[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)], total.alias(name))
    cond = [df[k].eqNullSafe(totals[f"_k{j}"]) for j, k in enumerate(keys)]
    return df.join(totals, cond, "left").drop(*[f"_k{j}" for j in range(len(keys))])


def share_of_total(df: DataFrame, value: str, within: Sequence[str], name: str = "share") -> DataFrame:
    """value / sum(value) within the group; NULL when the total is 0.

    Use on aggregated rows: the window partitions a small result.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(1))
    return df.withColumn(name, safe_div(F.col(value), F.sum(value).over(w)))


def standardize(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Z-score columns with the sample deviation over their non-null values.

    One global aggregate, broadcast as a single row; no unpartitioned window.
    A constant column (deviation 0) gives NULL z-scores.
    """
    stats = df.agg(*[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(columns)],
                   *[F.stddev_samp(c).alias(f"_s_{i}") for i, c in enumerate(columns)])
    joined = attach_scalar(df, stats)
    out = joined
    for i, c in enumerate(columns):
        out = out.withColumn(c + suffix, safe_div(F.col(c) - F.col(f"_m_{i}"), F.col(f"_s_{i}")))
    return out.drop(*[f"_m_{i}" for i in range(len(columns))], *[f"_s_{i}" for i in range(len(columns))])


def rebase_index(df: DataFrame, series: Sequence[str], period: str, value: str, name: str = "index",
                 base: float = 100.0) -> DataFrame:
    """Rescale each series so its earliest period with a value equals ``base``.

    A base of 0 gives NULL.  ``series`` may be empty for a single series.
    """
    firsts = first_per_key(df, series, [period], [value], where=F.col(value).isNotNull()) \
        .withColumnRenamed(value, "_base") if series else \
        df.where(F.col(value).isNotNull()).agg(F.min_by(value, period).alias("_base"))
    joined = df.join(firsts, list(series), "left") if series else attach_scalar(df, firsts)
    return joined.withColumn(name, F.lit(base) * safe_div(F.col(value), F.col("_base"))).drop("_base")


def rank_categories(df: DataFrame, category: str, measure: str, descending: bool = True,
                    name: str = "rank") -> DataFrame:
    """Rank categories by the mean of a measure; ties broken by category."""
    means = df.groupBy(category).agg(F.avg(measure).alias(measure))
    order = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    return means.withColumn(name, F.row_number().over(Window.orderBy(order, F.col(category))))


def stack_bounds(df: DataFrame, within: Sequence[str], part: str, value: str,
                 lower: str = "lower", upper: str = "upper") -> DataFrame:
    """Lower and upper running totals of each part of a stack, parts in ascending order."""
    w = Window.partitionBy(*within).orderBy(F.col(part)).rowsBetween(Window.unboundedPreceding, 0)
    run = F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(w)
    return df.withColumn(upper, run).withColumn(lower, F.col(upper) - F.coalesce(F.col(value), F.lit(0.0)))


# ---- sorts and limits ------------------------------------------------------

def sort_rows(df: DataFrame, by: Sequence[str], descending: bool = False, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Stable, nulls-last sort with explicit tie-breakers."""
    key = F.desc_nulls_last if descending else F.asc_nulls_last
    return df.orderBy(*[key(c) for c in by], *[F.asc_nulls_last(c) for c in tie_breakers])


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 1) -> DataFrame:
    return df.orderBy(*[F.desc_nulls_first(c) for c in order_by]).limit(n) \
        .orderBy(*[F.asc_nulls_last(c) for c in order_by])


# ---- reshaping -------------------------------------------------------------

def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None,
            variable: str = "variable", value: str = "value") -> DataFrame:
    """Every non-id column (or the listed ones) to (variable, value) rows; NULLs kept."""
    vals = list(values) if values is not None else [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), vals, variable, value)


def distinct_sorted(df: DataFrame, column: str, max_values: int = 10_000) -> list:
    """The distinct values of a column, sorted, for use as pivot keys.

    Pivot keys become columns, so their number is bounded; more than
    ``max_values`` is an error rather than a silent cut.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct() \
        .orderBy(column).limit(max_values + 1).collect()
    if len(values) > max_values:
        raise ValueError(f"{column} has more than {max_values} distinct values to pivot")
    return [r[0] for r in values]


def pivot_wide(df: DataFrame, ids: Sequence[str], key: str, value: str, keys: Sequence | None = None) -> DataFrame:
    """One column per key value, in sorted order; absent cells are NULL."""
    keys = list(keys) if keys is not None else distinct_sorted(df, key)
    return df.groupBy(*ids).pivot(key, keys).agg(F.first(value, ignorenulls=True))


def pivot_prefixed(df: DataFrame, ids: Sequence[str], key: str, measures: Mapping[str, Column],
                   keys: Sequence | None = None, sep: str = "_") -> DataFrame:
    """Pivot several aggregates at once, naming columns ``<measure><sep><key>``."""
    keys = list(keys) if keys is not None else distinct_sorted(df, key)
    aggs = [expr.alias(name) for name, expr in measures.items()]
    wide = df.groupBy(*ids).pivot(key, keys).agg(*aggs)
    safe = [_safe_name(k) for k in keys]
    renames = {}
    for i, k in enumerate(keys):
        # Keys that differ only in signs are told apart by a number, in key order.
        label = safe[i] if safe.index(safe[i]) == i else f"{safe[i]}_{safe[:i].count(safe[i]) + 1}"
        while label != safe[i] and label in safe:
            label += "_"
        for name in measures:
            src = f"{k}_{name}" if len(measures) > 1 else str(k)
            renames[src] = f"{name}{sep}{label}"
    return wide.withColumnsRenamed(renames)


def _safe_name(value) -> str:
    return re.sub(r"[^0-9A-Za-z_]+", "_", str(value)).strip("_")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Append rows by column name, keeping duplicates."""
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out
