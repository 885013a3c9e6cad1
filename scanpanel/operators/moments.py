"""Distributed moment summaries: the one reduction behind OLS, PCA and the lasso.

``moments`` computes, in a single partial-then-final aggregate, the count,
the means and the centred cross-products of a handful of columns, per group
if ``by`` keys are given.  Spark's covariance aggregates merge partial
states with the pairwise (Chan) update, so the result is as accurate on a
trillion rows as on a thousand.  Only this p x p summary ever reaches NumPy.

``cross_products`` is the wide variant for dozens of columns: each Arrow
batch is reduced to its partial X'X with NumPy inside the task, and the
partial matrices are summed by a grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Count, means and centred cross-product matrix (sum of (x - mean)(y - mean))."""

    names: list[str]
    n: int
    mean: np.ndarray
    cross: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)

    def covariance(self) -> np.ndarray:
        return self.cross / max(self.n - 1, 1)

    def combine(self, other: "Moments") -> "Moments":
        """Pooled moments of two disjoint row sets."""
        n = self.n + other.n
        if n == 0:
            return self
        d = other.mean - self.mean
        mean = self.mean + d * (other.n / n)
        cross = self.cross + other.cross + np.outer(d, d) * (self.n * other.n / n)
        return Moments(self.names, n, mean, cross)

    def minus(self, part: "Moments") -> "Moments":
        """Moments of the rows left after removing a subset."""
        n = self.n - part.n
        if n <= 0:
            return Moments(self.names, 0, np.zeros_like(self.mean), np.zeros_like(self.cross))
        mean = (self.mean * self.n - part.mean * part.n) / n
        d = part.mean - mean
        cross = self.cross - part.cross - np.outer(d, d) * (n * part.n / self.n)
        return Moments(self.names, n, mean, cross)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def moment_columns(columns: Sequence[str], where: Column | None = None) -> list[Column]:
    """Aggregate expressions of the summary, for use in agg().

    With ``where`` only the rows meeting it count, so one pass can also
    compute other aggregates over a different set of rows.
    """
    pick = (lambda c: F.col(c)) if where is None else (lambda c: F.when(where, F.col(c)))
    exprs = [F.count(F.lit(1) if where is None else F.when(where, F.lit(1))).alias("_n")]
    exprs += [F.avg(pick(c)).alias(f"_m{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            exprs.append(F.covar_pop(pick(a), pick(columns[j])).alias(f"_c{i}_{j}"))
    return exprs


def all_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


# Above this many columns the summary is built from per-task NumPy partials:
# one Spark aggregate with p (p + 1) / 2 covariance states generates code
# that costs more to compile than the data cost to read.
WIDE_MOMENTS = 4


def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), complete: bool = True) -> DataFrame:
    """One row per group: _n, _m<i> and _c<i>_<j> (population covariance, i <= j).

    ``complete`` keeps only rows with every column present; otherwise each
    covariance uses the rows where both of its columns are present (Spark
    aggregates only).
    """
    if complete and len(columns) > WIDE_MOMENTS:
        return arrow_moments(df, columns, by)
    src = complete_rows(df, columns) if complete else df
    grouped = src.groupBy(*by) if by else src.groupBy()
    return grouped.agg(*moment_columns(columns))


def _chan(a: tuple, b: tuple) -> tuple:
    n1, m1, c1 = a
    n2, m2, c2 = b
    n = n1 + n2
    if n1 == 0:
        return b
    if n2 == 0:
        return a
    d = m2 - m1
    return n, m1 + d * (n2 / n), c1 + c2 + np.outer(d, d) * (n1 * n2 / n)


def arrow_moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The moment summary of complete rows from per-task NumPy partials.

    Each task reduces its Arrow batches to (n, means, centred cross-products)
    per group; a grouped stage merges the partials of each group pairwise, so
    the shuffle carries one small row per task and group.
    """
    cols = list(columns)
    keys = list(by)
    p = len(cols)
    src = complete_rows(df, cols).select(*keys, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
    if not keys:
        src = src.withColumn("_g", F.lit(0))
        keys_run = ["_g"]
    else:
        keys_run = keys
    key_fields = [f for f in src.schema.fields if f.name in keys_run]
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    xs = [f"_x{i}" for i in range(p)]
    partial_ddl = f"{key_ddl}, _n bigint, _mean array<double>, _cross array<double>"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            if not len(pdf):
                continue
            for key, g in pdf.groupby(keys_run, sort=False, dropna=False):
                x = g[xs].to_numpy(dtype=float)
                mean = x.mean(axis=0)
                d = x - mean
                part = (len(x), mean, d.T @ d)
                k = key if isinstance(key, tuple) else (key,)
                acc[k] = _chan(acc[k], part) if k in acc else part
        out = [{**dict(zip(keys_run, k)), "_n": int(n), "_mean": m.tolist(), "_cross": c.ravel().tolist()}
               for k, (n, m, c) in acc.items()]
        yield pd.DataFrame(out, columns=[*keys_run, "_n", "_mean", "_cross"])

    names = ["_n"] + [f"_m{i}" for i in range(p)] + [f"_c{i}_{j}" for i in range(p) for j in range(i, p)]
    out_ddl = ", ".join([key_ddl, "_n bigint"] + [f"{n} double" for n in names[1:]])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        total = (0, np.zeros(p), np.zeros((p, p)))
        for n, m, c in zip(pdf["_n"], pdf["_mean"], pdf["_cross"]):
            total = _chan(total, (int(n), np.asarray(m, float), np.asarray(c, float).reshape(p, p)))
        n, m, c = total
        row = {k: pdf[k].iloc[0] for k in keys_run}
        row["_n"] = int(n)
        for i in range(p):
            row[f"_m{i}"] = float(m[i]) if n else None
            for j in range(i, p):
                row[f"_c{i}_{j}"] = float(c[i, j] / n) if n else None
        return pd.DataFrame([row], columns=[*keys_run, *names])

    parts = src.mapInPandas(partial, partial_ddl)
    merged = parts.groupBy(*keys_run).applyInPandas(merge, out_ddl)
    return merged.drop("_g") if not keys else merged


def moments_from_row(row: Row | dict | pd.Series, columns: Sequence[str]) -> Moments:
    """Turn one summary row into NumPy arrays."""
    get = (lambda k: row[k])
    p = len(columns)
    n = int(get("_n") or 0)
    mean = np.array([float(get(f"_m{i}")) if get(f"_m{i}") is not None else 0.0 for i in range(p)])
    cross = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = get(f"_c{i}_{j}")
            v = 0.0 if v is None or (isinstance(v, float) and np.isnan(v)) else float(v) * n
            cross[i, j] = cross[j, i] = v
    return Moments(list(columns), n, mean, cross)


def collect_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Global moments; the single summary row comes back to the driver."""
    return moments_from_row(moments(df, columns).first(), columns)


def cross_products(df: DataFrame, columns: Sequence[str], complete: bool = True) -> DataFrame:
    """Uncentred sums of x_i * x_j for all ordered pairs, as (row_name, col_name, value).

    Each task reduces its Arrow batches to a p x p partial matrix; the
    shuffle carries p^2 numbers per task, not rows.
    """
    names = list(columns)
    src = complete_rows(df, names) if complete else df
    src = src.select(*[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(names)])
    p = len(names)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((p, p))
        for pdf in batches:
            if len(pdf):
                x = pdf.to_numpy(dtype=float)
                acc += x.T @ x
        ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                            "value": acc.ravel()})

    parts = src.mapInPandas(partial, "i int, j int, value double")
    summed = parts.groupBy("i", "j").agg(F.sum("value").alias("value"))
    labels = F.array(*[F.lit(n) for n in names])
    return summed.select(F.element_at(labels, F.col("i") + 1).alias("row_name"),
                         F.element_at(labels, F.col("j") + 1).alias("col_name"), "value")
