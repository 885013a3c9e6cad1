"""Ordinary least squares from moment summaries.

The fit needs only n, the means and the centred cross-product matrix, which
``operators.moments`` computes in one distributed aggregate.  Terms are
entered in formula order; a term whose remaining variance, after the terms
before it, falls below ``tol`` of its own variance is aliased and dropped
(estimate NULL), as a pivoted QR decomposition would do.

Standard errors are the homoskedastic ones; p-values use the Student t
distribution, evaluated through the regularised incomplete beta function.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.functions.scalar import linear_predictor
from scanpanel.operators.frames import typed_frame
from scanpanel.operators.moments import (
    Moments, all_present, collect_moments, moment_columns, moments, moments_from_row,
)

INTERCEPT = "(Intercept)"


# Shares that rounding alone can leave: of a constant column's square sum as
# spread, and of a column's spread once an exact combination is taken out.
CONSTANT = 1e-24
COLLINEAR = 1e-11


@dataclass
class OlsFit:
    terms: list[str]
    estimate: dict[str, float | None]
    std_error: dict[str, float | None] = field(default_factory=dict)
    n: int = 0
    rss: float = float("nan")
    tss: float = float("nan")
    df_resid: int = 0
    kept: int = 0

    @property
    def intercept(self) -> float | None:
        return self.estimate.get(INTERCEPT)

    def slopes(self) -> dict[str, float | None]:
        return {t: v for t, v in self.estimate.items() if t != INTERCEPT}

    @property
    def sigma(self) -> float | None:
        return math.sqrt(self.rss / self.df_resid) if self.df_resid > 0 and self.rss >= 0 else None

    @property
    def r_squared(self) -> float | None:
        return 1.0 - self.rss / self.tss if self.tss > 0 else None

    @property
    def adj_r_squared(self) -> float | None:
        r2 = self.r_squared
        if r2 is None or self.df_resid <= 0:
            return None
        return 1.0 - (1.0 - r2) * (self.n - 1) / self.df_resid

    @property
    def f_statistic(self) -> float | None:
        k = self.kept - 1
        if k <= 0 or self.df_resid <= 0 or self.rss <= 0:
            return None
        return ((self.tss - self.rss) / k) / (self.rss / self.df_resid)

    def t_value(self, term: str) -> float | None:
        est, se = self.estimate.get(term), self.std_error.get(term)
        if est is None or se is None or se == 0:
            return None
        return est / se

    def p_value(self, term: str) -> float | None:
        t = self.t_value(term)
        if t is None or self.df_resid <= 0:
            return None
        return student_t_two_sided(t, self.df_resid)

    def predictor(self):
        """Column expression of the fitted value, terms matched by name."""
        return linear_predictor(self.slopes(), self.intercept)


def fit_from_moments(m: Moments, y: str, xs: Sequence[str], tol: float = COLLINEAR) -> OlsFit:
    """OLS of y on xs with intercept from centred moments; aliased terms dropped in order."""
    xs = list(xs)
    terms = [INTERCEPT] + xs
    est: dict[str, float | None] = {t: None for t in terms}
    se: dict[str, float | None] = {t: None for t in terms}
    n = m.n
    if n == 0:
        return OlsFit(terms, est, se, 0)
    iy = m.index(y)
    ix = [m.index(x) for x in xs]
    sxx = m.cross[np.ix_(ix, ix)]
    sxy = m.cross[ix, iy]
    tss = float(m.cross[iy, iy])
    kept: list[int] = []
    for k in range(len(xs)):
        own = sxx[k, k]
        if own <= CONSTANT * (own + n * m.mean[ix[k]] ** 2):
            continue
        if kept:
            a = sxx[np.ix_(kept, kept)]
            b = sxx[kept, k]
            resid = own - b @ np.linalg.solve(a, b)
        else:
            resid = own
        if resid > tol * own:
            kept.append(k)
    if kept:
        a = sxx[np.ix_(kept, kept)]
        beta = np.linalg.solve(a, sxy[kept])
        rss = max(tss - float(beta @ sxy[kept]), 0.0)
        inv = np.linalg.inv(a)
    else:
        beta = np.zeros(0)
        rss = tss
        inv = np.zeros((0, 0))
    p_kept = len(kept) + 1
    df_resid = n - p_kept
    xbar = m.mean[ix][kept] if kept else np.zeros(0)
    intercept = float(m.mean[iy] - (beta @ xbar if kept else 0.0))
    est[INTERCEPT] = intercept
    for pos, k in enumerate(kept):
        est[xs[k]] = float(beta[pos])
    if df_resid > 0:
        s2 = rss / df_resid
        for pos, k in enumerate(kept):
            se[xs[k]] = math.sqrt(max(s2 * inv[pos, pos], 0.0))
        var0 = s2 * (1.0 / n + (float(xbar @ inv @ xbar) if kept else 0.0))
        se[INTERCEPT] = math.sqrt(max(var0, 0.0))
    return OlsFit(terms, est, se, n, rss, tss, df_resid, p_kept)


def fit(df: DataFrame, y: str, xs: Sequence[str], tol: float = COLLINEAR) -> OlsFit:
    """Fit on the complete rows of df: one distributed aggregate, then a p x p solve."""
    cols = [y, *xs]
    return fit_from_moments(collect_moments(df, cols), y, xs, tol)


@dataclass
class StandardizedFit:
    """OLS on z-scored columns: the model in z units and each column's mean and deviation."""

    model: OlsFit
    mean: dict[str, float | None]
    sd: dict[str, float | None]
    live: list[str]

    def z(self, name: str):
        m, s = self.mean.get(name), self.sd.get(name)
        if m is None or not s:
            return F.lit(None).cast("double")
        return (F.col(name) - F.lit(m)) / F.lit(s)

    def predictor(self):
        expr = F.lit(self.model.intercept if self.model.intercept is not None else 0.0)
        for x in self.live:
            b = self.model.estimate.get(x)
            if b is not None:
                expr = expr + self.z(x) * F.lit(b)
        return expr


def standardized_fit(df: DataFrame, y: str, xs: Sequence[str], tol: float = COLLINEAR) -> StandardizedFit:
    """OLS with intercept of z(y) on z(xs), each column z-scored over its own non-null values.

    One aggregate pass gives every column's mean and sample deviation and the
    moments of the complete rows; z-scoring is linear, so the z-space
    moments follow without touching the rows again.  A constant column has
    no z-score: it gets a NULL estimate and does not restrict the rows.
    """
    cols = [y, *xs]
    spread = [F.avg(c).alias(f"_a{i}") for i, c in enumerate(cols)] + \
             [F.stddev_samp(c).alias(f"_s{i}") for i, c in enumerate(cols)]
    row = df.agg(*spread, *moment_columns(cols, where=all_present(cols))).first()
    mean = {c: row[f"_a{i}"] for i, c in enumerate(cols)}
    sd = {c: row[f"_s{i}"] for i, c in enumerate(cols)}
    live = [x for x in xs if sd[x] is not None and sd[x] ** 2 > CONSTANT * (sd[x] ** 2 + mean[x] ** 2)]
    if sd[y] is None or not sd[y] > 0:
        return StandardizedFit(OlsFit([INTERCEPT, *xs], {t: None for t in [INTERCEPT, *xs]}), mean, sd, live)
    used = [y, *live]
    if len(live) == len(xs):
        m = moments_from_row(row, cols)
    else:
        # A constant column changed the complete rows: one more pass over the live columns.
        m = moments_from_row(df.agg(*moment_columns(used, where=all_present(used))).first(), used)
    idx = [cols.index(c) if len(live) == len(xs) else used.index(c) for c in used]
    mu = np.array([mean[c] for c in used])
    sds = np.array([sd[c] for c in used])
    zm = Moments(used, m.n, (m.mean[idx] - mu) / sds, m.cross[np.ix_(idx, idx)] / np.outer(sds, sds))
    model = fit_from_moments(zm, y, live, tol)
    for x in xs:
        model.estimate.setdefault(x, None)
        model.std_error.setdefault(x, None)
    model.terms = [INTERCEPT, *xs]
    return StandardizedFit(model, mean, sd, live)


def fitted(df: DataFrame, model: OlsFit, name: str = "fitted") -> DataFrame:
    return df.withColumn(name, model.predictor())


def summary_frame(spark, model: OlsFit, extra_rows: Sequence[tuple] = ()) -> DataFrame:
    """Per-term table: estimate, std_error, t_value, p_value and the whole-fit statistics."""
    rows = []
    for t in model.terms:
        rows.append((t, model.estimate[t], model.std_error[t], model.t_value(t), model.p_value(t),
                     model.r_squared, model.adj_r_squared, model.f_statistic, model.sigma, int(model.n)))
    schema = ("term string, estimate double, std_error double, t_value double, p_value double, "
              "r_squared double, adj_r_squared double, f_statistic double, sigma double, n bigint")
    return spark.createDataFrame(rows + list(extra_rows), schema)


def grouped_fit(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str], tol: float = COLLINEAR) -> DataFrame:
    """One fit per group of ``by``, all groups in parallel.

    Returns (by..., term, estimate, std_error, n).  The moments are computed
    in one aggregate; each group's p x p summary is solved in a grouped
    Python stage.
    """
    cols = [y, *xs]
    summary = moments(df, cols, by=by)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in summary.schema.fields if f.name in by)
    schema = (key_schema + ", " if key_schema else "") + "term string, estimate double, std_error double, n bigint"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            model = fit_from_moments(moments_from_row(row, cols), y, xs, tol)
            for t in model.terms:
                out.append({**{k: row[k] for k in by}, "term": t, "estimate": model.estimate[t],
                            "std_error": model.std_error[t], "n": model.n})
        return typed_frame(out, schema)

    return summary.groupBy(*by).applyInPandas(solve, schema)


def grouped_prediction(df: DataFrame, coefficients: DataFrame, xs: Sequence[str], by: Sequence[str],
                       name: str = "fitted") -> DataFrame:
    """df with each row's fitted value under its own group's model.

    ``coefficients`` is the long output of ``grouped_fit``.  It is pivoted to
    one row per group (a table the size of the group list) and joined on the
    group keys.  Aliased terms contribute nothing; a group without a fit
    gets NULL.
    """
    terms = [INTERCEPT, *xs]
    wide = coefficients.groupBy(*by).pivot("term", terms).agg(F.first("estimate"))
    wide = wide.select(*by, *[F.col(f"`{t}`").alias(f"_b{i}") for i, t in enumerate(terms)])
    expr = F.col("_b0")
    for i, x in enumerate(xs, start=1):
        b = F.col(f"_b{i}")
        expr = expr + F.when(b.isNull(), F.lit(0.0)).otherwise(b * F.col(x))
    return df.join(wide, list(by), "left").withColumn(name, expr) \
        .drop(*[f"_b{i}" for i in range(len(terms))])


# ---- Student t tail --------------------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) by the continued fraction of the incomplete beta function."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with df degrees of freedom."""
    if math.isinf(t):
        return 0.0
    x = df / (df + t * t)
    return regularized_beta(df / 2.0, 0.5, x)
