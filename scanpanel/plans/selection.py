"""Sales-driver selection by lasso.

* ``lasso_path_table``: the full lasso path of revenue on chosen columns.
* ``lasso_cv``: K-fold cross-validated error over a grid of L1 fractions.
* ``lasso_coefficients``: coefficients at a fraction of the final L1 norm.
* ``nutrient_drivers``: coefficients at the best fraction beside the last step.
* ``feature_screen``: a no-intercept lasso over every numeric column.

One aggregate reduces the rows to moment summaries (per fold for the cross
validation: the fold is a seeded hash of the row key, so no rows move to
form it).  Paths are traced from those p x p summaries; the folds are
solved in parallel, one grouped Python task per held-out fold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanpanel.operators.frames import typed_frame
from scanpanel.operators.lars import INTERCEPT, LassoPath, heldout_sse, lasso_path
from scanpanel.operators.moments import collect_moments, complete_rows, cross_products, moments, moments_from_row
from scanpanel.operators.tables import numeric_columns
from scanpanel.sources.scans import NUTRIENTS

TARGET = "tot_sales"
ROW_KEY = ["store", "month", "upc"]
FOLDS = 10
FRACTIONS = 100
FOLD_SEED = 20240601


def nutrient_rows(panel: DataFrame, target: str = TARGET, features: Sequence[str] = NUTRIENTS) -> DataFrame:
    return complete_rows(panel, [target, *features])


def fit_path(rows: DataFrame, target: str = TARGET, features: Sequence[str] = NUTRIENTS) -> LassoPath:
    cols = [target, *features]
    return lasso_path(collect_moments(rows, cols), target, features)


def path_frame(spark: SparkSession, path: LassoPath) -> DataFrame:
    """(step, lambda, term, coef): one row per breakpoint and term, original units."""
    rows = [(int(k), float(path.lambdas[k]), t, float(path.coef[k, j]))
            for k in range(len(path.lambdas)) for j, t in enumerate(path.terms)]
    return spark.createDataFrame(rows, "step int, lambda double, term string, coef double")


def coefficients_frame(spark: SparkSession, path: LassoPath, s: float) -> DataFrame:
    b0, beta = path.at_fraction(s)
    rows = [(INTERCEPT, float(b0))] + [(t, float(beta[j])) for j, t in enumerate(path.terms)]
    return spark.createDataFrame(rows, "term string, coef double")


def fold_of(key: Sequence[str], folds: int = FOLDS, seed: int = FOLD_SEED):
    """Fold number of a row: a seeded hash of its key, so every run splits alike."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key], F.lit(seed)), F.lit(folds)).cast("int")


def fold_moments(rows: DataFrame, target: str = TARGET, features: Sequence[str] = NUTRIENTS,
                 folds: int = FOLDS, key: Sequence[str] = ROW_KEY, seed: int = FOLD_SEED) -> DataFrame:
    """Moment summary of each fold (one row per fold), from one aggregate over the rows."""
    return moments(rows.withColumn("_fold", fold_of(key, folds, seed)), [target, *features], by=["_fold"])


def path_from_folds(folds: DataFrame, target: str = TARGET, features: Sequence[str] = NUTRIENTS) -> LassoPath:
    """The full-data path: the fold summaries pooled (K rows reach the driver)."""
    cols = [target, *features]
    total = None
    for r in folds.collect():
        m = moments_from_row(r, cols)
        total = m if total is None else total.combine(m)
    return lasso_path(total, target, list(features))


def cv_from_folds(per_fold: DataFrame, target: str = TARGET, features: Sequence[str] = NUTRIENTS,
                  folds: int = FOLDS, fractions: int = FRACTIONS) -> DataFrame:
    """Cross-validated error curve from the fold summaries; the folds are solved in parallel."""
    cols = [target, *features]
    feats = list(features)
    # Every held-out fold needs the other folds' summaries: K copies of K rows.
    held = per_fold.withColumn("_held", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    grid = np.linspace(0.0, 1.0, fractions)

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        k = int(pdf["_held"].iloc[0])
        parts = {int(r["_fold"]): moments_from_row(r, cols) for _, r in pdf.iterrows()}
        if k not in parts:
            return typed_frame([], "_held int, fraction double, mse double")
        train = None
        for f, m in parts.items():
            if f != k:
                train = m if train is None else train.combine(m)
        test = parts[k]
        path = lasso_path(train, target, feats)
        mse = []
        for s in grid:
            b0, beta = path.at_fraction(float(s))
            mse.append(heldout_sse(test, target, feats, b0, beta) / max(test.n, 1))
        return pd.DataFrame({"_held": np.full(len(grid), k, dtype="int32"), "fraction": grid, "mse": mse})

    errors = held.groupBy("_held").applyInPandas(score, "_held int, fraction double, mse double")
    curve = errors.groupBy("fraction").agg(
        F.avg("mse").alias("cv"), F.sqrt(F.var_samp("mse") / F.lit(float(folds))).alias("cv_error"))
    best = F.row_number().over(Window.orderBy(F.asc("cv"), F.asc("fraction"))) == 1
    return curve.withColumn("best", best).select("fraction", "cv", "cv_error", "best")


def lasso_cv(rows: DataFrame, target: str = TARGET, features: Sequence[str] = NUTRIENTS,
             folds: int = FOLDS, fractions: int = FRACTIONS, key: Sequence[str] = ROW_KEY,
             seed: int = FOLD_SEED) -> DataFrame:
    """Cross-validated mean squared error at equally spaced fractions in [0, 1].

    cv is the mean over folds of the held-out MSE, cv_error the standard
    error sqrt(var / K) of the fold errors; best marks the smallest cv
    (smallest fraction on ties).  Each fold's fraction refers to its own
    training fit's final L1 norm.
    """
    per_fold = fold_moments(rows, target, features, folds, key, seed)
    return cv_from_folds(per_fold, target, features, folds, fractions)


def best_fraction(cv: DataFrame) -> float:
    return float(cv.where(F.col("best")).select("fraction").first()[0])


def nutrient_drivers(spark: SparkSession, path: LassoPath, s: float, tol: float = 1e-8) -> DataFrame:
    """Coefficients at fraction s beside the last step, and whether they agree."""
    _, beta = path.at_fraction(s)
    last = path.coef[-1]
    rows = [(t, float(beta[j]), float(last[j]), bool(abs(beta[j] - last[j]) <= tol * (1 + abs(last[j]))))
            for j, t in enumerate(path.terms)]
    return spark.createDataFrame(rows, "term string, coef double, coef_last double, same boolean")


# ---- wide screens ------------------------------------------------------------

def screen_variables(panel: DataFrame, scan_columns: Sequence[str]) -> list[str]:
    """Numeric source columns except store and month, plus servings and serving price."""
    numeric = set(numeric_columns(panel))
    names = [c for c in scan_columns if c in numeric and c not in ("store", "month")]
    return names + ["quant", "price"]


def gram_matrix(panel: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Uncentred cross-products of the variables over rows where all are present."""
    return cross_products(panel, variables)


def feature_screen(spark: SparkSession, panel: DataFrame, variables: Sequence[str], target: str = TARGET,
                   threshold: float = 1e-6, fraction: float = 1.0) -> DataFrame:
    """No-intercept lasso of revenue on every variable; terms above the threshold at the fraction.

    The Gram matrix of variables and target comes from one distributed pass
    of per-task partial matrices; the path is traced from it.
    """
    cols = [*variables, target]
    gram = cross_products(panel, cols).collect()
    pos = {c: i for i, c in enumerate(cols)}
    full = np.zeros((len(cols), len(cols)))
    for r in gram:
        full[pos[r["row_name"]], pos[r["col_name"]]] = r["value"]
    p = len(variables)
    path = lasso_path(None, target, variables, intercept=False, raw=(0, full[:p, :p], full[:p, p]))
    _, beta = path.at_fraction(fraction)
    rows = [(t, float(beta[j])) for j, t in enumerate(variables) if abs(beta[j]) > threshold]
    return spark.createDataFrame(rows, "term string, coef double")
