"""Fits, paths and exports on inputs where rounding or ties decide."""

import numpy as np
import pytest

from scanpanel.operators import ols
from scanpanel.operators.lars import lasso_path
from scanpanel.operators.moments import Moments
from scanpanel.operators.tables import pivot_prefixed
from scanpanel.operators.tso import detect
from scanpanel.plans.store import every_month
from scanpanel.sources.csv_io import read_csv, write_csv
from pyspark.sql import functions as F


@pytest.mark.parametrize("extra", [0, 4])
def test_constant_and_exact_combinations_are_dropped_and_close_ones_kept(spark, extra):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 2 + extra))
    near = x[:, 0] + 1e-4 * rng.normal(size=400)
    table = np.column_stack((x, np.full(400, 117.3), x[:, 0] - 2 * x[:, 1], near, 3 * x[:, 0] + x[:, 1] + 0.1 * rng.normal(size=400)))
    names = [f"x{i}" for i in range(2 + extra)] + ["constant", "combined", "near", "y"]
    model = ols.fit(spark.createDataFrame(table.tolist(), names), "y", names[:-1])
    assert model.estimate["constant"] is None and model.estimate["combined"] is None
    assert all(model.estimate[n] is not None for n in names[:-1] if n not in ("constant", "combined"))


def moments_of(x, y):
    data = np.column_stack((x, y))
    centred = data - data.mean(axis=0)
    return Moments([f"x{i}" for i in range(x.shape[1])] + ["y"], len(data), data.mean(axis=0), centred.T @ centred)


def test_tied_columns_enter_the_lasso_path_together():
    x = np.array([[1.0, 1], [1, -1], [-1, 1], [-1, -1]])
    path = lasso_path(moments_of(x, x.sum(axis=1)), "y", ["x0", "x1"])
    assert np.allclose(path.coef[-1], [1, 1]) and np.allclose(path.coef[:, 0], path.coef[:, 1])


def test_lasso_path_with_ties_ends_at_least_squares():
    rng = np.random.default_rng(8)
    for _ in range(30):
        x = rng.integers(-1, 2, size=(12, 4)).astype(float)
        y = rng.integers(-3, 4, size=12).astype(float)
        centred = x - x.mean(axis=0)
        if np.linalg.matrix_rank(centred) < 4:
            continue
        path = lasso_path(moments_of(x, y), "y", [f"x{i}" for i in range(4)])
        assert np.allclose(path.coef[-1], np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0], atol=1e-8)


def test_outliers_do_not_depend_on_the_unit():
    rng = np.random.default_rng(4)
    for _ in range(40):
        y = 3 + np.cumsum(rng.normal(0, 0.05, 60)) * rng.integers(0, 2) + rng.normal(0, 0.1, 60)
        y[rng.integers(5, 55)] += 1.5
        one, hundred = detect(y), detect(100 * y)
        assert [(e.position, e.kind) for e in one] == [(e.position, e.kind) for e in hundred]
        assert np.allclose([100 * e.effect for e in one], [e.effect for e in hundred])


def test_csv_keeps_blanks_empty_texts_and_a_real_na(spark, scratch):
    rows = [(1, "  edge  "), (2, ""), (3, "NA"), (4, None), (5, "\\NA"), (6, 'a "b", c\nd')]
    df = spark.createDataFrame(rows, "k int, t string")
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", df.schema).collect())) == rows


def test_pivot_tells_similar_keys_apart(spark):
    df = spark.createDataFrame([(1, "A-B", 1.0), (1, "A B", 2.0), (1, "C", 4.0)], "m int, k string, v double")
    row = pivot_prefixed(df, ["m"], "k", {"v": F.sum("v")}).first().asDict()
    assert sorted(row.items()) == [("m", 1), ("v_A_B", 2.0), ("v_A_B_2", 1.0), ("v_C", 4.0)]


def test_emptied_months_are_written_too(spark):
    report = spark.createDataFrame([(1, 5.0)], "month int, sales double")
    assert sorted(map(tuple, every_month(report, [1, 2]).collect())) == [(1, 5.0), (2, None)]
