import numpy as np

from scanpanel import jobs
from scanpanel.operators.lars import lasso_path
from scanpanel.operators.moments import Moments, cross_products
from scanpanel.plans import selection


def _moments(data, names):
    mu = data.mean(0)
    return Moments(list(names), len(data), mu, (data - mu).T @ (data - mu))


def test_lasso_fixture():
    x1 = np.array([1, 1, -1, -1.0])
    x2 = np.array([1, -1, 1, -1.0])
    path = lasso_path(_moments(np.c_[x1, x2, 3 * x1 + x2], ["x1", "x2", "y"]), "y", ["x1", "x2"])
    assert np.allclose(path.lambdas, [6, 2, 0])
    assert np.allclose(path.coef, [[0, 0], [2, 0], [3, 1]])
    assert np.allclose(path.at_fraction(0.75)[1], [2.5, 0.5])


def test_kkt_at_every_breakpoint_and_last_step_is_ols():
    rng = np.random.default_rng(5)
    n, p = 300, 9
    x = rng.normal(size=(n, p))
    x[:, 4] = x[:, 0] - x[:, 2]                      # collinear column stays at zero
    x[:, 7] = 1.0                                    # constant column stays at zero
    y = x @ rng.normal(size=p) + rng.normal(size=n)
    names = [f"x{i}" for i in range(p)]
    path = lasso_path(_moments(np.c_[x, y], names + ["y"]), "y", names)
    xc = x - x.mean(0)
    norms = np.sqrt((xc ** 2).sum(0))
    live = norms > 1e-9
    xs = np.where(live, xc / np.where(live, norms, 1), 0)
    for lam, b in zip(path.lambdas, path.scaled):
        c = xs.T @ (y - y.mean() - xs @ b)
        act = np.abs(b) > 1e-12
        assert np.allclose(np.abs(c[act]), lam, atol=1e-7)
        assert (np.abs(c[live & ~act]) <= lam + 1e-7).all()
    # Of the collinear trio the column that would enter last stays at zero.
    zeros = [i for i in (0, 2, 4) if path.coef[-1][i] == 0]
    assert len(zeros) == 1 and path.coef[-1][7] == 0
    keep = [i for i in range(p) if i not in (zeros[0], 7)]
    design = np.c_[np.ones(n), x[:, keep]]
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(path.coef[-1][keep], beta[1:], atol=1e-8)


def test_column_that_left_can_return_with_the_other_sign():
    names = [f"x{i}" for i in range(6)]
    for seed in range(60):
        rng = np.random.default_rng(seed)
        x, y = rng.normal(size=(12, 6)) + 3 * rng.normal(size=(12, 1)), rng.normal(size=12)
        path = lasso_path(None, "y", names, intercept=False, raw=(0, x.T @ x, x.T @ y))
        unit = x / np.sqrt((x ** 2).sum(0))
        for b in path.scaled:
            c = np.abs(unit.T @ (y - unit @ b))
            assert np.allclose(c[b != 0], c.max(), atol=1e-9)
        assert np.allclose(path.coef[-1], np.linalg.lstsq(x, y)[0])


def test_gram_matrix_matches_numpy(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(500, 3))
    rows = [tuple(float(v) for v in r) for r in data] + [(None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(4)
    got = {(r.row_name, r.col_name): r.value for r in cross_products(df, ["a", "b", "c"]).collect()}
    want = data.T @ data
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            assert abs(got[(a, b)] - want[i, j]) < 1e-8


def test_cv_shape_and_drivers(spark, sf001):
    cv = jobs.nutrient_lasso_cv(spark, sf001).collect()
    assert len(cv) == 100 and sum(r.best for r in cv) == 1
    assert all(r.cv >= 0 for r in cv)
    best = min(cv, key=lambda r: (r.cv, r.fraction))
    assert next(r for r in cv if r.best).fraction == best.fraction
    drivers = jobs.nutrient_drivers(spark, sf001).collect()
    assert len(drivers) == 11


def test_fraction_laws(spark, sf001):
    rows = selection.nutrient_rows(jobs.servings_panel_of(spark, sf001))
    path = selection.fit_path(rows)
    b0, beta = path.at_fraction(0.0)
    mean_sales = rows.agg({"tot_sales": "avg"}).first()[0]
    assert np.allclose(beta, 0) and abs(b0 - mean_sales) < 1e-6 * abs(mean_sales)
    assert np.allclose(path.at_fraction(1.0)[1], path.coef[-1])


def test_feature_screen_terms(spark, sf001):
    rows = jobs.sales_feature_screen(spark, sf001).collect()
    assert rows and all(abs(r.coef) > 1e-6 for r in rows)
    assert "tot_sales" not in {r.term for r in rows}
