import numpy as np
import pandas as pd
import pytest

from scanpanel import jobs
from scanpanel.operators.linalg import graphical_lasso
from scanpanel.plans import network


def test_graphical_lasso_fixture():
    w, theta = graphical_lasso(np.array([[2.0, 0.8], [0.8, 1.0]]), 0.3)
    assert np.allclose(w, [[2.3, 0.5], [0.5, 1.3]], atol=1e-10)
    assert np.allclose(w @ theta, np.eye(2), atol=1e-10)
    w9, theta9 = graphical_lasso(np.array([[2.0, 0.8], [0.8, 1.0]]), 0.9)
    assert abs(w9[0, 1]) < 1e-12 and abs(theta9[0, 1]) < 1e-12


def test_edges_and_isolated_vertices(spark):
    w = spark.createDataFrame([("a", "a", 2.3, 1.0), ("a", "b", 0.0, 0.0), ("b", "a", 0.0, 0.0), ("b", "b", 1.3, 1.0)],
                              "firm_a string, firm_b string, w double, precision double")
    assert network.competition_edges(w).count() == 0
    prices = spark.createDataFrame([(1, "a", 2.0), (2, "a", 2.5), (2, "b", 3.0)], "month int, manufacturername string, price double")
    assert sorted(r.name for r in network.competition_vertices(prices).collect()) == ["a", "b"]


def test_factor_laws(spark, sf001):
    scores = jobs.market_factor(spark, sf001).collect()
    assert abs(sum(r.score for r in scores)) < 1e-9
    loads = jobs.market_factor_loadings(spark, sf001).collect()
    assert abs(sum(r.loading ** 2 for r in loads) - 1) < 1e-9
    assert max(loads, key=lambda r: abs(r.loading)).loading > 0
    resid = jobs.factor_residuals(spark, sf001).collect()
    by_firm = {}
    for r in resid:
        by_firm.setdefault(r.manufacturername, []).append(r.residual)
    assert all(abs(sum(v)) < 1e-9 for v in by_firm.values())


def test_covariance_and_shrinkage_laws(spark, sf001):
    cov = jobs.residual_covariance(spark, sf001).collect()
    names = sorted({r.firm_a for r in cov})
    s = np.zeros((len(names), len(names)))
    for r in cov:
        s[names.index(r.firm_a), names.index(r.firm_b)] = r.cov
    assert np.allclose(s, s.T)
    assert np.linalg.matrix_rank(s, tol=1e-9 * np.abs(s).max()) <= len(names) - 1
    rho = 1e-5
    rows = jobs.sparse_covariance(spark, sf001, rho).collect()
    w = np.zeros_like(s)
    theta = np.zeros_like(s)
    for r in rows:
        w[names.index(r.firm_a), names.index(r.firm_b)] = r.w
        theta[names.index(r.firm_a), names.index(r.firm_b)] = r.precision
    tol = 1e-4 * np.abs(s).max()
    assert np.allclose(np.diag(w), np.diag(s) + rho, atol=tol)
    off = ~np.eye(len(names), dtype=bool)
    assert (np.abs(w - s)[off] <= rho + tol).all()
    nz = off & (np.abs(theta) > 1e-8 * np.abs(theta).max())
    assert np.allclose(np.abs(w - s)[nz], rho, atol=tol)


def test_zones_run_as_separate_markets(spark, sf001):
    rows = jobs.residual_covariance_by_zone(spark, sf001).collect()
    zones = {r.zone for r in rows}
    assert zones
    for z in zones:
        firms = {r.firm_a for r in rows if r.zone == z}
        assert sum(1 for r in rows if r.zone == z) == len(firms) ** 2


def test_zone_networks_equal_one_market_per_zone(spark, sf001):
    # Brute force: the single-market network path on each zone's rows alone.
    from pyspark.sql import functions as F
    got = {(r.zone, r.src, r.dst): r.weight for r in jobs.competition_network_by_zone(spark, sf001).collect()}
    zoned = jobs.zoned_panel(spark, sf001).persist()
    zones = [r.zone for r in zoned.select("zone").distinct().collect()]
    assert len(zones) > 1
    want = {}
    for z in zones:
        fpp = network.firm_price_panel(zoned.where(F.col("zone") == z).drop("zone")).checkpoint()
        loadings = network.factor_loadings(fpp).checkpoint()
        residuals = network.factor_residuals(fpp, scores=network.market_factor(fpp, loadings=loadings)).checkpoint()
        cov = network.residual_covariance(residuals, min_months=3).checkpoint()
        for r in network.competition_edges(network.sparse_covariance(cov)).collect():
            want[(z, r.src, r.dst)] = r.weight
    assert got.keys() == want.keys() and got
    for k in got:
        assert abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])), k


def test_many_firms_equal_dense_matrices(spark, monkeypatch):
    monkeypatch.setattr(network, "TILE", 300)
    rng = np.random.default_rng(3)
    months, firms = 24, 2000
    prices = 5 + rng.normal(size=(months, 1)) * rng.uniform(0.5, 1.5, firms) + 0.3 * rng.normal(size=(months, firms))
    rows = [(m, f"f{j:04d}", float(prices[m, j])) for m in range(months) for j in range(firms)]
    fpp = spark.createDataFrame(rows, "month int, manufacturername string, price double").checkpoint()
    centred = prices - prices.mean(axis=0)
    _, sizes, rows = np.linalg.svd(centred, full_matrices=False)
    loading = rows[0] * np.sign(rows[0][np.abs(rows[0]).argmax()])
    found = network.factor_loadings(fpp).checkpoint()
    got = {r.manufacturername: r for r in found.collect()}
    assert np.allclose([got[f"f{j:04d}"].loading for j in range(firms)], loading)
    assert np.isclose(got["f0000"].explained, sizes[0] ** 2 / (sizes**2).sum())
    residuals = network.factor_residuals(fpp, scores=network.market_factor(fpp, loadings=found)).checkpoint()
    found = network.residual_covariance(residuals)
    cov = pd.DataFrame(found.where("firm_a < 'f0010'").collect(), columns=found.columns)
    score = centred @ loading
    rest = centred - np.outer(score, score @ centred / (score @ score))
    assert found.count() == firms**2 and len(cov) == 10 * firms
    a, b = (cov[c].str[1:].astype(int) for c in ("firm_a", "firm_b"))
    assert np.allclose(cov["cov"], (rest.T @ rest / (months - 1))[a, b])


def test_blocks_equal_the_undivided_solve(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 7))
    x[:, 1] += x[:, 0]
    x[:, 4] += x[:, 3] - x[:, 2]
    s = np.cov(x.T)
    rho = 0.45
    rows = [(f"f{i}", f"f{j}", float(s[i, j])) for i in range(7) for j in range(7)]
    solved = network.sparse_covariance(spark.createDataFrame(rows, "firm_a string, firm_b string, cov double"), rho).collect()
    w, theta = graphical_lasso(s, rho)
    assert len(solved) == 49 and (np.abs(theta) < 1e-12).any()
    for r in solved:
        i, j = int(r.firm_a[1]), int(r.firm_b[1])
        assert np.isclose(r.w, w[i, j], atol=1e-8) or theta[i, j] == 0 == r.precision
        assert np.isclose(r.precision, theta[i, j], atol=1e-8)


def test_unfinished_solve_is_an_error():
    x = np.random.default_rng(1).normal(size=(12, 10))
    with pytest.raises(RuntimeError, match="did not converge"):
        graphical_lasso(np.cov(x.T), 1e-4, max_sweeps=1, inner_iter=1)
