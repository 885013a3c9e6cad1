"""Exact likelihoods against dense Gaussian densities, and chosen models on simulated series."""

import numpy as np
import pytest

from scanpanel.operators.arma import differences, filtered, fit, kpss_level
from scanpanel.operators.tso import autoregressive, detect, month_statistics, moving_average, pattern
from scanpanel.plans.outliers import price_series_models


def simulated(n, ar=(), ma=(), seed=1):
    e = np.random.default_rng(seed).normal(size=n + 200)
    y = np.zeros(n + 200)
    for t in range(5, n + 200):
        y[t] = e[t] + sum(c * y[t - 1 - k] for k, c in enumerate(ar)) + sum(c * e[t - 1 - k] for k, c in enumerate(ma))
    return y[200:]


@pytest.mark.parametrize(("ar", "ma"), [((0.5, -0.3), (0.4,)), ((), (0.9, 0.2)), ((0.95,), ()), ((), ())])
def test_likelihood_equals_dense_gaussian(ar, ma):
    y, n = simulated(40, ar, ma) + 2, 40
    impulse = np.zeros(3000)
    for k in range(3000):
        impulse[k] = (1.0 if k == 0 else ma[k - 1] if k <= len(ma) else 0.0) + sum(c * impulse[k - 1 - j] for j, c in enumerate(ar) if k > j)
    gamma = np.array([impulse[: 3000 - h] @ impulse[h:] for h in range(n + 1)])
    cov = gamma[np.abs(np.subtract.outer(range(n), range(n)))]
    inverse, ones = np.linalg.inv(cov), np.ones(n)
    mean = ones @ inverse @ y / (ones @ inverse @ ones)
    variance = (y - mean) @ inverse @ (y - mean) / n
    expected = -0.5 * (n * np.log(2 * np.pi * variance) + n + np.linalg.slogdet(cov)[1])
    following = mean + gamma[n:0:-1] @ inverse @ (y - mean)
    got = filtered(y, np.array([ar]).reshape(1, -1), np.array([ma]).reshape(1, -1), True)
    assert np.allclose([x[0] for x in got], [expected, variance, mean, following], rtol=1e-8)


def test_constant_series_go_on():
    assert (fit(np.full(20, 3.0)).bic, fit(np.full(20, 3.0)).forecast) == (None, 3.0)
    line = fit(np.arange(40.0))
    assert (line.d, line.bic, line.forecast) == (1, None, 40.0)
    assert fit(np.array([2.5])).forecast == 2.5
    assert kpss_level(simulated(200)) < 0.463 and differences(np.cumsum(np.cumsum(simulated(200)))) == 2


def test_events_in_a_moving_average_series():
    y = simulated(120, ma=(0.8,), seed=7) * 0.1 + 10
    y[30] += 1.5
    y[80:] += 1.2
    assert {(e.kind, e.position) for e in detect(y)} == {("AO", 30), ("LS", 80)}


@pytest.mark.parametrize("choose", [autoregressive, moving_average])
def test_statistics_of_all_months_equal_single_patterns(choose):
    y = simulated(60, ma=(0.5,)) + 4
    model = choose(y)
    e = model.residuals(y)
    effects, sizes = month_statistics(e, model.weights, model.start, 0.7)
    for t in range(model.start, 60):
        for row, kind in enumerate(("AO", "LS", "TC")):
            trace = model(pattern(kind, 60, t))[model.start :]
            assert np.isclose(effects[row, t], trace @ e / (trace @ trace))
            assert np.isclose(sizes[row, t], trace @ e / np.sqrt(trace @ trace))


def test_models_of_several_brands(spark):
    rows = [("flat", i, i, 2.0) for i in range(1, 30)] + [("one", 1, 5, 3.0), ("gap", 1, 1, None)]
    rows += [("ma", i + 1, i + 1, float(v)) for i, v in enumerate(simulated(96, ma=(0.9,), seed=5) + 20)]
    got = {r.brandname: r for r in price_series_models(spark.createDataFrame(rows, "brandname string, position int, month int, price double")).collect()}
    assert set(got) == {"flat", "one", "ma"}
    assert (got["flat"].n, got["flat"].bic, got["flat"].next_price, got["one"].next_price) == (29, None, 2.0, 3.0)
    assert (got["ma"].p, got["ma"].d, got["ma"].q) == (0, 0, 1)
