import math

import numpy as np
import pytest

from scanpanel import jobs
from scanpanel.operators import ols
from scanpanel.operators.moments import Moments
from scanpanel.plans import demand


def _moments(data: np.ndarray, names):
    mu = data.mean(0)
    c = (data - mu).T @ (data - mu)
    return Moments(list(names), len(data), mu, c)


def _panel(spark, rows, schema):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, schema)
    needed = ["store", "upc", "price", *demand.INGREDIENT_COSTS, *demand.INSTRUMENTS[1:], *demand.PROCESS_FLAGS]
    for c in needed:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c == "upc" else "double"))
    return df


def test_logit_fixture(spark):
    panel = _panel(spark, [(1, "A", 0, 45.0, 0.2), (1, "B", 0, 15.0, 0.2), (1, "K", 1, 40.0, 0.2)],
                   "month int, brandname string, kids int, quant double, age9 double")
    summary = demand.brand_month_summary(panel)
    s0 = demand.outside_share(summary).collect()
    assert len(s0) == 1 and abs(s0[0].out_good_share - 0.2) < 1e-12
    got = {r.brandname: r for r in demand.logit_utility(summary).collect()}
    assert abs(got["A"].market_share - 0.6) < 1e-12 and abs(got["B"].market_share - 0.2) < 1e-12
    assert abs(got["A"].diff_share - math.log(3)) < 1e-12 and abs(got["B"].diff_share) < 1e-12


def test_elasticity_fixture(spark):
    table = spark.createDataFrame([(1, "A", 0.6, 0.5)], "month int, brandname string, market_share double, price_mon double")
    e = demand.price_elasticities(table, 2.0).collect()[0]
    assert abs(e.own_price_elast + 0.4) < 1e-12 and abs(e.cross_price_elast - 0.6) < 1e-12
    s = demand.elasticity_summary(demand.price_elasticities(table, 2.0)).collect()[0]
    assert abs(s.own_cross_ratio - 2 / 3) < 1e-12


def test_aliased_ols_fixture():
    x = np.array([1, 2, 3, 4.0])
    data = np.c_[x, 2 * x, np.array([2, 3, 5, 6.0])]
    fit = ols.fit_from_moments(_moments(data, ["x", "x2", "y"]), "y", ["x", "x2"])
    assert abs(fit.intercept - 0.5) < 1e-12 and abs(fit.estimate["x"] - 1.4) < 1e-12
    assert fit.estimate["x2"] is None and abs(fit.r_squared - 0.98) < 1e-12


def test_ols_matches_least_squares_and_t_tail():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 4))
    y = 1.5 + x @ np.array([0.3, -2.0, 0.0, 1.0]) + rng.normal(size=300)
    fit = ols.fit_from_moments(_moments(np.c_[x, y], ["a", "b", "c", "d", "y"]), "y", ["a", "b", "c", "d"])
    design = np.c_[np.ones(300), x]
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    s2 = resid @ resid / (300 - 5)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(design.T @ design)))
    for i, t in enumerate([ols.INTERCEPT, "a", "b", "c", "d"]):
        assert abs(fit.estimate[t] - beta[i]) < 1e-9 and abs(fit.std_error[t] - se[i]) < 1e-9
    # Two-sided Student t tail at known points.
    assert abs(ols.student_t_two_sided(2.0, 10) - 0.07338803) < 1e-7
    assert abs(ols.student_t_two_sided(1.96, 1e6) - 0.0499958) < 1e-6


def test_first_stage_laws(spark, sf001):
    stage = jobs.first_stage_price(spark, sf001).collect()
    resid = [r.residual for r in stage if r.residual is not None]
    assert abs(sum(resid)) < 1e-8 * len(resid)
    summary = {r.term: r for r in jobs.first_stage_summary(spark, sf001).collect()}
    assert list(summary)[0] == "(Intercept)" and len(summary) == 7
    assert 0 < summary["(Intercept)"].r_squared <= 1 and summary["(Intercept)"].n == len(resid)


def test_alpha_is_minus_price_coefficient(spark, sf001):
    rows = {r.term: r for r in jobs.logit_demand(spark, sf001).collect()}
    assert rows["alpha"].estimate == pytest.approx(-rows["price_hat"].estimate)
    assert rows["alpha"].estimate > 0


def test_standardized_first_stage_fits_with_intercept(spark, sf001):
    rows = jobs.first_stage_standardized(spark, sf001).collect()
    # With an intercept, fitted values sum to the observed values over the rows used.
    assert abs(sum(r.price_hat for r in rows) - sum(r.z_price for r in rows)) < 1e-8 * len(rows)


def test_zone_demand_equals_one_market_per_zone(spark, sf001):
    # Brute force: run the single-market path on each zone's rows alone.
    from pyspark.sql import functions as F
    zoned = jobs.zoned_panel(spark, sf001).persist()
    got = {(r.zone, r.brandname): r for r in jobs.brand_price_elasticity_by_zone(spark, sf001).collect()}
    zones = [r.zone for r in zoned.select("zone").distinct().collect()]
    assert len(zones) > 1
    expected = 0
    for z in zones:
        summary = demand.brand_month_summary(zoned.where(F.col("zone") == z).drop("zone"))
        table = demand.demand_table(summary)
        model = demand.logit_demand_model(table)
        alpha = demand.alpha_of(model)
        want = demand.elasticity_summary(demand.price_elasticities(table, alpha)).collect()
        for w in want:
            expected += 1
            g = got[(z, w.brandname)]
            assert math.isclose(g.alpha, alpha, rel_tol=1e-9)
            assert g.fit_rows == model.n
            for c in ("mean_own", "mean_cross", "mean_share", "own_cross_ratio"):
                assert math.isclose(g[c], w[c], rel_tol=1e-9, abs_tol=1e-12), (z, w.brandname, c)
    assert expected == len(got)


def test_grouped_prediction_matches_per_group_fit(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, (b0, b1, b2) in enumerate([(1.0, 2.0, -1.0), (-3.0, 0.5, 4.0)]):
        for _ in range(30):
            x1, x2 = rng.normal(size=2)
            rows.append((g, float(x1), float(x2), float(b0 + b1 * x1 + b2 * x2 + 0.01 * rng.normal())))
    rows.append((0, None, 1.0, 2.0))  # incomplete row: no fit use, NULL prediction
    df = spark.createDataFrame(rows, "g int, x1 double, x2 double, y double")
    coefficients = ols.grouped_fit(df, "y", ["x1", "x2"], ["g"])
    out = ols.grouped_prediction(df, coefficients, ["x1", "x2"], ["g"], "yhat").collect()
    for g in (0, 1):
        sub = np.array([(r.x1, r.x2, r.y) for r in out if r.g == g and r.x1 is not None])
        a = np.column_stack([np.ones(len(sub)), sub[:, :2]])
        beta = np.linalg.lstsq(a, sub[:, 2], rcond=None)[0]
        for r in out:
            if r.g == g and r.x1 is not None:
                assert math.isclose(r.yhat, beta[0] + beta[1] * r.x1 + beta[2] * r.x2, rel_tol=1e-8, abs_tol=1e-9)
    assert [r.yhat for r in out if r.x1 is None] == [None]
