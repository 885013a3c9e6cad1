import duckdb
import pytest
from pyspark.sql import functions as F

from scanpanel import jobs
from scanpanel.operators.tables import rebase_index, standardize
from scanpanel.plans import market, panel as panel_plan


def _close(a, b, tol=1e-9):
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_share_fixture(spark):
    rows = spark.createDataFrame([(1, "A", 30.0), (1, "B", 10.0), (1, "C", None)],
                                 "month int, manufacturername string, tot_sales double")
    got = {r.manufacturername: r.share for r in market.manufacturer_revenue_share(rows).collect()}
    assert got == {"A": 0.75, "B": 0.25}


def test_zscore_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    got = sorted((r.x_z for r in standardize(df, ["x"], "_z").collect()), key=lambda v: (v is None, v))
    assert got == [-1.0, 0.0, 1.0, None]


def test_index_fixture(spark):
    df = spark.createDataFrame([(2, 5.0), (1, 4.0), (3, 2.0)], "month int, x double")
    got = {r["month"]: r["index"] for r in rebase_index(df, [], "month", "x").collect()}
    assert got == {1: 100.0, 2: 125.0, 3: 50.0}


def test_holiday_fixture(spark):
    df = spark.createDataFrame([(1, 10.0, 0, 0), (1, 5.0, 0, 1), (2, 7.0, 0, 0)],
                               "month int, tot_sales double, h1 int, h2 int")
    assert [tuple(r) for r in market.holiday_sales(df, ["h1", "h2"]).collect()] == [(1, 15.0, 15.0)]


def test_recipe_fixture(spark):
    df = spark.createDataFrame([("A", 1, 1, "u", 0, 60.0, 30.0, 20.0, 0.0, 0.0)],
                               "brandname string, month int, store bigint, upc string, kids int, "
                               "corn_g double, wheat_g double, rice_g double, barley_g double, oat_g double")
    rows = market.ingredient_composition(df).collect()
    assert {r.variable for r in rows} == {"corn_g", "wheat_g", "rice_g", "barley_g", "oat_g"}
    assert all(r.total_inputs == 110.0 and r.over_100 and r.total_rank == 1 for r in rows)


def test_shares_sum_to_one_and_stack_ends_at_one(spark, sf001):
    stack = jobs.revenue_share_stack(spark, sf001)
    per_month = stack.groupBy("month").agg(F.sum("share").alias("s"), F.max("upper").alias("u")).collect()
    assert per_month and all(_close(r.s, 1.0) and _close(r.u, 1.0) for r in per_month)


def test_rollup_levels_add_up(spark, sf001):
    roll = jobs.revenue_rollup(spark, sf001)
    totals = {r.level: r.s for r in roll.groupBy("level").agg(F.sum("sales").alias("s")).collect()}
    assert len(totals) == 4 and all(_close(v, totals["total"], 1e-9) for v in totals.values())


def test_density_is_a_density(spark, sf001):
    rows = jobs.price_quantity_density(spark, sf001).collect()
    assert len(rows) == 1024 and min(r.density for r in rows) >= 0
    for label in ("price", "quantity"):
        pts = sorted((r.x, r.density) for r in rows if r.label == label)
        area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
        assert 0.95 < area <= 1.0001


def test_density_matches_direct_kernel_sum(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    vals = [("a", float(v)) for v in rng.normal(size=700)] + [("b", float(v)) for v in rng.gamma(2.0, size=500)]
    df = spark.createDataFrame(vals, "label string, value double")
    got = {(r.label, round(r.x, 9)): r.density for r in market.kernel_density(df).collect()}
    lo = min(v for _, v in vals); hi = max(v for _, v in vals)
    grid = np.linspace(lo, hi, 512)
    for label in ("a", "b"):
        x = np.array([v for l, v in vals if l == label])
        q1, q3 = np.percentile(x, [25, 75])
        h = 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * len(x) ** -0.2
        exact = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
        mine = np.array([got[(label, round(g, 9))] for g in grid])
        assert np.abs(mine - exact).max() <= 0.01 * exact.max()


def test_density_of_few_values_and_of_a_long_tail(spark):
    import numpy as np
    rng = np.random.default_rng(8)
    groups = {"few": np.array([0.1, 0.4, 0.5, 1.1, 1.3, 1.9, 2.0, 2.2, 3.7, 4.0]), "tail": np.append(rng.normal(size=5000), 300.0), "tied": np.repeat([1.0, 2.0, 3.0], 4)}
    df = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "label string, value double")
    got = market.kernel_density(df).toPandas()
    grid = np.linspace(min(v.min() for v in groups.values()), 300.0, 512)
    for label, x in groups.items():
        q1, q3 = np.percentile(x, [25, 75])
        h = 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * len(x) ** -0.2
        exact = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
        mine = got[got["label"] == label].sort_values("x")
        assert np.allclose(mine["x"], grid, rtol=1e-9) and np.abs(mine["density"] - exact).max() <= 0.01 * exact.max()
    assert market.kernel_density(df.limit(0)).count() == 0


def test_quantiles_within_rank_bound(spark, sf001):
    import numpy as np
    panel = jobs.servings_panel_of(spark, sf001).where(F.col("price").isNotNull())
    prices = {}
    for r in panel.select("brandname", "price").collect():
        prices.setdefault(r.brandname, []).append(r.price)
    for r in jobs.brand_price_quantiles(spark, sf001).collect():
        xs = np.sort(prices[r.brandname])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = int(np.ceil(q * n))
            ranks = np.where(xs == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)


def test_store_reach_close_to_exact(spark, sf001):
    panel = jobs.servings_panel_of(spark, sf001).where(F.col("quant") > 0)
    exact = {(r.month, r.brandname): r.c for r in
             panel.groupBy("month", "brandname").agg(F.count_distinct("store").alias("c")).collect()}
    for r in jobs.brand_store_reach(spark, sf001).collect():
        assert abs(r.stores - exact[(r.month, r.brandname)]) <= 1


ORACLE = ["manufacturer_revenue_share", "manufacturer_volume_share", "manufacturer_share_by_segment",
          "segment_share_by_month", "manufacturer_share_by_store", "monthly_sales", "holiday_sales",
          "brand_segments", "brand_price_quantity", "brand_attributes", "price_quantity_trend",
          "commodity_price_index", "ingredient_composition", "manufacturer_size_rank", "revenue_share_stack",
          "revenue_rollup", "brand_price_index", "panel_month_coverage", "standardized_measures"]


def _same(spark_rows, duck_rows, tol=1e-9):
    assert len(spark_rows) == len(duck_rows)
    key = lambda r: tuple((0, "") if v is None else ((1, repr(round(v, 6))) if isinstance(v, float) else (1, repr(v)))
                          for v in r)
    for a, b in zip(sorted(spark_rows, key=key), sorted(duck_rows, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and _close(float(x), float(y), tol), (a, b)
            else:
                assert x == y, (a, b)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ("cereal_scans", "product_catalog", "store_roster"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", ORACLE)
def test_market_job_equals_sql(spark, sf001, duck, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    want = duck.sql(getattr(market, name.upper() + "_SQL")).fetchall()
    _same(got, want)


def test_panel_equals_sql(spark, sf001, duck):
    got = [tuple(r) for r in jobs.prepare_servings_panel(spark, sf001).collect()]
    _same(got, duck.sql(panel_plan.PREPARE_SERVINGS_PANEL_SQL).fetchall())


def test_group_total_equals_per_group_sums(spark):
    from scanpanel.operators.tables import group_total
    rows = [("a", 1.0, 2.0), ("a", None, 3.0), ("b", 4.0, None), ("b", 1.0, 1.0), (None, 2.0, 2.0), (None, 1.0, 0.5)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    def key(t):
        return tuple((v is not None, v if v is not None else 0) for v in t)
    got = sorted(((r.k or "", r.x, r.y, r.total) for r in group_total(df, ["k"], ["x", "y"], "total").collect()), key=key)
    want = sorted(((k or "", x, y, {"a": 6.0, "b": 6.0, None: 5.5}[k]) for k, x, y in rows), key=key)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == [w[3] for w in want]
