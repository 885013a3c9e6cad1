import numpy as np

from scanpanel.plans import outliers


def _series(seed=0):
    rng = np.random.default_rng(seed)
    base = 10 + rng.normal(0, 0.1, 100)
    ao = base.copy(); ao[19] += 3
    ls = base.copy(); ls[49:] += 3
    tc = base.copy(); tc[69:] += 3 * 0.7 ** np.arange(31)
    rows = []
    for name, s in (("ao", ao), ("ls", ls), ("tc", tc), ("clean", base)):
        rows += [(name, i + 1, i + 1, float(v)) for i, v in enumerate(s)]
    return rows


def test_planted_events_found_per_brand(spark):
    series = spark.createDataFrame(_series(), "brandname string, position int, month int, price double")
    events = {(r.brandname, r.type, r.month) for r in outliers.outlier_events(series).collect()}
    assert events == {("ao", "AO", 20), ("ls", "LS", 50), ("tc", "TC", 70)}
    flagged = {r.brandname for r in outliers.flagged_brands(series, outliers.outlier_events(series)).collect()}
    assert flagged == {"ao", "ls", "tc"}


def test_adjusted_series_removes_the_event(spark):
    series = spark.createDataFrame(_series(), "brandname string, position int, month int, price double")
    adj = outliers.outlier_adjusted(series, outliers.outlier_events(series)).collect()
    ls = sorted((r.month, r.adjusted) for r in adj if r.brandname == "ls")
    assert abs(np.mean([v for m, v in ls if m >= 50]) - np.mean([v for m, v in ls if m < 50])) < 0.1


def test_short_and_constant_series_have_no_events(spark):
    rows = [("short", i, i, 1.0 + (i == 3)) for i in range(1, 8)] + [("flat", i, i, 2.0) for i in range(1, 60)]
    series = spark.createDataFrame(rows, "brandname string, position int, month int, price double")
    assert outliers.outlier_events(series).count() == 0


def test_store_series_screen_equals_detector_per_series(spark):
    from scanpanel.operators.tso import autoregressive, detect
    rows = []
    for store, name in enumerate(["ao", "clean", "ls"], start=1):
        rows += [(store, b, p, m, v) for b, p, m, v in _series() if b == name]
    # A second store of brand "ao" with no event: only store 1 is flagged for it.
    rows += [(9, "ao", p, m, v) for b, p, m, v in _series() if b == "clean"]
    series = spark.createDataFrame(rows, "store bigint, brandname string, position int, month int, price double")
    brand_events = spark.createDataFrame([("ls", 50)], "brandname string, month int")
    got = {(r.store, r.brandname, r.month, r.type, r.brand_wide)
           for r in outliers.store_outlier_events(series, brand_events).collect()}
    want = set()
    for key in {(r[0], r[1]) for r in rows}:
        s = sorted((r[2], r[3], r[4]) for r in rows if (r[0], r[1]) == key)
        for e in detect(np.array([v for _, _, v in s]), choose=autoregressive):
            month = s[e.position][1]
            want.add((*key, month, e.kind, key[1] == "ls" and month == 50))
    assert got == want
    assert {(g[0], g[1], g[3]) for g in got} == {(1, "ao", "AO"), (3, "ls", "LS")}


def test_store_brand_series_positions_close_gaps(spark):
    # Made-up panel rows: store 1 sells brand A in months 1, 2 and 5 (two UPCs in month 2).
    panel = spark.createDataFrame(
        [(1, "A", 1, 10.0, 2.0), (1, "A", 2, 5.0, 4.0), (1, "A", 2, 1.0, 2.0), (1, "A", 5, 3.0, 3.0),
         (1, "A", 6, None, 9.0), (2, "A", 1, 1.0, 7.0)],
        "store bigint, brandname string, month int, quant double, price double")
    monthly = outliers.store_brand_month_prices(panel)
    got = sorted(tuple(r) for r in outliers.store_brand_price_series(monthly).collect())
    assert got == [(1, "A", 1, 1, 2.0), (1, "A", 2, 2, 3.0), (1, "A", 3, 5, 3.0), (2, "A", 1, 1, 7.0)]
    pooled = sorted(tuple(r) for r in outliers.pooled_brand_price_series(monthly).collect())
    assert pooled == [("A", 1, 1, 4.5), ("A", 2, 2, 3.0), ("A", 3, 5, 3.0)]


def test_pooled_series_equals_brand_series_of_panel(spark, sf001):
    from scanpanel import jobs
    from scanpanel.plans import market
    panel = jobs.servings_panel_of(spark, sf001)
    direct = {(r.brandname, r.month): r.price
              for r in outliers.brand_price_series(market.brand_price_quantity(panel)).collect()}
    pooled = {(r.brandname, r.month): r.price
              for r in outliers.pooled_brand_price_series(outliers.store_brand_month_prices(panel)).collect()}
    assert direct.keys() == pooled.keys()
    assert all(abs(direct[k] - pooled[k]) <= 1e-9 * abs(direct[k]) for k in direct)
