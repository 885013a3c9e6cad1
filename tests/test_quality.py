import datetime as dt
import math

import numpy as np

from helpers import catalog_frame, scan_row, scans_frame
from scanpanel import jobs
from scanpanel.plans import quality
from scanpanel.plans.panel import current_panel


def test_late_delivery_days(spark):
    rows = [scan_row(month=1, loaded_at=dt.datetime(2017, 2, 1, 0, 0)),       # 0 days after January closes
            scan_row(month=1, loaded_at=dt.datetime(2017, 3, 18, 23, 59)),    # 45 days: not late
            scan_row(month=1, loaded_at=dt.datetime(2017, 3, 19, 0, 0)),      # 46 days: late
            scan_row(month=0, loaded_at=dt.datetime(2016, 12, 30)),           # before its month closed
            scan_row(month=2, loaded_at=None)]
    got = {r.month: r for r in quality.late_delivery_report(scans_frame(spark, rows)).collect()}
    assert set(got) == {0, 1}
    assert (got[1].rows, got[1].late_rows, got[1].max_delay_days) == (3, 1, 46)
    assert abs(got[1].late_share - 1 / 3) < 1e-12 and got[0].max_delay_days == -2


def test_catalog_conformance(spark):
    rows = [scan_row(upc="000000000017", brandname=" Brand A"), scan_row(upc="000000000017", brandname="brand a"),
            scan_row(upc="000000000024", qty=None), scan_row(upc="555"), scan_row(upc="555"),
            scan_row(upc="000000000031")]
    got = {r.upc: r for r in quality.catalog_conformance(scans_frame(spark, rows), catalog_frame(spark)).collect()}
    assert set(got) == {"000000000017", "000000000024", "555"}
    assert (got["000000000017"].rows, got["000000000017"].brand_mismatch) == (2, 1)
    assert got["000000000024"].qty_mismatch == 1
    assert got["555"].unknown and got["555"].rows == 1 and got["555"].brand_mismatch == 0


def test_store_gaps(spark):
    roster = spark.createDataFrame([(1, "c", "x", 1, 100, -1, None), (2, "c", "y", 1, 100, 2, 3),
                                    (9, "c", "z", 1, 100, 1, None)],
                                   "store bigint, chain string, city string, zone int, sqft bigint, "
                                   "opened_month int, closed_month int")
    rows = [scan_row(store=1, month=m) for m in (1, 2, 4)] + [scan_row(store=2, month=3)]
    scans = scans_frame(spark, rows)
    gaps = quality.store_delivery_gaps(roster, scans, current_panel(scans, catalog_frame(spark)))
    assert sorted(tuple(r) for r in gaps.collect()) == [(1, 3), (2, 2), (9, 1), (9, 2), (9, 3), (9, 4)]


def test_profile_matches_numpy(spark, sf0001):
    from scanpanel.sources.scans import read_scans
    scans = read_scans(spark, sf0001)
    prof = {r.column_name: r for r in jobs.numeric_column_profile(spark, sf0001).collect()}
    data = scans.select("price_mon", "kids").toPandas()
    for c in ("price_mon", "kids"):
        x = data[c].dropna().to_numpy(float)
        assert prof[c].n == len(x)
        assert math.isclose(prof[c].mean, x.mean(), rel_tol=1e-12)
        assert math.isclose(prof[c].sd, x.std(ddof=1), rel_tol=1e-9)
        assert (prof[c].min, prof[c].max) == (x.min(), x.max())
