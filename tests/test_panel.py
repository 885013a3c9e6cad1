import datetime as dt
import math

from pyspark.sql import functions as F

from helpers import catalog_frame, rows_of, scan_row, scans_frame
from scanpanel.plans.panel import current_panel, pick_current, pick_current_by_month, quarantine_rows, servings_panel
from scanpanel.sources.scans import SCAN_SCHEMA, nan_as_null

T0 = dt.datetime(2017, 2, 5)
T1 = dt.datetime(2017, 3, 9)


def test_quarantine_reasons_in_rule_order(spark):
    rows = [
        scan_row(store=None),                                   # missing key beats every other rule
        scan_row(upc="999999999999", quant_mon=-1.0),           # unknown upc before negative quantity
        scan_row(quant_mon=-2.0, qty=0.0),                      # negative quantity before pack size
        scan_row(qty=0.0, price_mon=-1.0),
        scan_row(price_mon=0.0),
        scan_row(price_mon=float("nan")),                       # NaN is NULL, which passes
        scan_row(quant_mon=None, qty=None, price_mon=None),     # NULL alone is not bad
        scan_row(price_mon=0.0),                                # an exact repeat appears again
    ]
    scans = nan_as_null(scans_frame(spark, rows))
    got = [r.reason for r in quarantine_rows(scans, catalog_frame(spark)).collect()]
    assert sorted(got) == sorted(["missing_key", "unknown_upc", "negative_quantity", "bad_pack_size",
                                  "bad_price", "bad_price"])


def test_current_row_rules(spark):
    rows = [
        scan_row(loaded_at=T0, quant_mon=9.0),
        scan_row(loaded_at=T1, quant_mon=4.0),                           # later restatement wins
        scan_row(upc="000000000024", quant_mon=None, price_mon=7.0),
        scan_row(upc="000000000024", quant_mon=2.0, price_mon=1.0),       # larger quantity, NULL lowest
        scan_row(upc="000000000031", brandname="  Brand B "),            # trimmed, then smaller name wins
        scan_row(upc="000000000031", brandname="Brand C"),
        scan_row(store=2, kids=0, qty=9.0, age9=0.2),                    # tied copies: one whole row stays
        scan_row(store=2, kids=1, qty=5.0, age9=0.1),
        scan_row(store=2, kids=0, qty=5.0, age9=None),
    ]
    cur = current_panel(nan_as_null(scans_frame(spark, rows)), catalog_frame(spark))
    got = {(r.store, r.upc): r for r in cur.collect()}
    assert len(got) == 4
    assert got[(1, "000000000017")].quant_mon == 4.0
    assert got[(1, "000000000024")].quant_mon == 2.0
    assert got[(1, "000000000031")].brandname == "Brand B"
    kept = got[(2, "000000000017")]
    assert (kept.kids, kept.qty, kept.age9) == (0, 9.0, 0.2)


def test_row_order_does_not_change_the_panel(spark, sf0001):
    from scanpanel.sources.scans import read_catalog, read_scans
    scans = read_scans(spark, sf0001)
    catalog = read_catalog(spark, sf0001)
    a = rows_of(current_panel(scans, catalog))
    shuffled = scans.union(scans.where(F.col("month") % 3 == 0)).orderBy(F.rand(7)).repartition(5)
    b = rows_of(current_panel(shuffled, catalog))
    assert a == b


def test_servings_fixture(spark):
    rows = [scan_row(month=1, qty=10.0, quant_mon=3.0, price_mon=5.0),
            scan_row(month=0, upc="000000000024"),
            scan_row(month=2, upc="000000000031", qty=None, quant_mon=3.0, price_mon=5.0)]
    panel = servings_panel(current_panel(scans_frame(spark, rows), catalog_frame(spark)))
    got = {r.month: r for r in panel.collect()}
    assert set(got) == {1, 2}
    assert (got[1].quant, got[1].price, got[1].tot_sales) == (30.0, 0.5, 15.0)
    assert got[2].price is None and got[2].tot_sales is None
    assert not any(isinstance(v, float) and math.isnan(v) for r in panel.collect() for v in r)


def test_scan_files_are_not_sorted_before_their_rows_are_dealt_out(spark, sf0001):
    scans = spark.read.schema(SCAN_SCHEMA).parquet(f"{sf0001}/cereal_scans.parquet")
    for picked in (pick_current(scans, whole=False), pick_current_by_month(scans)):
        plan = picked._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
