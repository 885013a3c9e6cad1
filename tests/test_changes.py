"""Changes over time against their SQL, and their laws; price setting against a plain fixed-point solution."""

import datetime as dt
import math

import duckdb
import numpy as np
import pytest

from helpers import catalog_frame, scan_row, scans_frame
from scanpanel import jobs
from scanpanel.plans import changes, conduct
from scanpanel.plans.panel import panel_from_scans


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, str(v)) for v in r if not isinstance(v, float)])


@pytest.mark.parametrize("name", ["revenue_change_drivers", "sales_revision_history", "category_price_index"])
def test_result_equals_sql(spark, sf001, name):
    con = duckdb.connect()
    for table in ("cereal_scans", "product_catalog"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf001}/{table}.parquet'")
    got, want = _rows(getattr(jobs, name)(spark, sf001).collect()), _rows(con.sql(getattr(changes, f"{name.upper()}_SQL")).fetchall())
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert all(math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-6) if isinstance(x, float) and y is not None else x == y for x, y in zip(a, b)), (a, b)


def test_each_cause_of_a_revenue_change(spark):
    late = dt.datetime(2018, 2, 5)
    a, b, c = "000000000017", "000000000024", "000000000031"
    rows = [
        scan_row(store=1, month=1, upc=a, quant_mon=3.0, price_mon=5.0), scan_row(store=1, month=13, upc=a, quant_mon=4.0, price_mon=6.0, loaded_at=late),
        scan_row(store=1, month=1, upc=b, quant_mon=2.0, price_mon=1.0), scan_row(store=1, month=13, upc=c, quant_mon=7.0, price_mon=1.0, loaded_at=late),
        scan_row(store=2, month=1, upc=a, quant_mon=1.0, price_mon=9.0), scan_row(store=3, month=13, upc=a, quant_mon=1.0, price_mon=20.0, loaded_at=late),
        scan_row(store=1, month=2, upc=a),  # nothing to compare with
    ]
    catalog = catalog_frame(spark)
    (row,) = changes.revenue_change_drivers(panel_from_scans(scans_frame(spark, rows), catalog), catalog).collect()
    assert (row["month"], row["brandname"]) == (13, "Brand A")
    assert [row[c] for c in ("change", "stores", "assortment", "prices", "volumes")] == pytest.approx([25.0, 11.0, 5.0, 3.5, 5.5])


def test_revenue_is_revised_by_late_rows_and_restatements(spark):
    day = lambda m, d: dt.datetime(2017, m, d)
    rows = [
        scan_row(store=1, loaded_at=day(2, 3)), scan_row(store=1, loaded_at=day(2, 9), quant_mon=4.0),  # both in February
        scan_row(store=2, loaded_at=day(4, 1), quant_mon=None), scan_row(store=1, loaded_at=day(5, 1), quant_mon=2.0),
        scan_row(store=1, loaded_at=day(6, 1), brandname=None),
    ]
    found = changes.sales_revision_history(scans_frame(spark, rows[::-1]), catalog_frame(spark)).orderBy("known_in").collect()
    assert [(r["known_in"].month, r["sales"], r["new_rows"], r["restated_rows"]) for r in found] == [(2, 20.0, 1, 0), (4, 20.0, 1, 0), (5, 10.0, 0, 1), (6, None, 0, 1)]
    assert all(r["final_share"] is None for r in found)


def test_doubling_one_months_prices_doubles_its_index_only(spark):
    def index(factor):
        rows = [scan_row(month=m, upc=u, price_mon=p * (factor if m == 3 else 1), quant_mon=q / (factor if m == 3 else 1))
                for m in range(1, 6) for u, p, q in (("000000000017", 3.0 + m, 5.0), ("000000000024", 8.0 - m, 2.0 * m))]
        panel = panel_from_scans(scans_frame(spark, rows), catalog_frame(spark))
        return {r["month"]: r["index"] for r in changes.category_price_index(panel).collect()}

    plain, doubled = index(1), index(2)
    assert plain[1] == pytest.approx(100)
    assert doubled == pytest.approx({m: v * (2 if m == 3 else 1) for m, v in plain.items()})


def test_equilibrium_equals_repeated_best_answers():
    random = np.random.default_rng(5)
    for outside in (0.9, 0.3, 0.02, 1e-4):
        share = random.dirichlet(np.ones(9)) * (1 - outside)
        today = np.array([0, 0, 1, 1, 2, 2, 3, 4, 5])
        markup = 1 / (1 - np.bincount(today, share)[today])
        owner = np.where(today == 1, 0, today)
        found = conduct.equilibrium(share, markup, np.array([owner, today]), outside)
        assert found[1] == pytest.approx(np.bincount(today, share), rel=1e-9)  # without a merger nothing moves
        total = np.bincount(owner, share)
        for _ in range(200_000):
            after = share * np.exp(markup - 1 / (1 - total[owner]))
            new = np.bincount(owner, after / (outside + after.sum()))
            if np.abs(new - total).max() < 1e-15:
                break
            total = 0.9 * total + 0.1 * new
        assert found[0][: len(total)] == pytest.approx(total, rel=1e-7)


def test_mergers_and_markups_of_small_markets(spark):
    schema = "month int, brandname string, manufacturername string, price_mon double, market_share double, out_good_share double"
    rows = [(1, "a", "F", 2.0, 0.2, 0.4), (1, "b", "F", None, 0.1, 0.4), (1, "c", "G", 2.0, 0.2, 0.4), (1, "d", None, 2.0, 0.1, 0.4), (2, "a", "F", 2.0, 0.5, 0.5)]
    brands = spark.createDataFrame(rows, schema)
    markups = {(r["month"], r["brandname"], r["conduct"]): r["markup"] for r in conduct.conduct_markups(brands, 2.0).collect()}
    assert markups[1, "a", "brand"] == pytest.approx(0.5 / 0.8) and markups[1, "a", "firm"] == pytest.approx(0.5 / 0.7)
    assert markups[1, "d", "firm"] == pytest.approx(0.5 / 0.9) and markups[1, "d", "joint"] == pytest.approx(0.5 / 0.4)
    merged = {r["brandname"]: r for r in conduct.merger_simulation(brands, 2.0).collect()}  # one pair, in month 1 only
    assert set(merged) == {"a", "b", "c", "d"} and {(r["month"], r["firm_a"], r["firm_b"]) for r in merged.values()} == {(1, "F", "G")}
    together = sum(merged[b]["share_after"] for b in "abc")
    assert markups[1, "c", "firm"] + merged["c"]["price_change"] == pytest.approx(0.5 / (1 - together))
    assert merged["b"]["price_after"] is None and merged["d"]["price_change"] > 0
