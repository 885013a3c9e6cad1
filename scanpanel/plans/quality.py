"""Delivery quality reports: lateness, catalogue conformance, coverage gaps, column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.functions.scalar import safe_div, trim_label
from scanpanel.operators.tables import broadcast_if_small, numeric_columns
from scanpanel.plans.panel import over_panel

# Month 1 of the running month counter is January 2017.
PANEL_EPOCH = "2017-01-01"
LATE_AFTER_DAYS = 45


def month_end(month: str = "month", epoch: str = PANEL_EPOCH):
    """The first day after month m closes: month m ends at the start of the next calendar month."""
    return F.add_months(F.to_date(F.lit(epoch)), F.col(month))


def late_delivery_report(scans: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows, late rows, largest delay and late share per month; repeats included.

    Delay is whole days from the end of the row's month to loaded_at, rounded
    down: the date difference, since the month ends at midnight.
    """
    rows = scans.where(F.col("month").isNotNull() & F.col("loaded_at").isNotNull())
    delay = F.datediff(F.to_date("loaded_at"), month_end())
    return rows.withColumn("_delay", delay).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > late_after, 1)).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    ).withColumn("late_share", safe_div(F.col("late_rows"), F.col("rows")))


def catalog_conformance(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """UPCs unknown to the catalogue, or delivered with another brand or pack size.

    Counted over distinct source rows (exact repeats once).
    """
    rows = scans.where(F.col("upc").isNotNull()).distinct()
    cat = broadcast_if_small(catalog.select("upc", F.col("brandname").alias("_cat_brand"),
                                            F.col("qty").alias("_cat_qty"), F.lit(True).alias("_known")))
    joined = rows.select("upc", "brandname", "qty").join(cat, "upc", "left")
    brand = trim_label("brandname")
    brand_bad = F.col("_known").isNotNull() & (brand.isNull() | (brand != F.col("_cat_brand")))
    qty_bad = F.col("_known").isNotNull() & (F.col("qty").isNull() | (F.col("qty") != F.col("_cat_qty")))
    per_upc = joined.groupBy("upc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("_known").isNull()).alias("unknown"),
        F.count(F.when(brand_bad, 1)).alias("brand_mismatch"),
        F.count(F.when(qty_bad, 1)).alias("qty_mismatch"))
    return per_upc.where(F.col("unknown") | (F.col("brand_mismatch") > 0) | (F.col("qty_mismatch") > 0))


def store_delivery_gaps(roster: DataFrame, scans: DataFrame, current: DataFrame) -> DataFrame:
    """Store-months where a rostered store was open but no current panel row exists."""
    bounds = scans.where(F.col("month").isNotNull()).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    first = F.greatest(F.col("opened_month"), lo)
    last = F.least(F.coalesce(F.col("closed_month"), hi), hi)
    open_months = roster.where(first <= last) \
        .select("store", F.explode(F.sequence(first, last)).alias("month"))
    present = current.select("store", "month").distinct()
    return open_months.join(present, ["store", "month"], "left_anti")


def numeric_column_profile(scans: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every numeric column, one pass.

    Columns are unpivoted to (column_name, value) inside the scan's stage, so
    the aggregate is five functions keyed by column name rather than five per
    column; each task ships one partial row per column.
    """
    cols = list(columns) if columns is not None else numeric_columns(scans)
    long = scans.select(*[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot([], cols, "column_name", "x")
    return long.groupBy("column_name").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"),
        F.min("x").alias("min"), F.max("x").alias("max"))


LATE_DELIVERY_REPORT_SQL = """
SELECT month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', DATE '2017-01-01' + to_months(month), CAST(loaded_at AS DATE)) > 45) AS late_rows,
       CAST(max(date_diff('day', DATE '2017-01-01' + to_months(month), CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE date_diff('day', DATE '2017-01-01' + to_months(month), CAST(loaded_at AS DATE)) > 45)
         / count(*) AS late_share
FROM cereal_scans WHERE month IS NOT NULL AND loaded_at IS NOT NULL GROUP BY month
"""

CATALOG_CONFORMANCE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM cereal_scans WHERE upc IS NOT NULL),
j AS (
  SELECT r.upc, nullif(trim(r.brandname, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '') AS b,
         CASE WHEN isnan(r.qty) THEN NULL ELSE r.qty END AS q, c.brandname AS cb, c.qty AS cq,
         c.upc IS NOT NULL AS known
  FROM rows r LEFT JOIN product_catalog c ON r.upc = c.upc
), agg AS (
  SELECT upc, count(*) AS rows, NOT bool_or(known) AS unknown,
         count(*) FILTER (WHERE known AND (b IS NULL OR b <> cb)) AS brand_mismatch,
         count(*) FILTER (WHERE known AND (q IS NULL OR q <> cq)) AS qty_mismatch
  FROM j GROUP BY upc)
SELECT * FROM agg WHERE unknown OR brand_mismatch > 0 OR qty_mismatch > 0
"""


def _profile_sql() -> str:
    from scanpanel.sources.scans import SCAN_SCHEMA
    from pyspark.sql import types as T
    parts = []
    for f in SCAN_SCHEMA.fields:
        if isinstance(f.dataType, T.NumericType):
            x = f"CASE WHEN isnan(CAST({f.name} AS DOUBLE)) THEN NULL ELSE CAST({f.name} AS DOUBLE) END"
            parts.append(f"SELECT '{f.name}' AS column_name, count({x}) AS n, avg({x}) AS mean, "
                         f"stddev_samp({x}) AS sd, min({x}) AS min, max({x}) AS max FROM cereal_scans")
    return "\nUNION ALL\n".join(parts)


# One SELECT per numeric column of the declared scan schema, generated from it.
NUMERIC_COLUMN_PROFILE_SQL = _profile_sql()

STORE_DELIVERY_GAPS_SQL = over_panel("""
, b AS (SELECT min(month) AS lo, max(month) AS hi FROM cereal_scans WHERE month IS NOT NULL)
, open_months AS (
  SELECT r.store, CAST(unnest(generate_series(greatest(r.opened_month, b.lo),
                                              least(coalesce(r.closed_month, b.hi), b.hi))) AS INTEGER) AS month
  FROM store_roster r, b
  WHERE greatest(r.opened_month, b.lo) <= least(coalesce(r.closed_month, b.hi), b.hi))
SELECT o.store, o.month FROM open_months o
WHERE NOT EXISTS (SELECT 1 FROM current_rows c WHERE c.store = o.store AND c.month = o.month)
""")
