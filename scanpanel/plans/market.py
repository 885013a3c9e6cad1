"""Market description: shares, trends, price indices, densities and rollups.

Every function takes the servings panel (``plans.panel.servings_panel``) and
returns a small result table.  All of them reduce the panel with a
partial-then-final aggregate before any window runs, so windows only ever
see month-, brand- or firm-level rows, never the raw panel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanpanel.functions.scalar import safe_div, sum_nulls_as_zero
from scanpanel.operators.tables import (
    attach_scalar, first_per_key, matching_columns, pivot_prefixed, rebase_index, share_of_total, stack_bounds,
    standardize, unpivot,
)
from scanpanel.sources.scans import HOLIDAY_FLAGS
from scanpanel.plans.panel import over_panel
from scanpanel.session import ensure_checkpoint_dir

GRAINS = ["corn_g", "wheat_g", "rice_g", "barley_g", "oat_g"]


def _share(panel: DataFrame, keys: list[str], measure: str, within: list[str]) -> DataFrame:
    rows = panel.where(F.col(measure).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    sums = rows.groupBy(*keys).agg(F.sum(measure).alias("sales"))
    return share_of_total(sums, "sales", within, "share").select(*keys, "sales", "share")


def manufacturer_revenue_share(panel: DataFrame) -> DataFrame:
    """Each manufacturer's share of revenue in each month."""
    return _share(panel, ["month", "manufacturername"], "tot_sales", ["month"])


def manufacturer_volume_share(panel: DataFrame) -> DataFrame:
    """Each manufacturer's share of servings sold in each month."""
    return _share(panel, ["month", "manufacturername"], "quant", ["month"])


def manufacturer_share_by_segment(panel: DataFrame) -> DataFrame:
    """Manufacturer revenue shares within the adult and children's segments, months pooled."""
    return _share(panel, ["kids", "manufacturername"], "tot_sales", ["kids"])


def segment_share_by_month(panel: DataFrame) -> DataFrame:
    """Adult and children's shares of revenue in each month."""
    return _share(panel, ["month", "kids"], "tot_sales", ["month"])


def manufacturer_share_by_store(panel: DataFrame) -> DataFrame:
    """Manufacturer revenue shares within each store, months pooled."""
    return _share(panel, ["store", "manufacturername"], "tot_sales", ["store"])


def revenue_share_stack(panel: DataFrame) -> DataFrame:
    """Bounds of each manufacturer's band in the stacked monthly revenue-share chart."""
    shares = manufacturer_revenue_share(panel)
    return stack_bounds(shares, ["month"], "manufacturername", "share") \
        .select("month", "manufacturername", "share", "lower", "upper")


def monthly_sales(panel: DataFrame) -> DataFrame:
    """Total revenue in each month."""
    return panel.where(F.col("tot_sales").isNotNull()).groupBy("month") \
        .agg(F.sum("tot_sales").alias("sales"))


def holiday_sales(panel: DataFrame, flags: list[str] = HOLIDAY_FLAGS) -> DataFrame:
    """Revenue of months holding a holiday: hols = sales x the largest holiday flag."""
    rows = panel.where(F.col("tot_sales").isNotNull())
    agg = rows.groupBy("month").agg(F.sum("tot_sales").alias("sales"),
                                    F.max(F.greatest(*[F.col(f) for f in flags])).alias("_flag"))
    return agg.withColumn("hols", F.col("sales") * F.col("_flag")) \
        .where(F.col("hols").isNotNull() & (F.col("hols") != 0)).select("month", "sales", "hols")


def brand_segments(panel: DataFrame) -> DataFrame:
    """Mean of the kids flag per brand: 1 for a children's cereal, 0 for an adult one."""
    return panel.groupBy("brandname").agg(F.avg("kids").alias("kids_cereal"))


def brand_price_quantity(panel: DataFrame) -> DataFrame:
    """Summed servings and unweighted mean serving price per brand-month."""
    rows = panel.where(F.col("quant").isNotNull() & F.col("price").isNotNull())
    return rows.groupBy("month", "brandname").agg(F.sum("quant").alias("quant"), F.avg("price").alias("price"))


def brand_attributes(panel: DataFrame) -> DataFrame:
    """brand_price_quantity plus segment and sugar content from one reference row per brand.

    The reference row is the brand's first by (month, store, upc) among rows
    with both values; the attribute table is one row per brand.
    """
    bpq = brand_price_quantity(panel)
    attrs = first_per_key(panel, ["brandname"], ["month", "store", "upc"], ["kids", "sugarsg"],
                          where=F.col("kids").isNotNull() & F.col("sugarsg").isNotNull())
    return bpq.join(attrs, "brandname", "left").select("month", "brandname", "quant", "price", "kids", "sugarsg")


def price_quantity_trend(panel: DataFrame) -> DataFrame:
    """Least-squares line of brand-month price on quantity: overall, adult and kids."""
    rows = brand_attributes(panel)
    seg = F.when(F.col("kids") == 0, F.lit("adult")).when(F.col("kids") == 1, F.lit("kids"))
    tagged = rows.withColumn("_seg", seg)
    # Each row feeds 'all' and its own segment: two grouping sets over one scan.
    fits = tagged.withColumn("segment", F.explode(F.array(F.lit("all"), F.col("_seg")))) \
        .where(F.col("segment").isNotNull()) \
        .groupBy("segment").agg(F.regr_slope("price", "quant").alias("slope"),
                                F.regr_intercept("price", "quant").alias("intercept"),
                                F.regr_count("price", "quant").alias("n"))
    return fits.where(F.col("n") > 0).select("segment", "slope", "intercept", "n")


def commodity_price_index(panel: DataFrame, pattern: str = "_price_us") -> DataFrame:
    """Every crop price series indexed to 100 in its first month with a value, long form."""
    series = matching_columns(panel, contains=pattern)
    monthly = panel.groupBy("month").agg(*[F.avg(c).alias(c) for c in series])
    long = unpivot(monthly, ["month"], series, "variable", "_v")
    return rebase_index(long, ["variable"], "month", "_v", name="value").select("month", "variable", "value")


def ingredient_composition(panel: DataFrame, suffix: str = "_g") -> DataFrame:
    """One recipe per brand in long form, its grain total, rank by total and a flag above 100 g."""
    variables = matching_columns(panel, ends_with=suffix)
    recipe = first_per_key(panel, ["brandname"], ["month", "store", "upc"], ["kids", *variables])
    total = sum_nulls_as_zero([g for g in GRAINS if g in variables])
    recipe = recipe.withColumn("total_inputs", total) \
        .withColumn("over_100", F.col("total_inputs") > 100) \
        .withColumn("total_rank", F.rank().over(Window.orderBy(F.desc("total_inputs"))))
    long = unpivot(recipe, ["brandname", "kids", "total_inputs", "over_100", "total_rank"], variables,
                   "variable", "value")
    return long.select("brandname", "kids", "total_inputs", "over_100",
                       F.col("total_rank").cast("int").alias("total_rank"), "variable", "value")


def manufacturer_wide_panel(panel: DataFrame, firms: list[str] | None = None) -> DataFrame:
    """One row per month; per manufacturer, summed servings and mean serving price as columns."""
    rows = panel.where(F.col("manufacturername").isNotNull())
    return pivot_prefixed(rows, ["month"], "manufacturername",
                          {"quant": F.sum("quant"), "price": F.avg("price")}, keys=firms)


def manufacturer_size_rank(panel: DataFrame) -> DataFrame:
    """Manufacturers by mean servings per store-UPC-month row, largest first."""
    rows = panel.where(F.col("quant").isNotNull() & F.col("manufacturername").isNotNull())
    means = rows.groupBy("manufacturername").agg(F.avg("quant").alias("quant"))
    w = Window.orderBy(F.desc_nulls_last("quant"), F.asc("manufacturername"))
    return means.withColumn("size_rank", F.row_number().over(w))


def revenue_rollup(panel: DataFrame) -> DataFrame:
    """Revenue subtotals by store, month and manufacturer, with store totals and a grand total."""
    rows = panel.where(F.col("tot_sales").isNotNull())
    agg = rows.rollup("store", "month", "manufacturername").agg(
        F.sum("tot_sales").alias("sales"), F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("store_month_manufacturer"))
             .when(F.col("_gid") == 1, F.lit("store_month"))
             .when(F.col("_gid") == 3, F.lit("store"))
             .otherwise(F.lit("total")))
    return agg.select(level.alias("level"), "store", "month", "manufacturername", "sales", "rows")


def brand_price_index(panel: DataFrame) -> DataFrame:
    """Each brand's mean serving price indexed to 100 in its earliest month."""
    bpq = brand_price_quantity(panel).select("month", "brandname", "price")
    return rebase_index(bpq, ["brandname"], "month", "price", name="index") \
        .select("month", "brandname", "price", "index")


def brand_price_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of serving price per brand, exact count.

    A mergeable quantile sketch per brand: rank error about n / accuracy,
    memory independent of n, and a brand with most of the rows is still
    summarised partially on every task.
    """
    rows = panel.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return rows.groupBy("brandname").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select("brandname", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def brand_store_reach(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct stores selling each brand each month (HyperLogLog++)."""
    rows = panel.where(F.col("quant") > 0)
    return rows.groupBy("month", "brandname").agg(F.approx_count_distinct("store", rsd).alias("stores"))


def panel_month_coverage(panel: DataFrame) -> DataFrame:
    """Active stores, brands, UPCs and rows of the panel each month."""
    return panel.groupBy("month").agg(
        F.count_distinct("store").alias("stores"), F.count_distinct("brandname").alias("brands"),
        F.count_distinct("upc").alias("upcs"), F.count(F.lit(1)).alias("rows"),
        F.count("tot_sales").alias("rows_with_sales"))


# ---- standardized measures and their densities ------------------------------

def standardized_measures(panel: DataFrame) -> DataFrame:
    """Z-scored serving price and servings, stacked with a label; NULL x gives NULL.

    The deviations and the values both read the same five columns, so that
    projection is kept (memory, then disk) and the current-row pick runs once.
    """
    narrow = panel.select("store", "month", "upc", "price", "quant").persist(StorageLevel.MEMORY_AND_DISK)
    z = standardize(narrow, ["price", "quant"], suffix="_z")
    return unpivot(z.select("store", "month", "upc", F.col("price_z").alias("price"),
                            F.col("quant_z").alias("quantity")),
                   ["store", "month", "upc"], ["price", "quantity"], "label", "value")


DENSITY_POINTS = 512
#: Bins in one bandwidth; values are moved by less than this part of it.
BINS_PER_BANDWIDTH = 20
#: Bins of one pass of the search for an order statistic.
SEARCH_BINS = 4096


def order_statistics(rows: DataFrame, ranks: dict[str, list[int]]) -> dict[tuple[str, int], float]:
    """The values (label, v) at some ranks from 0 of each label, exactly.

    Every pass counts the values of the bin that holds a rank in finer bins,
    until all of them are equal; a pass returns a few numbers a bin, and no
    values are collected or sorted.
    """
    spark = rows.sparkSession
    bounds = rows.groupBy("label").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    open_ranks = {(r["label"], rank): (r["lo"], r["hi"], 0) for r in bounds for rank in ranks[r["label"]]}
    found = {}
    while open_ranks:
        found |= {key: lo for key, (lo, hi, _) in open_ranks.items() if lo == hi}
        open_ranks = {key: span for key, span in open_ranks.items() if span[0] < span[1]}
        if not open_ranks:
            break
        spans = spark.createDataFrame([(*key, lo, hi) for key, (lo, hi, _) in open_ranks.items()], "label string, rank long, lo double, hi double")
        place = F.least(F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * SEARCH_BINS), F.lit(SEARCH_BINS - 1))
        inside = rows.join(F.broadcast(spans), "label").where("v between lo and hi")
        counts = inside.groupBy("label", "rank", place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        for r in sorted(counts.collect(), key=lambda r: r["bin"]):
            key = (r["label"], r["rank"])
            if key in open_ranks and len(open_ranks[key]) == 3:
                below = open_ranks[key][2] + r["n"]
                open_ranks[key] = (r["lo"], r["hi"], below - r["n"], True) if below > r["rank"] else (*open_ranks[key][:2], below)
        open_ranks = {key: span[:3] for key, span in open_ranks.items()}
    return found


def _bandwidths(rows: DataFrame) -> dict[str, tuple[int, float]]:
    """Number of values and kernel bandwidth of each label, from interpolated quartiles."""
    stats = {r["label"]: r for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd")).collect()}
    ranks = {label: sorted({k for q in (1, 3) for k in ((r["n"] - 1) * q // 4, min(r["n"] - 1, (r["n"] - 1) * q // 4 + 1))}) for label, r in stats.items()}
    values, out = order_statistics(rows, ranks), {}
    for label, r in stats.items():
        low, high = ((lambda k, part: values[label, k] + part / 4 * (values[label, min(r["n"] - 1, k + 1)] - values[label, k]))(*divmod((r["n"] - 1) * q, 4)) for q in (1, 3))
        spread = min(x for x in (r["sd"] or 0.0, (high - low) / 1.34, np.inf) if x > 0)
        out[label] = (r["n"], 0.9 * (spread if np.isfinite(spread) else 1.0) * r["n"] ** -0.2)
    return out


def kernel_density(values: DataFrame, label: str = "label", value: str = "value", points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density per label on a shared grid of equally spaced points.

    Bandwidth 0.9 * min(sd, IQR / 1.34) * n^(-1/5) per label (sample sd,
    interpolated quartiles).  Values are first reduced to the means of bins
    that are a small part of the bandwidth, so a far outlier makes no bin
    wider, and only bins that hold values count.
    """
    rows = values.where(F.col(value).isNotNull()).select(F.col(label).alias("label"), F.col(value).alias("v"))
    # Several passes read the narrow (label, value) rows; they are kept until the bins are stored.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    schema = "label string, x double, density double"
    ensure_checkpoint_dir(rows.sparkSession)
    try:
        bandwidths = _bandwidths(rows)
        if not bandwidths:
            return rows.sparkSession.createDataFrame([], schema)
        lo, hi = rows.agg(F.min("v"), F.max("v")).first()
        sizes = F.broadcast(rows.sparkSession.createDataFrame([(k, h) for k, (_, h) in bandwidths.items()], "label string, h double"))
        place = F.floor((F.col("v") - lo) / F.col("h") * BINS_PER_BANDWIDTH)
        binned = rows.join(sizes, "label").groupBy("label", place.alias("bin")).agg(F.count(F.lit(1)).alias("w"), F.avg("v").alias("c")).checkpoint()
    finally:
        rows.unpersist()

    def density(pdf: pd.DataFrame) -> pd.DataFrame:
        name = pdf["label"].iloc[0]
        n, h = bandwidths[name]
        pdf = pdf.sort_values("c")
        x, c, w = np.linspace(lo, hi, points), pdf["c"].to_numpy(float), pdf["w"].to_numpy(float)
        # Beyond nine bandwidths a kernel adds nothing.
        near = np.searchsorted(c, x - 9 * h), np.searchsorted(c, x + 9 * h)
        dens = [float((np.exp(-0.5 * ((at - c[a:b]) / h) ** 2) * w[a:b]).sum()) for at, a, b in zip(x, *near)]
        return pd.DataFrame({"label": name, "x": x, "density": np.array(dens) / (n * h * np.sqrt(2 * np.pi))})

    return binned.groupBy("label").applyInPandas(density, schema)


def price_quantity_density(panel: DataFrame) -> DataFrame:
    return kernel_density(standardized_measures(panel))


# ---- DuckDB statements of the same results, over the panel CTE ------------

def _share_sql(keys: str, measure: str, within: str) -> str:
    conds = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return f"""
SELECT {keys}, sales, CASE WHEN sum(sales) OVER (PARTITION BY {within}) = 0 THEN NULL
       ELSE sales / sum(sales) OVER (PARTITION BY {within}) END AS share
FROM (SELECT {keys}, sum({measure}) AS sales FROM panel
      WHERE {measure} IS NOT NULL AND {conds} GROUP BY {keys})
"""


MANUFACTURER_REVENUE_SHARE_SQL = over_panel(_share_sql("month, manufacturername", "tot_sales", "month"))
MANUFACTURER_VOLUME_SHARE_SQL = over_panel(_share_sql("month, manufacturername", "quant", "month"))
MANUFACTURER_SHARE_BY_SEGMENT_SQL = over_panel(_share_sql("kids, manufacturername", "tot_sales", "kids"))
SEGMENT_SHARE_BY_MONTH_SQL = over_panel(_share_sql("month, kids", "tot_sales", "month"))
MANUFACTURER_SHARE_BY_STORE_SQL = over_panel(_share_sql("store, manufacturername", "tot_sales", "store"))

MONTHLY_SALES_SQL = over_panel("""
SELECT month, sum(tot_sales) AS sales FROM panel WHERE tot_sales IS NOT NULL GROUP BY month
""")

HOLIDAY_SALES_SQL = over_panel("""
SELECT month, sales, hols FROM (
  SELECT month, sum(tot_sales) AS sales,
         sum(tot_sales) * max(greatest(christmas_mon, halloween_mon, thanksgiving_mon,
                                       newyear_mon, easter_mon, july4th_mon)) AS hols
  FROM panel WHERE tot_sales IS NOT NULL GROUP BY month)
WHERE hols IS NOT NULL AND hols <> 0
""")

BRAND_SEGMENTS_SQL = over_panel("SELECT brandname, avg(kids) AS kids_cereal FROM panel GROUP BY brandname")

BRAND_PRICE_QUANTITY_SQL = over_panel("""
SELECT month, brandname, sum(quant) AS quant, avg(price) AS price FROM panel
WHERE quant IS NOT NULL AND price IS NOT NULL GROUP BY month, brandname
""")

_BRAND_ATTRS_CTE = """
, bpq AS (
  SELECT month, brandname, sum(quant) AS quant, avg(price) AS price FROM panel
  WHERE quant IS NOT NULL AND price IS NOT NULL GROUP BY month, brandname
), attrs AS (
  SELECT brandname, arg_min(kids, (month, store, upc)) AS kids, arg_min(sugarsg, (month, store, upc)) AS sugarsg
  FROM panel WHERE kids IS NOT NULL AND sugarsg IS NOT NULL GROUP BY brandname
), battr AS (
  SELECT b.month, b.brandname, b.quant, b.price, a.kids, a.sugarsg FROM bpq b LEFT JOIN attrs a USING (brandname)
)
"""

BRAND_ATTRIBUTES_SQL = over_panel(_BRAND_ATTRS_CTE + "SELECT * FROM battr")

PRICE_QUANTITY_TREND_SQL = over_panel(_BRAND_ATTRS_CTE + """
SELECT segment, regr_slope(price, quant) AS slope, regr_intercept(price, quant) AS intercept,
       regr_count(price, quant) AS n
FROM (SELECT 'all' AS segment, * FROM battr
      UNION ALL SELECT CASE WHEN kids = 0 THEN 'adult' ELSE 'kids' END, * FROM battr WHERE kids IN (0, 1))
GROUP BY segment HAVING regr_count(price, quant) > 0
""")

COMMODITY_PRICE_INDEX_SQL = over_panel("""
, monthly AS (
  SELECT month, avg(corn_price_us) AS corn_price_us, avg(wheat_price_us) AS wheat_price_us,
         avg(rice_price_us) AS rice_price_us, avg(oat_price_us) AS oat_price_us,
         avg(barley_price_us) AS barley_price_us, avg(sugar_price_us) AS sugar_price_us
  FROM panel GROUP BY month
), long AS (
  SELECT month, variable, v FROM monthly UNPIVOT INCLUDE NULLS (v FOR variable IN (
    corn_price_us, wheat_price_us, rice_price_us, oat_price_us, barley_price_us, sugar_price_us))
), base AS (
  SELECT variable, arg_min(v, month) AS b FROM long WHERE v IS NOT NULL GROUP BY variable
)
SELECT month, variable, CASE WHEN b = 0 THEN NULL ELSE 100 * v / b END AS value
FROM long LEFT JOIN base USING (variable)
""")

INGREDIENT_COMPOSITION_SQL = over_panel("""
, recipe AS (
  SELECT brandname, arg_min_null(kids, (month, store, upc)) AS kids,
         arg_min_null(corn_g, (month, store, upc)) AS corn_g, arg_min_null(wheat_g, (month, store, upc)) AS wheat_g,
         arg_min_null(rice_g, (month, store, upc)) AS rice_g, arg_min_null(oat_g, (month, store, upc)) AS oat_g,
         arg_min_null(barley_g, (month, store, upc)) AS barley_g, arg_min_null(sugar_g, (month, store, upc)) AS sugar_g,
         arg_min_null(month, (month, store, upc)) AS m0
  FROM panel GROUP BY brandname
), totals AS (
  SELECT *, coalesce(corn_g, 0) + coalesce(wheat_g, 0) + coalesce(rice_g, 0) + coalesce(barley_g, 0)
            + coalesce(oat_g, 0) AS total_inputs FROM recipe
), ranked AS (
  SELECT *, total_inputs > 100 AS over_100, CAST(rank() OVER (ORDER BY total_inputs DESC) AS INTEGER) AS total_rank
  FROM totals
)
SELECT brandname, kids, total_inputs, over_100, total_rank, variable, value
FROM ranked UNPIVOT INCLUDE NULLS (value FOR variable IN (corn_g, wheat_g, rice_g, oat_g, barley_g, sugar_g))
""")

MANUFACTURER_SIZE_RANK_SQL = over_panel("""
SELECT manufacturername, quant, CAST(row_number() OVER (ORDER BY quant DESC, manufacturername) AS INTEGER) AS size_rank
FROM (SELECT manufacturername, avg(quant) AS quant FROM panel
      WHERE quant IS NOT NULL AND manufacturername IS NOT NULL GROUP BY manufacturername)
""")

REVENUE_SHARE_STACK_SQL = over_panel("""
, shares AS (""" + _share_sql("month, manufacturername", "tot_sales", "month") + """)
SELECT month, manufacturername, share,
       coalesce(sum(share) OVER (PARTITION BY month ORDER BY manufacturername
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower,
       sum(share) OVER (PARTITION BY month ORDER BY manufacturername
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upper
FROM shares
""")

REVENUE_ROLLUP_SQL = over_panel("""
SELECT CASE grouping(store, month, manufacturername) WHEN 0 THEN 'store_month_manufacturer'
            WHEN 1 THEN 'store_month' WHEN 3 THEN 'store' ELSE 'total' END AS level,
       store, month, manufacturername, sum(tot_sales) AS sales, count(*) AS rows
FROM panel WHERE tot_sales IS NOT NULL
GROUP BY ROLLUP (store, month, manufacturername)
""")

BRAND_PRICE_INDEX_SQL = over_panel("""
, bpq AS (
  SELECT month, brandname, avg(price) AS price FROM panel
  WHERE quant IS NOT NULL AND price IS NOT NULL GROUP BY month, brandname
), base AS (SELECT brandname, arg_min(price, month) AS b FROM bpq GROUP BY brandname)
SELECT month, brandname, price, CASE WHEN b = 0 THEN NULL ELSE 100 * price / b END AS index
FROM bpq JOIN base USING (brandname)
""")

PANEL_MONTH_COVERAGE_SQL = over_panel("""
SELECT month, count(DISTINCT store) AS stores, count(DISTINCT brandname) AS brands,
       count(DISTINCT upc) AS upcs, count(*) AS rows, count(tot_sales) AS rows_with_sales
FROM panel GROUP BY month
""")

STANDARDIZED_MEASURES_SQL = over_panel("""
, st AS (SELECT avg(price) AS mp, stddev_samp(price) AS sp, avg(quant) AS mq, stddev_samp(quant) AS sq FROM panel)
SELECT store, month, upc, 'price' AS label, CASE WHEN sp = 0 THEN NULL ELSE (price - mp) / sp END AS value
FROM panel, st
UNION ALL
SELECT store, month, upc, 'quantity', CASE WHEN sq = 0 THEN NULL ELSE (quant - mq) / sq END FROM panel, st
""")
