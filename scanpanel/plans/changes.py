"""How revenue and prices change: against last year, between deliveries, and for the category as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanpanel.functions.scalar import safe_div
from scanpanel.operators.tables import broadcast_if_small
from scanpanel.plans.panel import KEY, good_rows, normalize_labels, over_panel, pick_current, servings_panel

#: Months between a month and the one it is compared with.
YEAR = 12


def revenue_change_drivers(panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each brand's revenue change against the same month last year, split into four causes that add up to it.

    stores: revenue of stores that sold anything in only one of the months;
    assortment: in the other stores, revenue of products sold in only one;
    prices and volumes: for the rest, the change of one at the mean of the other.

    Every row counts once as this year's and once as last year's.  Both steps
    on single rows share one shuffle, by store and month.
    """
    rows = panel.where(F.col("tot_sales").isNotNull())
    values = F.struct(F.col("tot_sales").alias("s"), F.col("price").alias("p"), F.col("quant").alias("q"))
    sides = F.array(F.struct(F.col("month").alias("month"), values.alias("now"), F.lit(None).alias("then")),
                    F.struct((F.col("month") + YEAR).alias("month"), F.lit(None).alias("now"), values.alias("then")))
    sided = rows.select("store", "upc", F.inline(sides)).repartition("store", "month")
    pairs = sided.groupBy("store", "month", "upc").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    store = Window.partitionBy("store", "month")
    in_both = lambda w: (F.count("now").over(w) > 0) & (F.count("then").over(w) > 0)
    s0, s1 = (F.coalesce(F.col(f"{side}.s"), F.lit(0.0)) for side in ("then", "now"))
    same_store, same_product = F.col("_same_store"), F.col("now").isNotNull() & F.col("then").isNotNull()
    part = lambda rule, value: F.coalesce(F.sum(F.when(rule, value)), F.lit(0.0))
    half = lambda changes, weight: (F.col(f"now.{changes}") - F.col(f"then.{changes}")) * (F.col(f"now.{weight}") + F.col(f"then.{weight}")) / 2
    brands = catalog.select("upc", "brandname")
    brands = pairs.withColumn("_same_store", in_both(store)).join(broadcast_if_small(brands, bound=brands), "upc").groupBy("month", "brandname").agg(
        F.sum(s1 - s0).alias("change"),
        part(~same_store, s1 - s0).alias("stores"),
        part(same_store & ~same_product, s1 - s0).alias("assortment"),
        part(same_product, half("p", "q")).alias("prices"),
        part(same_product, half("q", "p")).alias("volumes"),
        F.count("now").alias("now"), F.count("then").alias("then"))
    month = Window.partitionBy("month")
    compared = brands.withColumn("_compared", (F.sum("now").over(month) > 0) & (F.sum("then").over(month) > 0)).where("_compared")
    return compared.select("month", "brandname", "change", "stores", "assortment", "prices", "volumes")


def sales_revision_history(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each month's revenue as known at the end of every calendar month that brought rows for it.

    The latest row of a key is its current one, so what was current at the end
    of a calendar month is the pick among the rows of the last month that
    brought any.  Each key then adds the difference to its previous version;
    running totals are taken over one row per month and calendar month.
    """
    good = normalize_labels(good_rows(scans, catalog)).where(F.col("month") > 0)
    narrow = good.select(*KEY, "brandname", "qty", "quant_mon", "price_mon", "loaded_at", F.trunc("loaded_at", "month").alias("known_in"))
    versions = pick_current(narrow, whole=False, keys=[*KEY, "known_in"])
    revenue = F.when(F.col("brandname").isNotNull(), F.col("quant_mon") * F.col("qty") * safe_div("price_mon", "qty"))
    key = Window.partitionBy(*KEY).orderBy("known_in")
    changes = versions.withColumn("_sales", revenue).select(
        "month", "known_in", "_sales", F.lag("_sales").over(key).alias("_before"), (F.row_number().over(key) == 1).alias("_new"))
    known = lambda name: F.col(name).isNotNull().cast("int")
    monthly = changes.groupBy("month", "known_in").agg(
        F.sum(F.coalesce("_sales", F.lit(0.0)) - F.coalesce("_before", F.lit(0.0))).alias("_change"),
        F.sum(known("_sales") - known("_before")).alias("_rows"),
        F.count_if("_new").alias("new_rows"), F.count_if(~F.col("_new")).alias("restated_rows"))
    so_far = Window.partitionBy("month").orderBy("known_in")
    last = Window.partitionBy("month").orderBy("known_in").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sales: Column = F.when(F.sum("_rows").over(so_far) > 0, F.sum("_change").over(so_far))
    return monthly.withColumn("sales", sales).select(
        "month", "known_in", "sales", "new_rows", "restated_rows", safe_div("sales", F.last("sales").over(last)).alias("final_share"))


def category_price_index(panel: DataFrame) -> DataFrame:
    """The category's price level in every month, 100 in the first one.

    Two months are compared over the products sold in both, weighted by their
    mean value shares; chaining every comparison over all months in between
    keeps the index free of drift while products come and go.  Only the table
    of months and products, whose size does not grow with stores, is paired.
    """
    rows = panel.where((F.col("quant") > 0) & F.col("tot_sales").isNotNull())
    sold = rows.groupBy("month", "upc").agg(F.sum("tot_sales").alias("v"), (F.sum("tot_sales") / F.sum("quant")).alias("p"))
    a, b = (sold.select("upc", *(F.col(c).alias(f"{c}_{side}") for c in ("month", "v", "p"))) for side in "ab")
    ratio = F.log(F.col("p_b") / F.col("p_a"))
    weighted = lambda v: F.sum(F.col(v) * ratio) / F.sum(v)
    steps = a.join(b, "upc").groupBy("month_a", "month_b").agg(((weighted("v_a") + weighted("v_b")) / 2).alias("step"))
    months = sold.groupBy("month").agg(F.count("*").alias("upcs"))
    start = months.agg(F.min("month").alias("month_a"))
    from_start = steps.join(F.broadcast(start), "month_a").select(F.col("month_b").alias("month_a"), F.col("step").alias("_to"))
    chained = steps.join(from_start, "month_a").groupBy(F.col("month_b").alias("month")).agg((100 * F.exp(F.avg(F.col("_to") + F.col("step")))).alias("index"))
    return months.join(chained, "month", "left").select("month", "index", "upcs")


REVENUE_CHANGE_DRIVERS_SQL = over_panel("""
, r AS (SELECT p.store, p.month, p.upc, c.brandname AS brand, p.tot_sales AS s, p.price AS p, p.quant AS q
        FROM panel p JOIN product_catalog c USING (upc) WHERE p.tot_sales IS NOT NULL),
t AS (SELECT DISTINCT month FROM r WHERE month - 12 IN (SELECT month FROM r)),
pairs AS (
  SELECT t.month, x.brand, x.store, x.s AS s1, x.p AS p1, x.q AS q1, y.s AS s0, y.p AS p0, y.q AS q0
  FROM t JOIN r x ON x.month = t.month LEFT JOIN r y ON y.month = t.month - 12 AND y.store = x.store AND y.upc = x.upc
  UNION ALL
  SELECT t.month, y.brand, y.store, NULL, NULL, NULL, y.s, y.p, y.q
  FROM t JOIN r y ON y.month = t.month - 12
  WHERE NOT EXISTS (SELECT 1 FROM r x WHERE x.month = t.month AND x.store = y.store AND x.upc = y.upc)
), marked AS (
  SELECT *, (month, store) IN (SELECT (month, store) FROM r) AND (month - 12, store) IN (SELECT (month, store) FROM r) AS same,
    coalesce(s1, 0) - coalesce(s0, 0) AS d, s0 IS NOT NULL AND s1 IS NOT NULL AS matched FROM pairs
)
SELECT month, brand AS brandname, sum(d) AS change,
  coalesce(sum(d) FILTER (NOT same), 0) AS stores, coalesce(sum(d) FILTER (same AND NOT matched), 0) AS assortment,
  coalesce(sum((p1 - p0) * (q0 + q1) / 2) FILTER (matched), 0) AS prices,
  coalesce(sum((q1 - q0) * (p0 + p1) / 2) FILTER (matched), 0) AS volumes
FROM marked GROUP BY month, brand
""")

SALES_REVISION_HISTORY_SQL = over_panel("""
, g AS (SELECT * FROM good WHERE month > 0),
ends AS (SELECT DISTINCT month, date_trunc('month', loaded_at)::DATE AS known_in FROM g),
known AS (
  SELECT e.known_in, g.*, rank() OVER (PARTITION BY e.known_in, g.store, g.month, g.upc
    ORDER BY g.loaded_at DESC, g.quant_mon DESC NULLS LAST, g.price_mon DESC NULLS LAST, g.brandname ASC NULLS FIRST) AS rk
  FROM ends e JOIN g ON g.month = e.month AND g.loaded_at < e.known_in + INTERVAL 1 MONTH
), picked AS (
  SELECT known_in, store, month, upc, min(brandname) AS b, min(qty) AS qty, min(quant_mon) AS q, min(price_mon) AS p
  FROM known WHERE rk = 1 GROUP BY ALL
), sales AS (
  SELECT month, known_in, sum(q * qty * (p / qty)) FILTER (b IS NOT NULL) AS sales FROM picked GROUP BY ALL
), loads AS (
  SELECT store, month, upc, date_trunc('month', loaded_at)::DATE AS known_in,
    min(date_trunc('month', min(loaded_at))::DATE) OVER (PARTITION BY store, month, upc) AS first_in
  FROM g GROUP BY store, month, upc, date_trunc('month', loaded_at)::DATE
), counted AS (
  SELECT month, known_in, count(*) FILTER (known_in = first_in) AS new_rows, count(*) FILTER (known_in > first_in) AS restated_rows
  FROM loads GROUP BY ALL
)
SELECT month, known_in, sales, new_rows, restated_rows,
  sales / nullif(last_value(sales) OVER (PARTITION BY month ORDER BY known_in ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS final_share
FROM sales JOIN counted USING (month, known_in)
""")

CATEGORY_PRICE_INDEX_SQL = over_panel("""
, sold AS (SELECT month, upc, sum(tot_sales) AS v, sum(tot_sales) / sum(quant) AS p FROM panel
           WHERE quant > 0 AND tot_sales IS NOT NULL GROUP BY month, upc),
common AS (
  SELECT a.month AS f, b.month AS t, ln(b.p / a.p) AS r,
    a.v / sum(a.v) OVER w AS wa, b.v / sum(b.v) OVER w AS wb
  FROM sold a JOIN sold b USING (upc) WINDOW w AS (PARTITION BY a.month, b.month)
), steps AS (SELECT f, t, sum((wa + wb) / 2 * r) AS step FROM common GROUP BY f, t)
SELECT m.month, (SELECT 100 * exp(avg(x.step + y.step)) FROM steps x JOIN steps y ON y.f = x.t
                 WHERE x.f = (SELECT min(month) FROM sold) AND y.t = m.month) AS index, m.upcs
FROM (SELECT month, count(*) AS upcs FROM sold GROUP BY month) m
""")
