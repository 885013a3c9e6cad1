"""From raw scan deliveries to the current panel and the servings panel.

Validation rules, tested in this order (the first failure is the reason):

    missing_key        store, month, upc or loaded_at is NULL
    unknown_upc        upc is not in the product catalogue
    negative_quantity  quant_mon < 0
    bad_pack_size      qty <= 0
    bad_price          price_mon <= 0   (NaN is read as NULL, which passes)

Among the good rows of one (store, month, upc) the current row is the one
with the latest loaded_at; ties go to the larger quant_mon (NULL lowest),
then the larger price_mon (NULL lowest), then the smaller trimmed brandname
(NULL first).  Rows that tie on all of these are copies of one record
delivered more than once.  A stored panel keeps one whole row of them: the one
with fewest missing values, then the smallest by its columns in order, so the
result never depends on row order.  Studies that read a few columns take each
column's smallest non-NULL value among the copies instead, which lets them
scan only those columns.

Scale: the current-row pick is one shuffle on the fine (store, month, upc)
key, which no skew can concentrate.  Rows are dealt out before they are
sorted: scan files are compact, so sorting a whole file split in one task
would spill, while the parts after the shuffle are small.  The copy merge
reuses the same partitioning and sort order.  The catalogue is broadcast
only after a bounded row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.functions.scalar import safe_div, trim_label
from scanpanel.operators.tables import broadcast_if_small
from scanpanel.sources.scans import SCAN_SCHEMA

KEY = ["store", "month", "upc"]
REASONS = ["missing_key", "unknown_upc", "negative_quantity", "bad_pack_size", "bad_price"]
PANEL_COLUMNS = ["store", "month", "upc", "brandname", "manufacturername", "kids", "quant", "price", "tot_sales"]
PANEL_CSV_SCHEMA = T.StructType([
    T.StructField("store", T.LongType()), T.StructField("month", T.IntegerType()),
    T.StructField("upc", T.StringType()), T.StructField("brandname", T.StringType()),
    T.StructField("manufacturername", T.StringType()), T.StructField("kids", T.IntegerType()),
    T.StructField("quant", T.DoubleType()), T.StructField("price", T.DoubleType()),
    T.StructField("tot_sales", T.DoubleType()),
])
CURRENT_COLUMNS = ["store", "month", "upc", "brandname", "manufacturername", "kids", "qty", "quant_mon",
                   "price_mon", "loaded_at"]


def with_reason(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scan rows with ``reason``: the first rule a row breaks, NULL for a good row."""
    upcs = catalog.select("upc").where(F.col("upc").isNotNull())
    known = broadcast_if_small(upcs.distinct().withColumn("_known", F.lit(True)), bound=upcs)
    joined = scans.join(known, "upc", "left")
    reason = (
        F.when(F.col("store").isNull() | F.col("month").isNull() | F.col("upc").isNull()
               | F.col("loaded_at").isNull(), F.lit("missing_key"))
        .when(F.col("_known").isNull(), F.lit("unknown_upc"))
        .when(F.col("quant_mon") < 0, F.lit("negative_quantity"))
        .when(F.col("qty") <= 0, F.lit("bad_pack_size"))
        .when(F.col("price_mon") <= 0, F.lit("bad_price"))
    )
    return joined.withColumn("reason", reason).drop("_known").select(*scans.columns, "reason")


def quarantine_rows(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every failing source row (repeats included) with the first rule it breaks."""
    return with_reason(scans, catalog).where(F.col("reason").isNotNull()) \
        .select("store", "month", "upc", "loaded_at", "reason")


def good_rows(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_reason(scans, catalog).where(F.col("reason").isNull()).drop("reason")


def normalize_labels(df: DataFrame) -> DataFrame:
    """Trim brand and firm names; an empty name becomes NULL.  Case and inner spaces are kept."""
    return df.withColumn("brandname", trim_label("brandname")) \
        .withColumn("manufacturername", trim_label("manufacturername"))


def current_order() -> list:
    """Sort order whose first rank holds the current row (and its copies) among rows of one key."""
    return [
        F.col("loaded_at").desc(),
        F.col("quant_mon").desc_nulls_last(),
        F.col("price_mon").desc_nulls_last(),
        F.col("brandname").asc_nulls_first(),
    ]


def pick_current(rows: DataFrame, whole: bool = True, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per (store, month, upc), or other keys: the current one, by the rules above.

    ``rows`` must already be good rows with normalised labels.  Without
    ``whole``, copies of the current row are merged column by column.
    """
    return _top_row(rows.repartition(*keys), whole, keys)


def pick_current_by_month(rows: DataFrame) -> DataFrame:
    """The rows of pick_current in ranges of months, ready to be written by month without another shuffle."""
    keys = ["month", "store", "upc"]
    return _top_row(rows.repartitionByRange(*keys), True, keys)


def _top_row(rows: DataFrame, whole: bool, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*current_order())
    top = rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
    others = [c for c in rows.columns if c not in keys]
    if not whole:
        return top.groupBy(*keys).agg(*[F.min(c).alias(c) for c in others]).select(*rows.columns)
    missing = reduce(Column.__add__, (F.col(c).isNull().cast("int") for c in others), F.lit(0))
    best = top.groupBy(*keys).agg(F.min(F.struct(missing.alias("_missing"), *others)).alias("_row"))
    return best.select(*keys, "_row.*").select(*rows.columns)


def current_panel(scans: DataFrame, catalog: DataFrame, whole: bool = True) -> DataFrame:
    """The current panel: every source column of each key's current row."""
    return pick_current(normalize_labels(good_rows(scans, catalog)), whole)


def servings_panel(current: DataFrame) -> DataFrame:
    """The analysis panel: months > 0 with a brand, quantities in servings.

    quant = packs x servings per pack, price = pack price / servings per pack,
    tot_sales = quant x price.  NULLs propagate; every other column is kept.
    """
    return (current.where((F.col("month") > 0) & F.col("brandname").isNotNull())
            .withColumn("quant", F.col("quant_mon") * F.col("qty"))
            .withColumn("price", safe_div(F.col("price_mon"), F.col("qty")))
            .withColumn("tot_sales", F.col("quant") * F.col("price")))


def panel_from_scans(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    return servings_panel(current_panel(scans, catalog, whole=False))


def _merged_columns_sql() -> str:
    return ", ".join(f"min({c}) AS {c}" for c in SCAN_SCHEMA.names if c not in KEY)


# Studies merge copies of one record column by column, as pick_current does without whole.
_MERGED_COLUMNS_SQL = _merged_columns_sql()

# DuckDB text of the current panel, for checking the Spark plans.  It expects
# views cereal_scans and product_catalog and defines CTEs scans, good,
# current_rows and panel for the statement that follows.
PANEL_CTE_SQL = """
WITH scans AS (
  SELECT * REPLACE (
    CASE WHEN isnan(qty) THEN NULL ELSE qty END AS qty,
    CASE WHEN isnan(quant_mon) THEN NULL ELSE quant_mon END AS quant_mon,
    CASE WHEN isnan(price_mon) THEN NULL ELSE price_mon END AS price_mon,
    CASE WHEN isnan(age9) THEN NULL ELSE age9 END AS age9)
  FROM cereal_scans
), good AS (
  SELECT s.* REPLACE (
    nullif(trim(s.brandname, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '') AS brandname,
    nullif(trim(s.manufacturername, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '') AS manufacturername)
  FROM scans s
  WHERE s.store IS NOT NULL AND s.month IS NOT NULL AND s.upc IS NOT NULL AND s.loaded_at IS NOT NULL
    AND s.upc IN (SELECT upc FROM product_catalog WHERE upc IS NOT NULL)
    AND NOT coalesce(s.quant_mon < 0, false)
    AND NOT coalesce(s.qty <= 0, false)
    AND NOT coalesce(s.price_mon <= 0, false)
), top_rows AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY store, month, upc
      ORDER BY loaded_at DESC, quant_mon DESC NULLS LAST, price_mon DESC NULLS LAST,
               brandname ASC NULLS FIRST) AS rk
    FROM good) WHERE rk = 1
), current_rows AS (
  SELECT store, month, upc, """ + _MERGED_COLUMNS_SQL + """
  FROM top_rows GROUP BY store, month, upc
), panel AS (
  SELECT *, quant_mon * qty AS quant, price_mon / qty AS price,
         quant_mon * qty * (price_mon / qty) AS tot_sales
  FROM current_rows WHERE month > 0 AND brandname IS NOT NULL
)
"""

def over_panel(body: str) -> str:
    """A full DuckDB statement: the panel CTEs, then body (a SELECT, or more CTEs starting with a comma)."""
    return PANEL_CTE_SQL + body


def _whole_row_order_sql() -> str:
    others = [c for c in SCAN_SCHEMA.names if c not in KEY]
    return " + ".join(f"({c} IS NULL)::INTEGER" for c in others) + ", " + ", ".join(f"{c} NULLS FIRST" for c in others)


LOAD_SCAN_PANEL_SQL = PANEL_CTE_SQL + f"""
SELECT store, month, upc, brandname, manufacturername, kids, qty, quant_mon, price_mon, loaded_at
FROM top_rows
QUALIFY row_number() OVER (PARTITION BY store, month, upc ORDER BY {_whole_row_order_sql()}) = 1
"""

PREPARE_SERVINGS_PANEL_SQL = PANEL_CTE_SQL + """
SELECT store, month, upc, brandname, manufacturername, kids, quant, price, tot_sales FROM panel
"""

SCAN_QUARANTINE_SQL = """
SELECT s.store, s.month, s.upc, s.loaded_at,
  CASE WHEN s.store IS NULL OR s.month IS NULL OR s.upc IS NULL OR s.loaded_at IS NULL THEN 'missing_key'
       WHEN s.upc NOT IN (SELECT upc FROM product_catalog WHERE upc IS NOT NULL) THEN 'unknown_upc'
       WHEN s.quant_mon < 0 THEN 'negative_quantity'
       WHEN s.qty <= 0 THEN 'bad_pack_size'
       WHEN s.price_mon <= 0 AND NOT isnan(s.price_mon) THEN 'bad_price'
  END AS reason
FROM cereal_scans s
WHERE (s.store IS NULL OR s.month IS NULL OR s.upc IS NULL OR s.loaded_at IS NULL
       OR s.upc NOT IN (SELECT upc FROM product_catalog WHERE upc IS NOT NULL)
       OR s.quant_mon < 0 OR s.qty <= 0 OR (s.price_mon <= 0 AND NOT isnan(s.price_mon)))
"""
