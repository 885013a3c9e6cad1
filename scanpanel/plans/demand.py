"""Logit demand with instrumented price, and the price elasticities it implies.

The path (Berry's logit share inversion with a cost-shifter first stage):

1. ``instrument_table``: adult brand-months pooled over stores; mean serving
   price and the means of six cost shifters.
2. ``first_stage``: OLS of price on the cost shifters; the fitted price
   ``price_hat`` is the instrumented price.
3. ``outside_share`` and ``brand_shares``: the outside good's share of each
   month and each adult brand's share of adult servings.
4. ``logit_utility``: shares rescaled to the whole market and
   diff_share = ln s - ln s0.
5. ``demand_table`` and ``logit_demand``: OLS of diff_share on process flags
   and price_hat; alpha = -coefficient of price_hat.
6. ``price_elasticities``: own = -alpha (1 - s) p, cross = alpha s p.

Every stage reduces the panel by brand-month (a shuffle on month and brand)
before anything else; the two fits reduce their inputs to moment summaries,
and only the fitted coefficients travel back as constants.  With ``by``
market columns (a pricing zone) every stage keeps the markets apart and
both fits run per market in one grouped stage over per-market moment
summaries; the coefficients come back as a small table joined to the
rows, one row per market.

The first stage omits the second stage's controls and the second-stage
errors are plain OLS errors, not corrected for the generated regressor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanpanel.functions.scalar import null_if_any, safe_div, safe_log, sum_of
from scanpanel.operators import ols
from scanpanel.operators.moments import all_present
from scanpanel.operators.tables import attach_scalar, share_of_total
from scanpanel.sources.scans import PROCESS_FLAGS
from scanpanel.plans.panel import over_panel

INGREDIENT_COSTS = [f"{c}_g_price" for c in ["corn", "wheat", "rice", "oat", "barley", "sugar"]]
INSTRUMENTS = ["ingred_g_price", "retailprofperquant_mon", "distance_gasoline", "electricityprice_midwest",
               "advertising_chi", "foldingpaperboard_ppi"]
DRAFT_INSTRUMENTS = ["ingred_g_price", "retailmargin_mon", "distance_gasoline", "electricityprice_midwest",
                     "advertising_chi", "brands_factory"]
DEMAND_REGRESSORS = [*PROCESS_FLAGS, "price_hat"]



def adult_rows(panel: DataFrame, segment: int = 0) -> DataFrame:
    return panel.where(F.col("kids") == segment)


def with_ingredient_cost(df: DataFrame) -> DataFrame:
    """ingred_g_price: total ingredient cost per 100 g, NULL if any part is NULL."""
    return df.withColumn("ingred_g_price", sum_of(INGREDIENT_COSTS))


def brand_month_summary(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Everything the demand path needs from the panel, in one aggregate.

    One row per (month, brandname, kids): servings sum and count, the mean
    price and cost instruments, the age9 sum and count, and the process
    flags of the group's first row by (store, upc).  Its size is months x
    brands x segments whatever the number of stores and rows, so the later
    stages and fits run on it instead of rescanning the panel.  ``by`` names
    market columns (a pricing zone, say) that split it into separate markets.
    """
    rows = with_ingredient_cost(panel)
    first = F.min(F.struct(F.col("store").alias("_s"), F.col("upc").alias("_u"),
                           *[F.col(f).alias(f) for f in PROCESS_FLAGS])).alias("_first")
    return rows.groupBy(*by, "month", "brandname", "kids").agg(
        F.sum("quant").alias("q_sum"), F.count("quant").alias("q_n"),
        F.avg("price").alias("price_mon"), *[F.avg(c).alias(c) for c in INSTRUMENTS],
        F.sum("age9").alias("age_sum"), F.count("age9").alias("age_n"), first)


def instrument_table(summary: DataFrame, segment: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """Segment brand-months: mean serving price and the means of the six cost instruments."""
    return summary.where(F.col("kids") == segment).select(*by, "month", "brandname", "price_mon", *INSTRUMENTS)


def first_stage_model(instruments: DataFrame) -> ols.OlsFit:
    return ols.fit(instruments, "price_mon", INSTRUMENTS)


def first_stage_price(instruments: DataFrame, model: ols.OlsFit | None = None) -> DataFrame:
    """Fitted price beside the observed price for every instrument-table row."""
    model = model or first_stage_model(instruments)
    hat = null_if_any(INSTRUMENTS, model.predictor())
    return instruments.select("month", "brandname", "price_mon", hat.alias("price_hat")) \
        .withColumn("residual", F.col("price_mon") - F.col("price_hat"))


def grouped_first_stage_price(instruments: DataFrame, by: Sequence[str]) -> DataFrame:
    """First stage fitted separately in every market of ``by``, all markets at once.

    The coefficients of each market's fit are joined back to its rows; a row
    missing any instrument, or in a market without a fit, gets a NULL price_hat.
    """
    coefficients = ols.grouped_fit(instruments, "price_mon", INSTRUMENTS, by)
    hat = ols.grouped_prediction(instruments, coefficients, INSTRUMENTS, by, "price_hat")
    return hat.select(*by, "month", "brandname", "price_mon",
                      null_if_any(INSTRUMENTS, F.col("price_hat")).alias("price_hat")) \
        .withColumn("residual", F.col("price_mon") - F.col("price_hat"))


def first_stage_summary(spark: SparkSession, instruments: DataFrame) -> DataFrame:
    return ols.summary_frame(spark, first_stage_model(instruments))


def first_stage_standardized(panel: DataFrame, segment: int = 0) -> DataFrame:
    """Draft first stage on z-scored store-level adult rows.

    Price and the six draft instruments are z-scored over the segment's
    non-null values, then z-price is regressed on the z-instruments over the
    complete rows.  Returns one row per row used in the fit.  The fit needs
    one or two aggregate passes over the rows and the output one more, so
    the narrow projection of segment rows is kept (memory, then disk) and
    the current-row pick behind it runs once.
    """
    rows = with_ingredient_cost(adult_rows(panel, segment)) \
        .select("store", "month", "upc", "brandname", "price", *DRAFT_INSTRUMENTS) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    fit = ols.standardized_fit(rows, "price", DRAFT_INSTRUMENTS)
    used = rows.where(all_present(["price", *fit.live]))
    return used.select("store", "month", "upc", "brandname", fit.z("price").alias("z_price"),
                       fit.predictor().alias("price_hat"))


def outside_share(summary: DataFrame, segment: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """Outside-good share per month: (1 - mean age9) - segment servings / all servings.

    The age9 mean is one number over all panel rows (of the market, with
    ``by``).  The value may be 0 or negative; it is not clipped.
    """
    mean_age = (F.sum("age_sum") / F.sum("age_n")).alias("_m")
    monthly = summary.groupBy(*by, "month").agg(
        F.coalesce(F.sum(F.when(F.col("kids") == segment, F.col("q_sum"))), F.lit(0.0)).alias("_adult"),
        F.sum("q_sum").alias("_all"))
    if by:
        # One row per market: a table of the size of the market list.
        with_m = monthly.join(summary.groupBy(*by).agg(mean_age), list(by), "left")
    else:
        with_m = attach_scalar(monthly, summary.agg(mean_age))
    return with_m.select(
        *by, "month",
        ((F.lit(1.0) - F.col("_m")) - safe_div(F.col("_adult"), F.col("_all"))).alias("out_good_share"))


def brand_shares(summary: DataFrame, segment: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """Each brand's share of the segment's servings in each month."""
    sums = summary.where((F.col("kids") == segment) & (F.col("q_n") > 0)) \
        .select(*by, "month", "brandname", "q_sum")
    return share_of_total(sums, "q_sum", [*by, "month"], "market_share") \
        .select(*by, "month", "brandname", "market_share")


def logit_utility(summary: DataFrame, segment: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """Shares rescaled to the whole market and the logit mean utility against the outside good."""
    shares = brand_shares(summary, segment, by).join(outside_share(summary, segment, by), [*by, "month"], "left")
    s = F.col("market_share") * (F.lit(1.0) - F.col("out_good_share"))
    return shares.select(
        *by, "month", "brandname", s.alias("market_share"), "out_good_share",
        safe_log(s).alias("ln_s"), safe_log("out_good_share").alias("ln_s0")) \
        .withColumn("diff_share", F.col("ln_s") - F.col("ln_s0"))


def process_flags(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Process flags of each brand-month, from its first panel row by (store, upc)."""
    first = summary.groupBy(*by, "month", "brandname").agg(F.min("_first").alias("_first"))
    return first.select(*by, "month", "brandname", *[F.col("_first")[f].alias(f) for f in PROCESS_FLAGS])


def demand_table(summary: DataFrame, segment: int = 0, first_stage: DataFrame | None = None,
                 by: Sequence[str] = ()) -> DataFrame:
    """One regression row per segment brand-month: flags, utility, fitted and observed price."""
    utility = logit_utility(summary, segment, by)
    if first_stage is not None:
        stage1 = first_stage
    elif by:
        stage1 = grouped_first_stage_price(instrument_table(summary, segment, by), by)
    else:
        stage1 = first_stage_price(instrument_table(summary, segment))
    keys = [*by, "month", "brandname"]
    return (utility.join(process_flags(summary, by), keys, "left")
            .join(stage1.select(*keys, "price_hat", "price_mon"), keys, "left")
            .select(*keys, *PROCESS_FLAGS, "market_share", "diff_share", "price_hat", "price_mon"))


def logit_demand_model(table: DataFrame) -> ols.OlsFit:
    return ols.fit(table, "diff_share", DEMAND_REGRESSORS)


def logit_demand(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Second-stage coefficients, then alpha = -coefficient of price_hat."""
    model = logit_demand_model(table)
    rows = [(t, model.estimate[t], model.std_error[t], model.t_value(t), int(model.n)) for t in model.terms]
    price = model.estimate.get("price_hat")
    rows.append(("alpha", -price if price is not None else None, None, None, int(model.n)))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, n bigint")


def alpha_of(model: ols.OlsFit) -> float | None:
    price = model.estimate.get("price_hat")
    return -price if price is not None else None


def price_elasticities(table: DataFrame, alpha: float | None) -> DataFrame:
    """Own and cross price elasticity of every brand-month; p is the observed mean price."""
    a = F.lit(alpha).cast("double")
    s, p = F.col("market_share"), F.col("price_mon")
    return table.select("month", "brandname", "market_share", "price_mon",
                        (-a * (F.lit(1.0) - s) * p).alias("own_price_elast"),
                        (a * s * p).alias("cross_price_elast"))


def elasticity_summary(elasticities: DataFrame) -> DataFrame:
    """Per-brand means of both elasticities and share, with the own-to-cross ratio."""
    means = elasticities.groupBy("brandname").agg(
        F.avg("own_price_elast").alias("mean_own"), F.avg("cross_price_elast").alias("mean_cross"),
        F.avg("market_share").alias("mean_share"))
    return means.withColumn("own_cross_ratio", safe_div(-F.col("mean_own"), F.col("mean_cross")))


def elasticities_by_market(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Second stage fitted per market, then each market's brand elasticities, summarised per brand.

    One row per (market, brandname): the market's alpha and rows in its
    fit, and the brand's mean own and cross elasticities, mean share and
    own-to-cross ratio over its months.  The fits run in one grouped
    Python stage over per-market moment summaries.
    """
    coefficients = ols.grouped_fit(table, "diff_share", DEMAND_REGRESSORS, by)
    alpha = coefficients.where(F.col("term") == "price_hat") \
        .select(*by, (-F.col("estimate")).alias("alpha"), F.col("n").alias("fit_rows"))
    a, s, p = F.col("alpha"), F.col("market_share"), F.col("price_mon")
    # alpha has one row per market; AQE broadcasts it once its size is known.
    rows = table.join(alpha, list(by), "left").select(
        *by, "brandname", "alpha", "fit_rows", "market_share",
        (-a * (F.lit(1.0) - s) * p).alias("own_price_elast"), (a * s * p).alias("cross_price_elast"))
    means = rows.groupBy(*by, "brandname").agg(
        # One alpha and fit size per market: max just carries it through.
        F.max("alpha").alias("alpha"), F.max("fit_rows").alias("fit_rows"),
        F.avg("own_price_elast").alias("mean_own"), F.avg("cross_price_elast").alias("mean_cross"),
        F.avg("market_share").alias("mean_share"), F.count("own_price_elast").alias("months"))
    return means.select(*by, "brandname", "alpha", "fit_rows", "mean_own", "mean_cross", "mean_share",
                        safe_div(-F.col("mean_own"), F.col("mean_cross")).alias("own_cross_ratio"), "months")


def elasticity_rankings(summary: DataFrame) -> DataFrame:
    """Rank brands by own (largest first), cross (smallest first) and ratio (largest first).

    The input has one row per brand, so the unpartitioned ranking windows
    see a table whose size is the number of brands.
    """
    def rank(order):
        return F.row_number().over(Window.orderBy(order, F.asc("brandname")))
    return summary.select(
        "brandname",
        rank(F.desc_nulls_last("mean_own")).alias("own_rank"),
        rank(F.asc_nulls_last("mean_cross")).alias("cross_rank"),
        rank(F.desc_nulls_last("own_cross_ratio")).alias("ratio_rank"))


def linear_share_demand(spark: SparkSession, panel: DataFrame, summary: DataFrame, segment: int = 0) -> DataFrame:
    """Draft variant: z-scored share on z-scored flags and the averaged draft fitted price.

    Constant regressors (no spread after z-scoring) and later collinear ones
    get NULL estimates.  The price estimate is reported as is, not negated.
    """
    draft = first_stage_standardized(panel, segment).groupBy("month", "brandname") \
        .agg(F.avg("price_hat").alias("price_hat"))
    rows = brand_shares(summary, segment).join(process_flags(summary), ["month", "brandname"], "left") \
        .join(draft, ["month", "brandname"], "left")
    fit = ols.standardized_fit(rows, "market_share", DEMAND_REGRESSORS)
    out = [(t, fit.model.estimate.get(t), int(fit.model.n)) for t in [ols.INTERCEPT, *DEMAND_REGRESSORS]]
    return spark.createDataFrame(out, "term string, estimate double, n bigint")


# ---- DuckDB statements, over the panel CTE ----------------------------------

INSTRUMENT_TABLE_SQL = over_panel("""
SELECT month, brandname, avg(price) AS price_mon,
       avg(corn_g_price + wheat_g_price + rice_g_price + oat_g_price + barley_g_price + sugar_g_price) AS ingred_g_price,
       avg(retailprofperquant_mon) AS retailprofperquant_mon, avg(distance_gasoline) AS distance_gasoline,
       avg(electricityprice_midwest) AS electricityprice_midwest, avg(advertising_chi) AS advertising_chi,
       avg(foldingpaperboard_ppi) AS foldingpaperboard_ppi
FROM panel WHERE kids = 0 GROUP BY month, brandname
""")

OUTSIDE_SHARE_SQL = over_panel("""
, m AS (SELECT avg(age9) AS m FROM panel)
SELECT month, (1 - m) - CASE WHEN sum(quant) = 0 THEN NULL
                             ELSE coalesce(sum(CASE WHEN kids = 0 THEN quant END), 0) / sum(quant) END AS out_good_share
FROM panel, m GROUP BY month, m
""")

BRAND_SHARES_SQL = over_panel("""
, q AS (SELECT month, brandname, sum(quant) AS q FROM panel WHERE kids = 0 AND quant IS NOT NULL GROUP BY ALL)
SELECT month, brandname, CASE WHEN sum(q) OVER (PARTITION BY month) = 0 THEN NULL
                              ELSE q / sum(q) OVER (PARTITION BY month) END AS market_share FROM q
""")

LOGIT_UTILITY_SQL = over_panel("""
, m AS (SELECT avg(age9) AS m FROM panel)
, outside AS (
  SELECT month, (1 - m) - CASE WHEN sum(quant) = 0 THEN NULL
                               ELSE coalesce(sum(CASE WHEN kids = 0 THEN quant END), 0) / sum(quant) END AS s0
  FROM panel, m GROUP BY month, m)
, q AS (SELECT month, brandname, sum(quant) AS q FROM panel WHERE kids = 0 AND quant IS NOT NULL GROUP BY ALL)
, sh AS (SELECT month, brandname, CASE WHEN sum(q) OVER (PARTITION BY month) = 0 THEN NULL
                                       ELSE q / sum(q) OVER (PARTITION BY month) END AS ms FROM q)
, u AS (SELECT sh.month, brandname, ms * (1 - s0) AS s, s0 FROM sh LEFT JOIN outside USING (month))
SELECT month, brandname, s AS market_share, s0 AS out_good_share,
       CASE WHEN s > 0 THEN ln(s) END AS ln_s, CASE WHEN s0 > 0 THEN ln(s0) END AS ln_s0,
       CASE WHEN s > 0 THEN ln(s) END - CASE WHEN s0 > 0 THEN ln(s0) END AS diff_share
FROM u
""")
