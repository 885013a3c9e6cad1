"""Screening of price series for spikes, level shifts and temporary changes.

``brand_price_series`` orders each brand's brand-month mean serving price by
month, indexed by position so missing months close up.  ``outlier_events``
runs the detector of ``operators.tso`` on every series at once: one shuffle
on the series key, then one grouped Python task per series holding only
that series (one row per month), never panel rows.

The same screen runs on finer series: ``store_brand_price_series`` gives
every (store, brand) its own monthly series, so a promotion in one store
can be told from a price move of the brand everywhere.  A series has at
most one row per month, so no key (however many rows its brand holds in
the panel) makes a large group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanpanel.operators.arma import fit
from scanpanel.operators.frames import spread_groups, typed_frame
from scanpanel.operators.tso import TC_DELTA, autoregressive, detect, moving_average
from scanpanel.plans.panel import over_panel

EVENT_COLUMNS = "month int, position int, type string, effect double, tstat double"
EVENT_SCHEMA = "brandname string, " + EVENT_COLUMNS
BRAND = ("brandname",)


def brand_price_series(brand_month: DataFrame, keys: Sequence[str] = BRAND) -> DataFrame:
    """(keys..., position, month, price): position 1 is the series' earliest month.

    Rows are spread over the shuffle partitions by series, so the detector
    that follows runs on all of them in parallel.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    return spread_groups(brand_month, keys) \
        .select(*keys, F.row_number().over(w).alias("position"), "month", "price")


def store_brand_month_prices(panel: DataFrame) -> DataFrame:
    """Sum and count of serving prices per (store, brand, month), over rows with servings and price.

    Both the store series and the brand series are unweighted means over
    panel rows, so both follow from this one reduction of the panel.
    """
    rows = panel.where(F.col("quant").isNotNull() & F.col("price").isNotNull())
    return rows.groupBy("store", "brandname", "month").agg(
        F.sum("price").alias("p_sum"), F.count("price").alias("p_n"))


def store_brand_price_series(monthly: DataFrame) -> DataFrame:
    """Monthly mean serving price series of each (store, brand)."""
    prices = monthly.select("store", "brandname", "month", (F.col("p_sum") / F.col("p_n")).alias("price"))
    return brand_price_series(prices, ("store", "brandname"))


def pooled_brand_price_series(monthly: DataFrame) -> DataFrame:
    """Monthly mean serving price series of each brand over all its stores' rows."""
    pooled = monthly.groupBy("brandname", "month").agg((F.sum("p_sum") / F.sum("p_n")).alias("price"))
    return brand_price_series(pooled)


def outlier_events(series: DataFrame, delta: float = TC_DELTA, min_length: int = 12,
                   keys: Sequence[str] = BRAND, choose: Callable = moving_average) -> DataFrame:
    """AO, LS and TC events of every series: (keys..., month, position, type, effect, tstat)."""
    keys = list(keys)
    key_types = {f.name: f.dataType.simpleString() for f in series.schema.fields}
    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + ", " + EVENT_COLUMNS

    def screen(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        events = detect(pdf["price"].to_numpy(float), delta=delta, min_length=min_length, choose=choose)
        months = pdf["month"].to_numpy()
        positions = pdf["position"].to_numpy()
        key = {k: pdf[k].iloc[0] for k in keys}
        return typed_frame([{**key, "month": int(months[e.position]),
                             "position": int(positions[e.position]), "type": e.kind,
                             "effect": e.effect, "tstat": e.tstat} for e in events], schema)

    present = F.col("price").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return series.where(present).groupBy(*keys).applyInPandas(screen, schema)


MODEL_SCHEMA = "brandname string, n bigint, d int, p int, q int, bic double, next_price double"


def price_series_models(series: DataFrame) -> DataFrame:
    """The time-series model of every brand's price and its forecast for the next month.

    d differences make the series move around a constant level; p
    autoregressive and q moving-average terms are chosen by the Bayesian
    information criterion over exact likelihoods.  A series that is constant
    by then has no criterion and goes on as it did.
    """

    def chosen(pdf: pd.DataFrame) -> pd.DataFrame:
        prices = pdf.sort_values("position")["price"].to_numpy(float)
        model = fit(prices)
        return typed_frame([{"brandname": pdf["brandname"].iloc[0], "n": len(prices), "d": model.d, "p": model.p, "q": model.q,
                             "bic": model.bic, "next_price": model.forecast}], MODEL_SCHEMA)

    return series.where("price is not null").groupBy("brandname").applyInPandas(chosen, MODEL_SCHEMA)


def store_outlier_events(store_series: DataFrame, brand_events: DataFrame, delta: float = TC_DELTA,
                         min_length: int = 12) -> DataFrame:
    """Events of every (store, brand) series, each marked brand_wide when the brand's own
    series has an event in the same month (a chain-wide price move rather than a local one).

    The brand events are a few rows per brand; the join is on (brandname, month).
    There are as many series as stores have brands, so they are filtered by
    autoregressive models, which take a thousandth of the time.
    """
    events = outlier_events(store_series, delta, min_length, ("store", "brandname"), autoregressive)
    brand_months = brand_events.select("brandname", "month").distinct().withColumn("brand_wide", F.lit(True))
    return events.join(brand_months, ["brandname", "month"], "left").select(
        "store", "brandname", "month", "position", "type", "effect", "tstat",
        F.coalesce(F.col("brand_wide"), F.lit(False)).alias("brand_wide"))


def outlier_adjusted(series: DataFrame, events: DataFrame, delta: float = TC_DELTA) -> DataFrame:
    """Each series beside the total event effect per period and the series without it.

    Events are few per brand; each period sums the pulse, step and decaying
    contributions of its own brand's events.
    """
    ev = events.select("brandname", F.col("position").alias("_p0"), F.col("type").alias("_type"),
                       F.col("effect").alias("_omega"))
    k = F.col("position") - F.col("_p0")
    contribution = (F.when(F.col("_type") == "AO", F.when(k == 0, F.col("_omega")).otherwise(0.0))
                    .when(F.col("_type") == "LS", F.when(k >= 0, F.col("_omega")).otherwise(0.0))
                    .otherwise(F.when(k >= 0, F.col("_omega") * F.pow(F.lit(delta), k)).otherwise(0.0)))
    joined = series.join(ev, "brandname", "left")
    effects = joined.groupBy("brandname", "month", "position", "price") \
        .agg(F.coalesce(F.sum(contribution), F.lit(0.0)).alias("effect"))
    return effects.select("brandname", "month", "position", "price", "effect",
                          (F.col("price") - F.col("effect")).alias("adjusted"))


def flagged_brands(series: DataFrame, events: DataFrame) -> DataFrame:
    """Brands with at least one event, with their event count and types."""
    counts = events.groupBy("brandname").agg(
        F.count(F.lit(1)).alias("events"), F.array_sort(F.collect_set("type")).alias("types"))
    return series.select("brandname").distinct().join(counts, "brandname", "inner")


BRAND_PRICE_SERIES_SQL = over_panel("""
, bpq AS (
  SELECT month, brandname, avg(price) AS price FROM panel
  WHERE quant IS NOT NULL AND price IS NOT NULL GROUP BY month, brandname)
SELECT brandname, CAST(row_number() OVER (PARTITION BY brandname ORDER BY month) AS INTEGER) AS position, month, price
FROM bpq
""")
