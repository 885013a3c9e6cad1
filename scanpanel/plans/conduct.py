"""What the logit demand says about price setting: markups under three kinds of conduct, and mergers.

Everything here works on the demand table, one row per brand and month.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Newton steps within which an equilibrium is found; about eight are needed.
STEPS = 100
PRECISION = 1e-13


def brand_firms(panel: DataFrame, segment: int = 0) -> DataFrame:
    """The manufacturer of each brand-month, from its first row of the segment by (store, upc) that names one."""
    rows = panel.where((F.col("kids") == segment) & F.col("manufacturername").isNotNull())
    first = F.min(F.struct("store", "upc", "manufacturername"))
    return rows.groupBy("month", "brandname").agg(first["manufacturername"].alias("manufacturername"))


def priced_brands(table: DataFrame, outside: DataFrame, firms: DataFrame, alpha: float | None) -> DataFrame:
    """Brand-months whose markups the demand model defines: in months with an outside good, if buyers dislike high prices."""
    rows = table.where(F.col("market_share").isNotNull() & F.lit(alpha is not None and alpha > 0))
    rows = rows.join(outside.where(F.col("out_good_share") > 0), "month").join(firms, ["month", "brandname"], "left")
    return rows.select("month", "brandname", "manufacturername", "price_mon", "market_share", "out_good_share")


def conduct_markups(brands: DataFrame, alpha: float | None) -> DataFrame:
    """Markup and unit cost of every brand-month if brands, firms or all together set prices for the greatest profit."""
    share = F.col("market_share")
    firm = F.sum(share).over(Window.partitionBy("month", "manufacturername"))
    rest = {"brand": 1 - share, "firm": 1 - F.when(F.col("manufacturername").isNull(), share).otherwise(firm), "joint": F.col("out_good_share")}
    kinds = F.array(*(F.struct(F.lit(kind).alias("conduct"), (1 / (F.lit(alpha).cast("double") * left)).alias("markup")) for kind, left in rest.items()))
    rows = brands.withColumn("_kinds", kinds).select("month", "brandname", "manufacturername", "price_mon", F.inline("_kinds"))
    return rows.select("month", "brandname", "conduct", "manufacturername", "price_mon", "markup", (F.col("price_mon") - F.col("markup")).alias("cost"))


def _firm_shares(weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Firms' shares S with S = weight / total * exp(-1 / (1 - S)), by Newton's method on log(S / (1 - S))."""
    known = weight > 0
    target = np.log(np.where(known, weight, 1.0)) - total[:, None]
    x = np.minimum(target + 1, 0.0) - 2.0
    for _ in range(STEPS):
        s = 1 / (1 + np.exp(-x))
        step = (np.log(s) + 1 / (1 - s) - target) / (1 - s + s / (1 - s))
        x = x - step
        if np.abs(step[known]).max(initial=0.0) < PRECISION:
            break
    return np.where(known, 1 / (1 + np.exp(-x)), 0.0)


def equilibrium(share: np.ndarray, markup: np.ndarray, owner: np.ndarray, outside: float) -> np.ndarray:
    """Each firm's total share once owners set prices anew, one row per scenario.

    share and markup describe the brands today, in units of 1 / alpha;
    owner[k, j] is the firm of brand j in scenario k.  Each firm's markup
    follows from its share and all shares from one total, which is found by
    Newton's method; the total falls as prices rise, so the solution is unique.
    """
    weight = np.zeros((len(owner), owner.max() + 1))
    np.add.at(weight, (np.arange(len(owner))[:, None], owner), share * np.exp(markup))
    total = np.zeros(len(owner))
    for _ in range(STEPS):
        s = _firm_shares(weight, total)
        gap = outside * np.exp(-total) + s.sum(axis=1) - 1
        slope = outside * np.exp(-total) + np.where(s > 0, 1 / (1 / np.where(s > 0, s, 1) + 1 / (1 - s) ** 2), 0).sum(axis=1)
        total = total + gap / slope
        if np.abs(gap).max() < PRECISION:
            return s
    raise ArithmeticError("no equilibrium found for a merger")


def merger_simulation(brands: DataFrame, alpha: float | None) -> DataFrame:
    """Prices and shares of all brands after every possible merger of two manufacturers, month by month.

    Unit costs stay.  A month's brands, some dozens, are solved in one grouped
    step for all pairs of its firms.
    """
    columns = ["month", "firm_a", "firm_b", "brandname", "price_change", "price_after", "share_after"]

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        names = rows["manufacturername"].astype(object).where(rows["manufacturername"].notna(), None)
        firms = sorted({n for n in names if n is not None})
        pairs = list(combinations(range(len(firms)), 2))
        if not pairs:
            return pd.DataFrame(columns=columns)
        number = {n: k for k, n in enumerate(firms)}
        alone = iter(range(len(firms), len(firms) + len(rows)))
        today = np.array([number[n] if n is not None else next(alone) for n in names])
        share, outside = rows["market_share"].to_numpy(float), float(rows["out_good_share"].iloc[0])
        markup = 1 / (1 - np.bincount(today, share)[today])
        owner = np.array([np.where(today == b, a, today) for a, b in pairs])
        after = 1 / (1 - np.take_along_axis(equilibrium(share, markup, owner, outside), owner, axis=1))
        change = np.maximum(after - markup, 0.0)
        moved = share * np.exp(-change)
        moved /= outside + moved.sum(axis=1, keepdims=True)
        price = rows["price_mon"].to_numpy(float)
        return pd.concat([
            pd.DataFrame({"month": rows["month"].to_numpy(), "firm_a": firms[a], "firm_b": firms[b], "brandname": rows["brandname"].to_numpy(),
                          "price_change": change[k] / alpha, "price_after": price + change[k] / alpha, "share_after": moved[k]})
            for k, (a, b) in enumerate(pairs)])

    schema = "month int, firm_a string, firm_b string, brandname string, price_change double, price_after double, share_after double"
    found = brands.groupBy("month").applyInPandas(merge, schema)
    return found.withColumn("price_after", F.when(~F.isnan("price_after"), F.col("price_after")))
