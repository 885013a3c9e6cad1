"""Price co-movement network between manufacturers.

Per market (all rows, or each value of the ``by`` keys, in parallel):

1. ``firm_price_panel``: month x firm mean serving price (long form).
2. ``market_factor``: over the months in which every firm of the market has
   a price, the first principal component of the centred firm prices: the
   common price factor and its score per month.
3. ``factor_residuals``: each firm's price regressed on the score (OLS with
   intercept per firm), keeping the residuals.
4. ``residual_covariance``: sample covariance of the residuals.
5. ``sparse_covariance``: graphical-lasso shrinkage of that covariance.
6. ``competition_network``: the non-zero off-diagonal entries as weighted
   undirected edges, with every firm kept as a vertex.

Scale: the fact table is reduced once, by (market, month, firm).  Each firm is
then one vector of its monthly values, and nothing depends on how many firms
there are: the principal component comes from the months' cross products, which
are as few as the months, and the covariance of all firm pairs from tiles of
TILE x TILE firms, each in a task of its own.  The graphical lasso splits a
market into blocks of firms that the penalty leaves connected and solves each
apart, which gives the same matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanpanel.operators.frames import spread_groups, typed_frame
from scanpanel.operators.linalg import graphical_lasso, leading_eigen
from scanpanel.plans.panel import over_panel

FIRM = "manufacturername"
#: Firms on each side of a tile of the covariance matrix.
TILE = 512
DEFAULT_RHO = 1e-5


def _key_schema(df: DataFrame, by: Sequence[str]) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in by)


def _with_schema(keys: str, rest: str) -> str:
    return f"{keys}, {rest}" if keys else rest


def firm_price_panel(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean serving price of each firm in each month (per market)."""
    rows = panel.where(F.col("price").isNotNull() & F.col(FIRM).isNotNull())
    return rows.groupBy(*by, "month", FIRM).agg(F.avg("price").alias("price"))


def complete_months(fpp: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of the months in which every firm present in the market has a price."""
    firms = fpp.groupBy(*by).agg(F.count_distinct(FIRM).alias("_k"))
    counts = fpp.groupBy(*by, "month").agg(F.count(F.lit(1)).alias("_c"))
    full = counts.join(firms, list(by), "inner") if by else counts.withColumn("_k", firms.select("_k").scalar())
    keep = full.where(F.col("_c") == F.col("_k")).select(*by, "month")
    return fpp.join(keep, [*by, "month"], "left_semi")


def firm_vectors(long: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., manufacturername, mean, values): each firm's values less their mean, in the order of months.

    All firms of a market must have the same months.
    """
    rows = long.where(F.col(value).isNotNull()).groupBy(*by, FIRM)
    ordered = rows.agg(F.avg(value).alias("mean"), F.array_sort(F.collect_list(F.struct("month", F.col(value).alias("v")))).alias("rows"))
    return ordered.select(*by, FIRM, "mean", F.transform("rows", lambda r: r["v"] - F.col("mean")).alias("values"))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def factor_loadings(fpp: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Leading eigenvector of the firms' price covariance over complete months, per market.

    Returns (by..., manufacturername, loading, mean, explained, months):
    mean is the firm's mean price over those months and explained the
    leading eigenvalue over the trace.

    The months' cross products have the same eigenvalues; a firm's loading is
    its vector's product with their leading eigenvector.
    """
    keys = list(by) or ["_all"]
    vectors = firm_vectors(complete_months(fpp, by), "price", by)
    vectors = vectors if by else vectors.withColumn("_all", F.lit(1))
    market = _key_schema(vectors, keys)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, firms in batch.groupby(keys, dropna=False):
                x = np.stack(firms["values"])
                yield pd.DataFrame([(*key, (x.T @ x).ravel())], columns=[*keys, "products"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        gram = pdf.sort_values("place")["total"].to_numpy(float)
        months = int(np.sqrt(len(gram)))
        gram = gram.reshape(months, months)
        lam, u = leading_eigen(gram)
        if months < 2 or not lam > 0:
            return typed_frame([], solved)
        head = {k: pdf[k].iloc[0] for k in keys}
        return pd.DataFrame([{**head, "direction": u / np.sqrt(lam), "explained": lam / float(np.trace(gram)), "months": months}])

    solved = f"{market}, direction array<double>, explained double, months bigint"
    parts = vectors.mapInPandas(products, f"{market}, products array<double>").select(*keys, F.posexplode("products").alias("place", "part"))
    directions = parts.groupBy(*keys, "place").agg(F.sum("part").alias("total")).groupBy(*keys).applyInPandas(solve, solved)
    loaded = vectors.join(directions, keys).select(*keys, FIRM, _dot("values", "direction").alias("loading"), "mean", "explained", "months")
    # An eigenvector has no sign of its own: the largest loading is made positive.
    largest = F.min(F.struct((-F.abs("loading")).alias("size"), FIRM, "loading")).over(Window.partitionBy(*keys))
    return loaded.withColumn("top", largest).select(
        *by, FIRM, (F.col("loading") * F.signum("top.loading")).alias("loading"), "mean", "explained", "months")


def market_factor(fpp: DataFrame, by: Sequence[str] = (), loadings: DataFrame | None = None) -> DataFrame:
    """First principal-component score per complete month: sum of loading x centred price."""
    loadings = loadings if loadings is not None else factor_loadings(fpp, by)
    kept = complete_months(fpp, by)
    return kept.join(loadings.select(*by, FIRM, "loading", "mean"), [*by, FIRM], "inner") \
        .groupBy(*by, "month").agg(F.sum(F.col("loading") * (F.col("price") - F.col("mean"))).alias("score"))


def factor_residuals(fpp: DataFrame, by: Sequence[str] = (), scores: DataFrame | None = None) -> DataFrame:
    """Each firm's price with the common factor regressed out (OLS with intercept per firm)."""
    scores = scores if scores is not None else market_factor(fpp, by)
    rows = fpp.join(scores, [*by, "month"], "inner")
    fits = rows.groupBy(*by, FIRM).agg(F.regr_slope("price", "score").alias("_b"),
                                       F.regr_intercept("price", "score").alias("_a"))
    return rows.join(fits, [*by, FIRM], "inner").select(
        *by, "month", FIRM, (F.col("price") - F.col("_a") - F.col("_b") * F.col("score")).alias("residual"))


def residual_covariance(residuals: DataFrame, by: Sequence[str] = (), min_months: int = 2) -> DataFrame:
    """Sample covariance of the residuals for every ordered firm pair, per market."""
    vectors = firm_vectors(residuals, "residual", by).where(F.size("values") >= max(min_months, 2))
    tiles = vectors.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    dealt = vectors.join(tiles, list(by)) if by else vectors.withColumn("tiles", tiles.select("tiles").scalar())
    own, each = F.pmod(F.xxhash64(FIRM), F.col("tiles")).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    dealt = dealt.select(*by, FIRM, "values", own, each)
    sides = dealt.select(*by, FIRM, "values", F.inline(F.array(
        F.struct(F.lit(0).alias("side"), F.col("own").alias("left"), F.col("other").alias("right")),
        F.struct(F.lit(1).alias("side"), F.col("other").alias("left"), F.col("own").alias("right")))))
    schema = _with_schema(_key_schema(sides, by), "firm_a string, firm_b string, cov double")

    def tile(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = (pdf[pdf["side"] == side] for side in (0, 1))
        if left.empty or right.empty:
            return typed_frame([], schema)
        x, y = np.stack(left["values"]), np.stack(right["values"])
        out = pd.DataFrame({"firm_a": np.repeat(left[FIRM].to_numpy(), len(y)), "firm_b": np.tile(right[FIRM].to_numpy(), len(x)),
                            "cov": (x @ y.T / (x.shape[1] - 1)).ravel()})
        for place, k in enumerate(by):
            out.insert(place, k, pdf[k].iloc[0])
        return out

    return sides.groupBy(*by, "left", "right").applyInPandas(tile, schema)


def sparse_covariance(cov: DataFrame, rho: float = DEFAULT_RHO, by: Sequence[str] = ()) -> DataFrame:
    """Graphical-lasso covariance w and precision per market, from (by..., firm_a, firm_b, cov).

    Firms that no chain of covariances above rho connects are independent in
    the solution, so each connected block is solved apart.
    """
    if rho <= 0:
        raise ValueError("rho must be positive")
    keys = list(by) or ["_all"]
    cov = cov if by else cov.withColumn("_all", F.lit(1))
    market = _key_schema(cov, keys)
    labelled = f"{market}, firm string, block string"

    def connect(pdf: pd.DataFrame) -> pd.DataFrame:
        root = {a: a for a in sorted(set(pdf["firm_a"]))}

        def find(a: str) -> str:
            while root[a] != a:
                root[a] = a = root[root[a]]
            return a

        for a, b in zip(pdf["firm_a"], pdf["firm_b"]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
        head = {k: pdf[k].iloc[0] for k in keys}
        return typed_frame([{**head, "firm": a, "block": find(a)} for a in root], labelled)

    schema = f"{market}, firm_a string, firm_b string, w double, precision double"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(pdf["firm_a"]))
        place = pd.Series(range(len(names)), index=names)
        a, b = place[pdf["firm_a"]].to_numpy(), place[pdf["firm_b"]].to_numpy()
        s = np.zeros((len(names), len(names)))
        s[a, b] = pdf["cov"]
        w, theta = graphical_lasso(s, rho)
        return pdf[[*keys, "firm_a", "firm_b"]].assign(w=w[a, b], precision=theta[a, b])

    linked = cov.where((F.col("firm_a") == F.col("firm_b")) | ((F.col("firm_a") < F.col("firm_b")) & (F.abs("cov") > rho)))
    blocks = linked.select(*keys, "firm_a", "firm_b").groupBy(*keys).applyInPandas(connect, labelled)
    side = lambda end: blocks.select(*keys, F.col("firm").alias(f"firm_{end}"), F.col("block").alias(f"block_{end}"))
    pairs = cov.join(side("a"), [*keys, "firm_a"]).join(side("b"), [*keys, "firm_b"])
    inside = pairs.where("block_a = block_b").select(*keys, "block_a", "firm_a", "firm_b", "cov")
    # The iterative solve costs CPU, not bytes: spread the blocks over tasks.
    solved = spread_groups(inside, [*keys, "block_a"]).groupBy(*keys, "block_a").applyInPandas(solve, schema)
    apart = pairs.where("block_a <> block_b").select(*keys, "firm_a", "firm_b", F.lit(0.0).alias("w"), F.lit(0.0).alias("precision"))
    return solved.union(apart).select(*by, "firm_a", "firm_b", "w", "precision")


def competition_edges(w: DataFrame, by: Sequence[str] = (), rel_tol: float = 1e-12) -> DataFrame:
    """One weighted edge per unordered pair with non-zero w; src is the greater name."""
    peak = w.groupBy(*by).agg(F.max(F.abs("w")).alias("_peak")) if by else None
    rows = w.join(peak, list(by), "inner") if by else w.withColumn("_peak", w.agg(F.max(F.abs("w"))).scalar())
    return rows.where((F.col("firm_a") > F.col("firm_b")) & (F.abs("w") > F.lit(rel_tol) * F.col("_peak"))) \
        .select(*by, F.col("firm_a").alias("src"), F.col("firm_b").alias("dst"), F.col("w").alias("weight"))


def competition_vertices(fpp: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every firm of the price panel, isolated ones included; needs no solved network."""
    return fpp.select(*by, F.col(FIRM).alias("name")).distinct()


# ---- DuckDB statements, over the panel CTE ----------------------------------

FIRM_PRICE_PANEL_SQL = over_panel("""
SELECT month, manufacturername, avg(price) AS price FROM panel
WHERE price IS NOT NULL AND manufacturername IS NOT NULL GROUP BY month, manufacturername
""")
