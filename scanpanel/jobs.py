"""Named jobs: one function per job, each taking (spark, source_dir).

``source_dir`` is a folder holding the ``cereal_scans``, ``product_catalog``
and ``store_roster`` Parquet tables.  Each job reads what it needs, builds
its plan and returns the result DataFrame without running it, except jobs
whose purpose is to write tables (loads, merges, streams): those write under
the session's shared checkpoint folder and return the table they wrote.
Given a ``root`` folder they keep their tables there instead, so that a later
call adds to them and a stream resumes where it ended.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.plans import changes, conduct, demand, market, network, outliers, quality, selection
from scanpanel.plans.panel import (
    CURRENT_COLUMNS, PANEL_COLUMNS, PANEL_CSV_SCHEMA, current_panel, panel_from_scans, quarantine_rows,
    servings_panel,
)
from scanpanel.plans.store import PanelStore, delivery_id, every_month, full_load, load_id_of, merge_delivery, withdraw_rows
from scanpanel.operators.tables import broadcast_if_small
from scanpanel.session import ensure_checkpoint_dir, run_folder, ship_package
from scanpanel.sources.csv_delivery import delivered_lines, fitting_rows, rejected_lines
from scanpanel.sources.csv_io import read_csv, write_csv
from scanpanel.sources.scans import SCAN_SCHEMA, path_exists, read_catalog, read_roster, read_scans, table_path
from scanpanel.streaming.panel_stream import (
    check_stream_schema, maintain_monthly_sales, maintain_panel, read_sales, scan_stream,
)


#: Deliveries that are merged at the same time.
LOADERS = 3


def _scans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The folder's scan rows: its typed table or, without one, its CSV files."""
    ship_package(spark)
    csv_folder = f"{source_dir}/cereal_scans.csv"
    if not path_exists(spark, table_path(source_dir, "cereal_scans")) and path_exists(spark, csv_folder):
        return fitting_rows(delivered_lines(spark, csv_folder))
    return read_scans(spark, source_dir)


def servings_panel_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis panel of a delivery folder."""
    return panel_from_scans(_scans(spark, source_dir), read_catalog(spark, source_dir))


# ---- panel ------------------------------------------------------------------

def prepare_servings_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return servings_panel_of(spark, source_dir).select(*PANEL_COLUMNS)


def current_scan_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_panel(_scans(spark, source_dir), read_catalog(spark, source_dir)).select(*CURRENT_COLUMNS)


def scan_quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_rows(_scans(spark, source_dir), read_catalog(spark, source_dir))


# ---- market description ----------------------------------------------------

def _market(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(servings_panel_of(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


manufacturer_revenue_share = _market(market.manufacturer_revenue_share)
manufacturer_volume_share = _market(market.manufacturer_volume_share)
manufacturer_share_by_segment = _market(market.manufacturer_share_by_segment)
segment_share_by_month = _market(market.segment_share_by_month)
manufacturer_share_by_store = _market(market.manufacturer_share_by_store)
revenue_share_stack = _market(market.revenue_share_stack)
monthly_sales = _market(market.monthly_sales)
holiday_sales = _market(market.holiday_sales)
brand_segments = _market(market.brand_segments)
brand_price_quantity = _market(market.brand_price_quantity)
brand_attributes = _market(market.brand_attributes)
price_quantity_trend = _market(market.price_quantity_trend)
commodity_price_index = _market(market.commodity_price_index)
ingredient_composition = _market(market.ingredient_composition)
manufacturer_wide_panel = _market(market.manufacturer_wide_panel)
manufacturer_size_rank = _market(market.manufacturer_size_rank)
revenue_rollup = _market(market.revenue_rollup)
brand_price_index = _market(market.brand_price_index)
brand_price_quantiles = _market(market.brand_price_quantiles)
brand_store_reach = _market(market.brand_store_reach)
panel_month_coverage = _market(market.panel_month_coverage)
standardized_measures = _market(market.standardized_measures)
price_quantity_density = _market(market.price_quantity_density)
category_price_index = _market(changes.category_price_index)


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brand's revenue change against last year, by stores, assortment, prices and volumes."""
    return changes.revenue_change_drivers(servings_panel_of(spark, source_dir), read_catalog(spark, source_dir))


def sales_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's revenue figure grew and was revised as rows arrived."""
    return changes.sales_revision_history(_scans(spark, source_dir), read_catalog(spark, source_dir))


# ---- demand ------------------------------------------------------------------

def _summary(spark: SparkSession, source_dir: str) -> DataFrame:
    # Months x brands x segments: small at any scale, read by every later stage.
    return demand.brand_month_summary(servings_panel_of(spark, source_dir)).persist()


def instrument_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.instrument_table(demand.brand_month_summary(servings_panel_of(spark, source_dir)))


def first_stage_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.first_stage_price(demand.instrument_table(_summary(spark, source_dir)))


def first_stage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.first_stage_summary(spark, demand.instrument_table(_summary(spark, source_dir)))


def first_stage_standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.first_stage_standardized(servings_panel_of(spark, source_dir))


def outside_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.outside_share(demand.brand_month_summary(servings_panel_of(spark, source_dir)))


def brand_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.brand_shares(demand.brand_month_summary(servings_panel_of(spark, source_dir)))


def logit_utility(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.logit_utility(_summary(spark, source_dir))


def _demand_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.demand_table(_summary(spark, source_dir)).persist()


def demand_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _demand_table(spark, source_dir)


def logit_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.logit_demand(spark, _demand_table(spark, source_dir))


def price_elasticities(spark: SparkSession, source_dir: str) -> DataFrame:
    table = _demand_table(spark, source_dir)
    return demand.price_elasticities(table, demand.alpha_of(demand.logit_demand_model(table)))


def elasticity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.elasticity_summary(price_elasticities(spark, source_dir))


def elasticity_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.elasticity_rankings(elasticity_summary(spark, source_dir))


def _priced_brands(spark: SparkSession, source_dir: str) -> tuple[DataFrame, float | None]:
    panel = servings_panel_of(spark, source_dir)
    summary = demand.brand_month_summary(panel).persist()
    table = _stored(demand.demand_table(summary))
    alpha = demand.alpha_of(demand.logit_demand_model(table))
    return conduct.priced_brands(table, demand.outside_share(summary), conduct.brand_firms(panel), alpha), alpha


def conduct_markups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adult brands' markups and unit costs under separate, firm-wide and joint price setting."""
    return conduct.conduct_markups(*_priced_brands(spark, source_dir))


def merger_simulation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices and shares of adult brands after every possible merger of two manufacturers."""
    return conduct.merger_simulation(*_priced_brands(spark, source_dir))


def zoned_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis panel with each store's pricing zone; stores missing from the roster drop out."""
    roster = broadcast_if_small(read_roster(spark, source_dir).select("store", "zone"))
    return servings_panel_of(spark, source_dir).join(roster, "store", "inner")


def brand_price_elasticity_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logit demand run separately in every pricing zone, as parallel markets.

    Each zone gets its own first stage, outside share, utilities, second
    stage and alpha; the result is one row per (zone, brand) with the
    zone's alpha and the brand's mean elasticities there.
    """
    by = ["zone"]
    summary = demand.brand_month_summary(zoned_panel(spark, source_dir), by).persist()
    return demand.elasticities_by_market(demand.demand_table(summary, by=by), by)


def linear_share_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    panel = servings_panel_of(spark, source_dir)
    return demand.linear_share_demand(spark, panel, demand.brand_month_summary(panel).persist())


# ---- price co-movement network ----------------------------------------------

def firm_price_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.firm_price_panel(servings_panel_of(spark, source_dir))


def _stored(df: DataFrame) -> DataFrame:
    """A small table that many later steps read, written to the checkpoint folder so that their plans begin there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _factor_inputs(spark: SparkSession, source_dir: str):
    fpp = _stored(network.firm_price_panel(servings_panel_of(spark, source_dir)))
    return fpp, _stored(network.factor_loadings(fpp))


def market_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    fpp, loadings = _factor_inputs(spark, source_dir)
    return network.market_factor(fpp, loadings=loadings)


def market_factor_loadings(spark: SparkSession, source_dir: str) -> DataFrame:
    _, loadings = _factor_inputs(spark, source_dir)
    return loadings.select("manufacturername", "loading", "explained")


def _residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    fpp, loadings = _factor_inputs(spark, source_dir)
    return _stored(network.factor_residuals(fpp, scores=network.market_factor(fpp, loadings=loadings)))


def factor_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _residuals(spark, source_dir)


def residual_covariance(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.residual_covariance(_residuals(spark, source_dir))


def sparse_covariance(spark: SparkSession, source_dir: str, rho: float = network.DEFAULT_RHO) -> DataFrame:
    return network.sparse_covariance(_stored(residual_covariance(spark, source_dir)), rho)


def competition_network(spark: SparkSession, source_dir: str, rho: float = network.DEFAULT_RHO) -> DataFrame:
    # The k x k result feeds both the peak and the edges: solve it once.
    return network.competition_edges(_stored(sparse_covariance(spark, source_dir, rho)))


def competition_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.competition_vertices(firm_price_panel(spark, source_dir))


def residual_covariance_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """The co-movement covariance run separately for every pricing zone, all zones at once."""
    panel = zoned_panel(spark, source_dir)
    by = ["zone"]
    fpp = _stored(network.firm_price_panel(panel, by))
    loadings = _stored(network.factor_loadings(fpp, by))
    scores = network.market_factor(fpp, by, loadings=loadings)
    residuals = _stored(network.factor_residuals(fpp, by, scores=scores))
    return network.residual_covariance(residuals, by, min_months=3)


def competition_network_by_zone(spark: SparkSession, source_dir: str,
                                rho: float = network.DEFAULT_RHO) -> DataFrame:
    """The co-movement network of every pricing zone: shrunk covariance and edges, all zones at once."""
    w = _stored(network.sparse_covariance(_stored(residual_covariance_by_zone(spark, source_dir)), rho, ["zone"]))
    return network.competition_edges(w, ["zone"])


# ---- sales-driver selection ---------------------------------------------------

def _nutrient_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return selection.nutrient_rows(servings_panel_of(spark, source_dir))


def nutrient_lasso_path(spark: SparkSession, source_dir: str) -> DataFrame:
    return selection.path_frame(spark, selection.fit_path(_nutrient_rows(spark, source_dir)))


def nutrient_lasso_coefficients(spark: SparkSession, source_dir: str, s: float = 0.5) -> DataFrame:
    return selection.coefficients_frame(spark, selection.fit_path(_nutrient_rows(spark, source_dir)), s)


def nutrient_lasso_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    return selection.lasso_cv(_nutrient_rows(spark, source_dir))


def nutrient_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    # One pass: the per-fold summaries give both the folds' errors and the full-data path.
    folds = selection.fold_moments(_nutrient_rows(spark, source_dir)).persist()
    s = selection.best_fraction(selection.cv_from_folds(folds))
    return selection.nutrient_drivers(spark, selection.path_from_folds(folds), s)


def numeric_gram_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    panel = servings_panel_of(spark, source_dir)
    return selection.gram_matrix(panel, selection.screen_variables(panel, SCAN_SCHEMA.names))


def sales_feature_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    panel = servings_panel_of(spark, source_dir)
    return selection.feature_screen(spark, panel, selection.screen_variables(panel, SCAN_SCHEMA.names))


# ---- price-series outliers ------------------------------------------------

def brand_price_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return outliers.brand_price_series(market.brand_price_quantity(servings_panel_of(spark, source_dir)))


def _series_kept(spark: SparkSession, source_dir: str) -> DataFrame:
    # One row per brand-month; feeds both the detector and the adjustment.
    return brand_price_series(spark, source_dir).persist()


def price_series_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """A time-series model of every brand's monthly price, with the price expected next."""
    return outliers.price_series_models(brand_price_series(spark, source_dir))


def price_outlier_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return outliers.outlier_events(brand_price_series(spark, source_dir))


def outlier_events_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outlier screen on every (store, brand) monthly price series, beside the brand-level screen."""
    # Stores x brands x months: one reduction of the panel feeds both screens.
    monthly = outliers.store_brand_month_prices(servings_panel_of(spark, source_dir)).persist()
    brand_events = outliers.outlier_events(outliers.pooled_brand_price_series(monthly))
    return outliers.store_outlier_events(outliers.store_brand_price_series(monthly), brand_events)


def outlier_adjusted_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    series = _series_kept(spark, source_dir)
    return outliers.outlier_adjusted(series, outliers.outlier_events(series))


def flagged_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    series = _series_kept(spark, source_dir)
    return outliers.flagged_brands(series, outliers.outlier_events(series))


# ---- stored panel: loads, merges, streams ----------------------------------

DEFAULT_CUTOFF = "2022-01-01 00:00:00"


def _store(spark: SparkSession, job: str, root: str | None = None) -> PanelStore:
    return PanelStore(spark, root or run_folder(spark, job))


def _cutoff(cutoff: str):
    return F.to_timestamp_ntz(F.lit(cutoff))


def load_scan_panel(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Validate, quarantine and write the current panel under the checkpoint folder; return it."""
    scans, catalog = _scans(spark, source_dir), read_catalog(spark, source_dir)
    store = _store(spark, "load_scan_panel", root)
    panel = full_load(store, scans, catalog, delivery_id(spark, "full", table_path(source_dir, "cereal_scans")))
    return panel.select(*CURRENT_COLUMNS)


def load_csv_delivery(spark: SparkSession, folder: str, source_dir: str, root: str | None = None) -> DataFrame:
    """Load a folder of CSV files as load_scan_panel loads the typed table; source_dir holds the catalogue.

    Lines that are no scan rows go to the store's table of rejected lines.
    """
    ship_package(spark)
    store = _store(spark, "load_csv_delivery", root)
    load_id = delivery_id(spark, "csv", folder)
    lines = delivered_lines(spark, folder, store.staging_path())
    store.write_rejected_lines(rejected_lines(lines), load_id)
    return full_load(store, fitting_rows(lines), read_catalog(spark, source_dir), load_id).select(*CURRENT_COLUMNS)


def scan_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the rejected rows to the quarantine table of a load; return that load's rows."""
    scans, catalog = _scans(spark, source_dir), read_catalog(spark, source_dir)
    store = _store(spark, "scan_quarantine", root)
    load_id = delivery_id(spark, "quarantine", table_path(source_dir, "cereal_scans"))
    store.write_quarantine(quarantine_rows(scans, catalog), load_id)
    return store.quarantine().where(F.col("load_id") == load_id).drop("load_id")


def _merged_store(spark: SparkSession, source_dir: str, cutoff: str, job: str) -> tuple[PanelStore, list[int]]:
    scans, catalog = _scans(spark, source_dir), read_catalog(spark, source_dir)
    store = _store(spark, job)
    before = scans.where(F.col("loaded_at") < _cutoff(cutoff))
    full_load(store, before, catalog, load_id_of("before", cutoff))
    delivery = scans.where(F.col("loaded_at") >= _cutoff(cutoff))
    touched = merge_delivery(store, delivery, catalog, load_id_of("delivery", cutoff))
    return store, touched


def merge_scan_delivery(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the panel of rows loaded before cutoff, merge the later delivery into it; return the table."""
    store, _ = _merged_store(spark, source_dir, cutoff, "merge_scan_delivery")
    return store.panel().select(*CURRENT_COLUMNS)


def merge_concurrent_deliveries(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge every retail chain's rows into one stored panel, several chains at the same time; return the table.

    Stores missing from the roster form one more delivery.  A merge that finds
    the panel changed since it read it starts again from the new one.
    """
    scans, catalog = _scans(spark, source_dir), read_catalog(spark, source_dir)
    store = _store(spark, "merge_concurrent_deliveries", root)
    roster = read_roster(spark, source_dir).select("store", "chain")
    chained = scans.join(broadcast_if_small(roster, bound=roster), "store", "left")
    names = [r["chain"] for r in chained.select("chain").distinct().collect()]

    def merge(chain: str | None) -> None:
        delivery = chained.where(F.col("chain").eqNullSafe(chain)).drop("chain").select(*scans.columns)
        merge_delivery(PanelStore(spark, store.root), delivery, catalog, load_id_of("chain", str(chain)))

    with ThreadPoolExecutor(LOADERS) as loaders:
        list(loaders.map(merge, names))
    return store.panel().select(*CURRENT_COLUMNS)


def _write_share_report(store: PanelStore) -> None:
    """Store the manufacturers' monthly revenue shares of the whole stored panel."""
    market.manufacturer_revenue_share(servings_panel(store.panel())).write.mode("overwrite").partitionBy("month").parquet(f"{store.root}/manufacturer_revenue_share")


def _refresh_share_report(store: PanelStore, touched: list[int]) -> None:
    """Recompute the stored revenue shares of some months only."""
    months = [m for m in touched if m > 0]
    if not months:
        return
    staging = store.staging_path()
    every_month(market.manufacturer_revenue_share(servings_panel(store.panel_months(months))), months).write.mode("overwrite").parquet(staging)
    store.spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("month").parquet(f"{store.root}/manufacturer_revenue_share")


def stored_share_report(spark: SparkSession, root: str) -> DataFrame:
    """The revenue shares stored under a panel's root."""
    return spark.read.schema("manufacturername string, sales double, share double, month int") \
        .parquet(f"{root}/manufacturer_revenue_share").select("month", "manufacturername", "sales", "share") \
        .where("manufacturername IS NOT NULL OR sales IS NOT NULL OR share IS NOT NULL")


def refresh_monthly_reports(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Revenue shares stored before a delivery, with only the delivery's months recomputed."""
    scans, catalog = _scans(spark, source_dir), read_catalog(spark, source_dir)
    store = _store(spark, "refresh_monthly_reports")
    full_load(store, scans.where(F.col("loaded_at") < _cutoff(cutoff)), catalog, load_id_of("before", cutoff))
    _write_share_report(store)
    delivery = scans.where(F.col("loaded_at") >= _cutoff(cutoff))
    _refresh_share_report(store, merge_delivery(store, delivery, catalog, load_id_of("delivery", cutoff)))
    return stored_share_report(spark, store.root)


def withdraw_delivery(spark: SparkSession, source_dir: str, start: str = "2019-06-01 00:00:00", end: str = "2019-07-01 00:00:00",
                      root: str | None = None) -> DataFrame:
    """Take all rows loaded from start until before end out of the stored panel and its revenue shares; return the panel.

    A root without a panel gets the panel and report of all rows first.
    """
    scans, catalog = _scans(spark, source_dir), read_catalog(spark, source_dir)
    store = _store(spark, "withdraw_delivery", root)
    if not store.versions():
        full_load(store, scans, catalog, delivery_id(spark, "full", table_path(source_dir, "cereal_scans")))
        _write_share_report(store)
    faulty = (F.col("loaded_at") >= _cutoff(start)) & (F.col("loaded_at") < _cutoff(end))
    _refresh_share_report(store, withdraw_rows(store, faulty, scans.where(~faulty), catalog))
    return store.panel().select(*CURRENT_COLUMNS)


def stream_scan_panel(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the streaming upsert over the delivery folder until it is drained; return the panel."""
    scans_path = table_path(source_dir, "cereal_scans")
    check_stream_schema(spark, scans_path)
    ship_package(spark)
    store = _store(spark, "stream_scan_panel", root)
    query = maintain_panel(scan_stream(spark, source_dir), read_catalog(spark, source_dir), store,
                           f"{store.root}/checkpoint")
    query.awaitTermination()
    return store.panel().select(*CURRENT_COLUMNS)


def stream_monthly_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Keep monthly revenue current from the scan stream; return the report once drained."""
    scans_path = table_path(source_dir, "cereal_scans")
    check_stream_schema(spark, scans_path)
    ship_package(spark)
    store = _store(spark, "stream_monthly_sales", root)
    sales_path = f"{store.root}/monthly_sales"
    query = maintain_monthly_sales(scan_stream(spark, source_dir), read_catalog(spark, source_dir), store,
                                   sales_path, f"{store.root}/checkpoint")
    query.awaitTermination()
    return read_sales(spark, sales_path)


def panel_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the panel as headed CSV with NA for NULL, then read it back with the declared schema."""
    folder = f"{run_folder(spark, 'panel_csv_round_trip')}/panel_csv"
    write_csv(prepare_servings_panel(spark, source_dir), folder)
    return read_csv(spark, folder, PANEL_CSV_SCHEMA)


# ---- delivery quality -------------------------------------------------------

def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_delivery_report(_scans(spark, source_dir))


def catalog_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.catalog_conformance(_scans(spark, source_dir), read_catalog(spark, source_dir))


def store_delivery_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    scans, catalog = _scans(spark, source_dir), read_catalog(spark, source_dir)
    return quality.store_delivery_gaps(read_roster(spark, source_dir), scans, current_panel(scans, catalog))


def numeric_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.numeric_column_profile(_scans(spark, source_dir))
