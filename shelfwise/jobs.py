"""Runnable jobs: each takes (spark, data_dir) and returns the job's DataFrame.

``data_dir`` holds the eight exported retail tables as Parquet.  The
five filtered reports also take a choice of region, warehouse, category and
days; without one they run with every dimension ``All`` and an open range.
Jobs that write (loading, export, dashboard refresh, upsert, ingest) put their output under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote.  Each job first applies
the join-planning settings of ``shelfwise.session`` to the session it is given.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.filters import Filters
from shelfwise.operators.joins import enriched_sales_lines, product_sales
from shelfwise.plans import audits, lookups, reports, summaries, trends
from shelfwise.session import apply_join_planning
from shelfwise.sources.tables import Tables, read_tables


# How many receipts of at least a given total each region's warehouses wrote, and their average.
LARGE_RECEIPTS_SQL = """
SELECT region, count(*) AS receipts, avg(totalamount) AS average_total
FROM salestransaction JOIN warehouse USING (warehouseid)
WHERE totalamount >= :least
GROUP BY region
"""


# The week of the year's largest sales.
HOLIDAY_WEEK = Filters(start_date="2024-11-25", end_date="2024-12-01")
LAST_QUARTER_WEST = Filters(region="West", start_date="2024-10-01", end_date="2024-12-31")


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    apply_join_planning(spark)
    return read_tables(spark, data_dir)


# --- the five reports, filtered form ---

def category_revenue(spark: SparkSession, data_dir: str, filters: Filters = Filters()) -> DataFrame:
    """Category revenue leaders for a filter choice, by default everything."""
    return reports.category_revenue(_tables(spark, data_dir), filters)


def warehouse_performance(spark: SparkSession, data_dir: str, filters: Filters = Filters()) -> DataFrame:
    """Warehouse ranking for a filter choice, by default everything."""
    return reports.warehouse_performance(_tables(spark, data_dir), filters)


def restock_alerts(spark: SparkSession, data_dir: str, filters: Filters = Filters()) -> DataFrame:
    """Restocking alerts for a filter choice, by default everything."""
    return reports.restock_alerts(_tables(spark, data_dir), filters)


def warehouse_category_revenue(spark: SparkSession, data_dir: str, filters: Filters = Filters()) -> DataFrame:
    """Weak warehouse/category pairs for a filter choice, by default everything."""
    return reports.warehouse_category_revenue(_tables(spark, data_dir), filters)


def promotion_candidates(spark: SparkSession, data_dir: str, filters: Filters = Filters()) -> DataFrame:
    """Promotion candidates for a filter choice, by default everything."""
    return reports.promotion_candidates(_tables(spark, data_dir), filters)


# --- the filtered reports for particular choices ---

def warehouse_performance_range(spark: SparkSession, data_dir: str, filters: Filters = HOLIDAY_WEEK) -> DataFrame:
    """Warehouse ranking over a narrow date range, by default the holiday week of 2024."""
    return reports.warehouse_performance(_tables(spark, data_dir), filters)


def promotion_candidates_range(spark: SparkSession, data_dir: str, filters: Filters = HOLIDAY_WEEK) -> DataFrame:
    """Promotion candidates from units sold in a narrow date range, by default the holiday week of 2024."""
    return reports.promotion_candidates(_tables(spark, data_dir), filters)


def category_revenue_by_region(spark: SparkSession, data_dir: str, region: str = "West") -> DataFrame:
    """Revenue of the first named category in one region."""
    tables = _tables(spark, data_dir)
    return reports.category_revenue(tables, _one_category(
        Filters(region=region), tables.category.where("name IS NOT NULL").orderBy("categoryid")))


def restock_alerts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restock alerts of the first category name that several categories share."""
    tables = _tables(spark, data_dir)
    shared = tables.category.where("name IS NOT NULL").groupBy("name").count().where("count > 1").orderBy("name")
    return reports.restock_alerts(tables, _one_category(Filters(), shared))


def _one_category(filters: Filters, categories: DataFrame) -> Filters:
    """The choice narrowed to the first row's name; to a name that no category has if there is no row."""
    first = categories.select("name").first()
    return replace(filters, category=first["name"] if first else "")


# --- the five reports, all-time form ---

def category_revenue_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time category revenue."""
    return reports.category_revenue_all(_tables(spark, data_dir))


def warehouse_performance_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time warehouse ranking."""
    return reports.warehouse_performance_all(_tables(spark, data_dir))


def restock_alerts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All restocking alerts across the chain."""
    return reports.restock_alerts_all(_tables(spark, data_dir))


def warehouse_category_revenue_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time warehouse/category revenue."""
    return reports.warehouse_category_revenue_all(_tables(spark, data_dir))


def promotion_candidates_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time promotion candidates."""
    return reports.promotion_candidates_all(_tables(spark, data_dir))


# --- figures and chart series shown with the reports ---

def report_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric tiles of the three all-time revenue reports."""
    t = _tables(spark, data_dir)
    return summaries.report_metric_summary([
        ("category_revenue_all", reports.category_revenue_all(t), "total_revenue"),
        ("warehouse_performance_all", reports.warehouse_performance_all(t), "total_revenue"),
        ("warehouse_category_revenue_all", reports.warehouse_category_revenue_all(t),
         "category_revenue"),
    ])


def category_strongest_weakest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest and weakest category of the default view, with the insight sentence."""
    df = reports.category_revenue(_tables(spark, data_dir))
    return summaries.strongest_weakest(df, "category_name", "total_revenue", "category",
                                       ["category_name", "department_code"])


def warehouse_strongest_weakest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest and weakest warehouse of the default view, with the insight sentence."""
    df = reports.warehouse_performance(_tables(spark, data_dir))
    return summaries.strongest_weakest(df, "warehouse_name", "total_revenue", "warehouse",
                                       ["warehouse_name", "warehouseid"])


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerted, Restock Now and Out of Stock counts of all restock alerts."""
    return summaries.alert_counts(reports.restock_alert_rows(_tables(spark, data_dir)))


def stock_vs_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of all restock alerts: stock and reorder level as two rows."""
    return summaries.stock_vs_reorder(reports.restock_alert_rows(_tables(spark, data_dir)))


def weakest_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-revenue warehouse/category pair of the default view, with a sentence."""
    df = reports.warehouse_category_revenue(_tables(spark, data_dir))
    return summaries.weakest_combination(df)


def flagged_promotion_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged promotion rows of the default view, and whether any is flagged."""
    return summaries.flagged_promotion_count(reports.promotion_candidates(_tables(spark, data_dir)))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category name's share of revenue in the default view."""
    return summaries.revenue_share(reports.category_revenue(_tables(spark, data_dir)))


def warehouse_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per warehouse name and region in the default warehouse view."""
    df = reports.warehouse_performance(_tables(spark, data_dir))
    return summaries.series_totals(df, "warehouse_name", "total_revenue", "region",
                                   total_type=summaries.TOTAL_TYPE)


def warehouse_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per warehouse-category label and region in the default pair view."""
    df = reports.warehouse_category_revenue(_tables(spark, data_dir))
    return summaries.warehouse_category_series(df)


def stock_vs_reorder_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product name and metric of the stock-versus-reorder long form."""
    long_form = summaries.stock_vs_reorder(reports.restock_alert_rows(_tables(spark, data_dir)))
    return summaries.series_totals(long_form, "product_name", "units", "metric", total="units",
                                   total_type="long")


def promotion_stock_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock per product name and label in the default promotion view."""
    df = reports.promotion_candidates(_tables(spark, data_dir))
    return summaries.series_totals(df, "product_name", "stockquantity",
                                   "promotion_recommendation", total="stock", total_type="long")


# --- filter choices ---

def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct warehouse regions, sorted, NULL last."""
    return lookups.distinct_regions(_tables(spark, data_dir).warehouse)


def warehouse_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses (id, name) sorted by name."""
    return lookups.warehouse_list(_tables(spark, data_dir).warehouse)


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories (id, name) sorted by name."""
    return lookups.category_list(_tables(spark, data_dir).category)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sales day."""
    return lookups.date_bounds(_tables(spark, data_dir).salestransaction)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, then the non-NULL values of each dimension filter in order."""
    t = _tables(spark, data_dir)
    return lookups.filter_options(t.warehouse, t.category)


# --- shared building blocks ---

def inventory_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock row with attributes and status, Healthy included."""
    return trends.inventory_positions_with_status(_tables(spark, data_dir))


def product_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide lines and units per product over the whole date range."""
    return product_sales(_tables(spark, data_dir)).select(
        "productid", "all_lines", "kept_lines", "units_sold"
    )


def seasonal_product_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter and summer mentions per product."""
    return trends.seasonal_product_flags(_tables(spark, data_dir).product)


def sales_lines_enriched_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalised line table, not written (see ``sales_lines_enriched``)."""
    return enriched_sales_lines(_tables(spark, data_dir))


# --- audits ---

def dangling_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and dangling keys per foreign-key relation."""
    return audits.dangling_reference_audit(_tables(spark, data_dir))


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated keys per table."""
    return audits.duplicate_row_audit(_tables(spark, data_dir))


def receipt_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header totals next to the sums of their lines."""
    return audits.receipt_total_reconciliation(_tables(spark, data_dir))


# --- trends and rankings ---

def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and receipts per category name and month."""
    return trends.monthly_category_revenue(_tables(spark, data_dir))


def warehouse_monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly header revenue per warehouse with month-over-month change."""
    return trends.warehouse_monthly_revenue_change(_tables(spark, data_dir))


def region_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by region and category with subtotals and a grand total."""
    return trends.region_category_rollup(_tables(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-selling products per category, ties kept."""
    return trends.top_products_per_category(_tables(spark, data_dir))


def weakest_pairs_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three lowest-revenue warehouse/category pairs per region, ties kept."""
    pairs = reports.warehouse_category_unsorted(_tables(spark, data_dir), all_time=True)
    return trends.weakest_pairs_per_region(pairs)


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by revenue with cumulative revenue and share."""
    return trends.product_revenue_pareto(_tables(spark, data_dir))


def warehouse_daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily header revenue per warehouse with a trailing seven-day sum."""
    return trends.warehouse_daily_revenue_rolling(_tables(spark, data_dir))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily units and days of stock left per stock row."""
    return trends.days_of_cover(_tables(spark, data_dir))


def supplier_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerted stock rows and products per supplier, by urgency."""
    return trends.supplier_alert_exposure(_tables(spark, data_dir))


def stock_status_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows per region, category and status."""
    return trends.stock_status_by_region(trends.inventory_positions_with_status(
        _tables(spark, data_dir)))


def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units and amounts per category."""
    return trends.category_returns(_tables(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per basket size with their average total."""
    return trends.basket_size_distribution(_tables(spark, data_dir))


def promotion_label_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time promotion positions per region and label."""
    promo = reports.promotion_positions(_tables(spark, data_dir))
    return trends.promotion_label_counts_by_region(promo)


# --- loading, writing and merging ---

def _out(spark: SparkSession, name: str) -> str:
    from shelfwise.session import work_dir

    return work_dir(spark, name)


def load_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the eight raw tables, write them under the ``retail`` namespace, count rows.

    Large tables are bucketed on their join keys into as many buckets as the
    session's shuffle partitions.
    """
    from shelfwise.sources.loading import load_retail_tables as load

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return load(spark, data_dir, _out(spark, "retail_tables"), buckets=buckets)


def sales_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalised line table for the reports to reuse, and return it."""
    from shelfwise.sources.writing import publish

    _, written = publish(enriched_sales_lines(_tables(spark, data_dir)),
                         _out(spark, "sales_lines_enriched"), "sales_lines_enriched")
    return written


def all_time_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five all-time reports, one folder each; rows written per report."""
    from shelfwise.plans.dashboard import all_time_report_export as export

    return export(_tables(spark, data_dir), _out(spark, "all_time_reports"))


def filtered_report_export(spark: SparkSession, data_dir: str, filters: Filters = LAST_QUARTER_WEST) -> DataFrame:
    """Write the five reports for one filter choice, one folder each; rows written per report."""
    from shelfwise.plans.dashboard import filtered_report_export as export

    return export(_tables(spark, data_dir), filters, _out(spark, "filtered_reports"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five filtered reports for the default choice; return the 13 figures."""
    from shelfwise.operators.filters import Filters
    from shelfwise.plans.dashboard import dashboard_refresh as refresh

    return refresh(_tables(spark, data_dir), Filters(), _out(spark, "dashboard"))


def receipt_header_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the receipt headers into an empty keyed table; return the merged table."""
    from shelfwise.plans.upsert import receipt_header_upsert as upsert

    return upsert(spark, _tables(spark, data_dir).salestransaction, _out(spark, "receipts"))


def parameterized_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large receipts per warehouse region, through SQL text with a bound threshold."""
    from shelfwise.sources.sql import run_on_tables

    return run_on_tables(_tables(spark, data_dir), LARGE_RECEIPTS_SQL, {"least": 100})


def daily_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new receipts to the daily sales table per warehouse and category; return the table."""
    from shelfwise.plans.sales_mart import add_receipts
    from shelfwise.session import kept_dir

    return add_receipts(_tables(spark, data_dir), kept_dir(spark, "daily_sales", data_dir))


def receipt_count_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of receipt ids; receipts per region, department and month estimated from them."""
    from shelfwise.plans.receipt_sketches import add_sketches, receipts_per_department

    return receipts_per_department(add_sketches(_tables(spark, data_dir), _out(spark, "receipt_sketches")))


def reference_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight tables without rows that break a reference, which are set aside; count both."""
    from shelfwise.sources.checked import reference_checked_load as load

    _, _, counts = load(_tables(spark, data_dir), _out(spark, "checked_tables"), "retail_checked")
    return counts


# --- stock decisions ---

def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spare stock sent to warehouses that are short of it."""
    from shelfwise.plans.transfers import stock_transfer_plan as plan

    return plan(_tables(spark, data_dir))


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best sellers of its region that each warehouse does not stock."""
    from shelfwise.plans.assortment import assortment_gaps as gaps

    return gaps(_tables(spark, data_dir))


def supplier_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Few suppliers per warehouse that together deliver what it should restock."""
    from shelfwise.plans.supplier_cover import supplier_cover as cover

    return cover(_tables(spark, data_dir))


def demand_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a product's demand changed lastingly."""
    from shelfwise.plans.demand_breaks import demand_breaks as breaks

    return breaks(_tables(spark, data_dir))


# --- streams ---

def _stream_dirs(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Where a stream over ``data_dir`` writes and keeps its place; a later session resumes it."""
    from shelfwise.session import kept_dir

    root = kept_dir(spark, name, data_dir)
    return f"{root}/out", f"{root}/checkpoint"


def _source(spark: SparkSession, data_dir: str, table: str) -> str:
    from shelfwise.sources.tables import table_location
    from shelfwise.streaming.changelog import as_stream_source

    return as_stream_source(table_location(spark, data_dir, table))


def receipt_line_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the receipt-line files as a stream; return the appended lines table."""
    from shelfwise.streaming.changelog import run_to_end
    from shelfwise.streaming.ingest import ingested_lines, start_line_ingest

    out, checkpoint = _stream_dirs(spark, "line_ingest", data_dir)
    run_to_end(start_line_ingest(spark, _source(spark, data_dir, "salestransactionitem"), out,
                                 checkpoint))
    return ingested_lines(spark, out)


def streaming_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time category revenue kept current from the line stream."""
    from shelfwise.streaming import aggregates as S
    from shelfwise.streaming.changelog import run_to_end

    out, checkpoint = _stream_dirs(spark, "streaming_category_revenue", data_dir)
    lines = S.line_stream(spark, _source(spark, data_dir, "salestransactionitem"))
    for query in S.start_category_revenue(lines, _tables(spark, data_dir), out, checkpoint):
        run_to_end(query)
    return S.category_revenue_result(spark, out)


def streaming_warehouse_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-warehouse header revenue kept current from the header stream."""
    from shelfwise.streaming import aggregates as S
    from shelfwise.streaming.changelog import run_to_end

    out, checkpoint = _stream_dirs(spark, "streaming_warehouse_revenue", data_dir)
    headers = S.header_stream(spark, _source(spark, data_dir, "salestransaction"))
    run_to_end(S.start_warehouse_revenue(headers, out, checkpoint))
    return S.warehouse_revenue_result(spark, out, _tables(spark, data_dir).warehouse)


def streaming_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running chain-wide units per product from the line stream."""
    from shelfwise.streaming import aggregates as S
    from shelfwise.streaming.changelog import run_to_end

    out, checkpoint = _stream_dirs(spark, "streaming_product_units", data_dir)
    lines = S.line_stream(spark, _source(spark, data_dir, "salestransactionitem"))
    run_to_end(S.start_product_units(lines, out, checkpoint))
    return S.product_units_result(spark, out)


def streaming_daily_warehouse_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily header revenue per warehouse by event day from the header stream."""
    from shelfwise.streaming import aggregates as S
    from shelfwise.streaming.changelog import run_to_end

    out, checkpoint = _stream_dirs(spark, "streaming_daily_warehouse_revenue", data_dir)
    headers = S.header_stream(spark, _source(spark, data_dir, "salestransaction"))
    run_to_end(S.start_daily_warehouse_revenue(headers, out, checkpoint))
    return S.daily_warehouse_revenue_result(spark, out)


def _assembly(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Run the receipt assembly to the end of both streams; return its two folders."""
    from shelfwise.streaming import aggregates as S
    from shelfwise.streaming.assembly import start_receipt_assembly
    from shelfwise.streaming.changelog import run_to_end

    out, checkpoint = _stream_dirs(spark, "receipt_assembly", data_dir)
    headers = S.header_stream(spark, _source(spark, data_dir, "salestransaction"))
    lines = S.line_stream(spark, _source(spark, data_dir, "salestransactionitem"))
    run_to_end(start_receipt_assembly(headers, lines, out, checkpoint))
    return out, checkpoint


def receipt_assembly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole receipts from a stream of headers and one of lines, whichever comes first."""
    from shelfwise.streaming.assembly import assembled_receipts

    out, _ = _assembly(spark, data_dir)
    return assembled_receipts(spark, out)


def waiting_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that the receipt assembly has read but whose header has not come."""
    from shelfwise.streaming.assembly import waiting_lines

    return waiting_lines(spark, *_assembly(spark, data_dir))


# --- approximate answers and market-basket analysis ---

def approx_receipts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct receipts per category, exact for small categories."""
    from shelfwise.plans.approximate import approx_receipts_per_category as approx

    return approx(_tables(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least 1% of receipt lines, from one pass over the lines."""
    from shelfwise.plans.approximate import approx_top_products as top

    return top(_tables(spark, data_dir))


def approx_receipt_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt totals per region."""
    from shelfwise.plans.approximate import approx_receipt_value_quantiles as quantiles

    return quantiles(_tables(spark, data_dir))


def frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together on at least 0.1% of baskets."""
    from shelfwise.plans.baskets import frequent_product_pairs as pairs

    return pairs(_tables(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules X -> y from frequent product sets (support 0.1%, confidence 20%)."""
    from shelfwise.plans.baskets import association_rules as rules

    return rules(_tables(spark, data_dir))


def supplier_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped by shared supply relations."""
    from shelfwise.plans.components import supplier_product_components as components

    return components(_tables(spark, data_dir))


# --- forecasting, segmentation and learned scoring ---

def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week unit forecast per stock position from a 26-week linear trend."""
    from shelfwise.plans.forecast import product_demand_forecast as forecast

    return forecast(_tables(spark, data_dir))


def product_sales_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products clustered into four sales segments."""
    from shelfwise.plans.segments import product_sales_segments as segments

    return segments(_tables(spark, data_dir))


def promotion_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned risk that each stock position sells nothing over the next 90 days."""
    from shelfwise.plans.scoring import promotion_scoring_model as score

    return score(_tables(spark, data_dir))


# --- reports over the first week of sales ---

def _first_week(tables: Tables):
    from datetime import timedelta

    from shelfwise.operators.filters import Filters
    from shelfwise.plans.lookups import date_bounds

    first = date_bounds(tables.salestransaction).first()["min_date"]
    if first is None:
        return Filters()
    return Filters(start_date=first, end_date=first + timedelta(days=6))


def warehouse_performance_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse ranking over the first seven days of sales.

    A narrow range shows the date rules the full range hides: warehouses
    that never sold stay with zero, those that sold only later disappear.
    """
    tables = _tables(spark, data_dir)
    return reports.warehouse_performance(tables, _first_week(tables))


def promotion_candidates_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion labels from units sold in the first seven days of sales.

    Products whose sales all fall after the first week drop out rather than
    being called dead stock; lines without a dated header still count.
    """
    tables = _tables(spark, data_dir)
    return reports.promotion_candidates(tables, _first_week(tables))


def reorder_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested order units per restock alert row from forecast demand over lead time."""
    from shelfwise.plans.forecast import reorder_quantities as reorder

    return reorder(_tables(spark, data_dir))
