"""Refreshing the dashboard for one filter choice, and exporting the all-time reports.

A refresh validates the choice, fills in defaults (every dimension ``All``,
the data's own first and last sales day), writes the five filtered reports
and computes the headline figures from what was written, so each report is
computed once however many figures are drawn from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.filters import Filters
from shelfwise.plans import lookups, reports, summaries
from shelfwise.sources.jdbc import extracted_tables
from shelfwise.sources.tables import Tables
from shelfwise.sources.writing import publish, written_counts

VALUE_TYPE = "decimal(38,2)"

FILTERED_REPORTS = [
    ("category_revenue", reports.category_revenue),
    ("warehouse_performance", reports.warehouse_performance),
    ("restock_alerts", reports.restock_alerts),
    ("warehouse_category_revenue", reports.warehouse_category_revenue),
    ("promotion_candidates", reports.promotion_candidates),
]

ALL_TIME_REPORTS = [
    ("category_revenue_all", reports.category_revenue_all),
    ("warehouse_performance_all", reports.warehouse_performance_all),
    ("restock_alerts_all", reports.restock_alerts_all),
    ("warehouse_category_revenue_all", reports.warehouse_category_revenue_all),
    ("promotion_candidates_all", reports.promotion_candidates_all),
]


def resolve_defaults(tables: Tables, filters: Filters) -> Filters:
    """Fill a missing date bound with the data's own first or last sales day."""
    if filters.start_date is not None and filters.end_date is not None:
        return filters
    bounds = lookups.date_bounds(tables.salestransaction).first()
    start: date | None = filters.start_date or bounds["min_date"]
    end: date | None = filters.end_date or bounds["max_date"]
    return filters.with_dates(start, end)


def _figure(tab: str, metric: str, value) -> list:
    return [F.lit(tab).alias("tab"), F.lit(metric).alias("metric"),
            value.cast(VALUE_TYPE).alias("value")]


def headline_figures(written: dict[str, DataFrame]) -> DataFrame:
    """The thirteen (tab, metric, value) figures shown above the five reports."""
    parts = []
    for tab, report, measure in (("category", "category_revenue", "total_revenue"),
                                 ("warehouse", "warehouse_performance", "total_revenue"),
                                 ("warehouse_category", "warehouse_category_revenue",
                                  "category_revenue")):
        tiles = summaries.metric_summary(written[report], measure)
        parts += [tiles.select(*_figure(tab, "rows", F.col("row_count"))),
                  tiles.select(*_figure(tab, "total", F.col("total"))),
                  tiles.select(*_figure(tab, "highest", F.col("highest")))]
    alerts = summaries.alert_counts(written["restock_alerts"])
    parts += [alerts.select(*_figure("restock", "alerted", F.col("alerted_items"))),
              alerts.select(*_figure("restock", "restock_now", F.col("restock_now"))),
              alerts.select(*_figure("restock", "out_of_stock", F.col("out_of_stock")))]
    flagged = summaries.flagged_promotion_count(written["promotion_candidates"])
    parts.append(flagged.select(*_figure("promotion", "flagged", F.col("flagged_count"))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_refresh(tables: Tables, filters: Filters, out_root: str,
                      namespace: str | None = None) -> DataFrame:
    """Write the five filtered reports for ``filters`` and return their figures."""
    resolved = resolve_defaults(tables, filters)
    written = {}
    for name, report in FILTERED_REPORTS:
        _, written[name] = publish(report(tables, resolved), out_root, name, namespace)
    return headline_figures(written)


def _export(reports_by_name: list[tuple[str, DataFrame]], out_root: str, namespace: str | None) -> DataFrame:
    """Write each report, sorted as it states, to its own folder and count the rows written."""
    return written_counts([(name, publish(report, out_root, name, namespace)[1]) for name, report in reports_by_name],
                          "report_name")


def filtered_report_export(tables: Tables, filters: Filters, out_root: str,
                           namespace: str | None = None) -> DataFrame:
    """Write the five reports for a filter choice; a missing day is the first or last sales day."""
    resolved = resolve_defaults(tables, filters)
    return _export([(name, report(tables, resolved)) for name, report in FILTERED_REPORTS], out_root, namespace)


def all_time_report_export(tables: Tables, out_root: str,
                           namespace: str | None = None) -> DataFrame:
    """Write the five all-time reports and count their rows."""
    return _export([(name, report(tables)) for name, report in ALL_TIME_REPORTS], out_root, namespace)


def dashboard_from_database(spark: SparkSession, url: str, properties: dict[str, str], out_root: str) -> DataFrame:
    """Copy a database's eight tables, then compute the dashboard's figures from the copy."""
    return dashboard_refresh(extracted_tables(spark, url, properties, f"{out_root}/tables"), Filters(), out_root)
