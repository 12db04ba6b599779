"""Figures, chart series and filter choices on the hand-made chain."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from shelfwise.operators.filters import Filters
from shelfwise.plans import reports as R
from shelfwise.plans.dashboard import dashboard_refresh, headline_figures

JANUARY = Filters(start_date=date(2024, 1, 1), end_date=date(2024, 1, 31))
d = Decimal


def test_dashboard_refresh_figures(spark, fixture_tables, tmp_path):
    figures = {(r.tab, r.metric): r.value for r in
               dashboard_refresh(fixture_tables, JANUARY, str(tmp_path / "dash")).collect()}
    assert len(figures) == 13
    assert figures[("category", "total")] == d("290.00")
    assert figures[("warehouse", "rows")] == d("4.00")
    assert figures[("restock", "alerted")] == d("6.00")
    assert figures[("promotion", "flagged")] == d("5.00")


def test_dashboard_defaults_to_the_data_own_dates(spark, fixture_tables, tmp_path):
    figures = {(r.tab, r.metric): r.value for r in
               dashboard_refresh(fixture_tables, Filters(), str(tmp_path / "dash")).collect()}
    # Default range 2024-01-01..2024-02-01 includes Dune's February receipt.
    assert figures[("warehouse", "rows")] == d("5.00")


def test_headline_figures_of_empty_reports_are_zero(spark, fixture_tables):
    books = Filters(category="Books")
    written = {name: fn(fixture_tables, books) for name, fn in (
        ("category_revenue", R.category_revenue), ("warehouse_performance", R.warehouse_performance),
        ("restock_alerts", R.restock_alerts),
        ("warehouse_category_revenue", R.warehouse_category_revenue),
        ("promotion_candidates", R.promotion_candidates))}
    figures = {(r.tab, r.metric): r.value for r in headline_figures(written).collect()}
    assert figures[("category", "highest")] == d("0.00")
    assert figures[("promotion", "flagged")] == d("0.00")


def test_grouped_totals_and_receipt_counts(fixture_tables):
    from shelfwise.operators.aggregates import (
        distinct_transaction_count,
        grouped_sales_totals,
        matched_transaction_count,
    )
    from shelfwise.operators.joins import sales_lines, warehouse_transactions

    lines = sales_lines(fixture_tables, JANUARY)
    totals = {r.category_name: (r.revenue, r.units) for r in
              grouped_sales_totals(lines, ["category_name"]).collect()}
    assert totals["Grocery"] == (d("30.00"), 3)
    receipts = {r.category_name: r.transaction_count for r in
                distinct_transaction_count(lines, ["category_name"]).collect()}
    assert receipts == {"Apparel": 2, "Garden": 2, "Grocery": 1}
    joined = warehouse_transactions(fixture_tables, JANUARY)
    counted = {r.warehouse_name: r.n for r in joined.groupBy("warehouse_name").agg(
        matched_transaction_count("transaction_count").alias("n")).collect()}
    assert counted["Cedar"] == 0 and counted["Alder"] == 1


def test_extreme_row_skips_nulls_and_breaks_ties(fixture_tables):
    from shelfwise.operators.ordering import extreme_row

    perf = R.warehouse_performance(fixture_tables, JANUARY)
    top = extreme_row(perf, "total_revenue", True, ["warehouse_name"]).collect()
    assert [(r.warehouse_name, r.total_revenue) for r in top] == [("Alder", d("150.00"))]
    low = extreme_row(perf, "total_revenue", False, ["warehouse_name"]).collect()
    assert [r.warehouse_name for r in low] == ["Cedar"]
