"""The dashboard's figures straight from a configured database, and reports exported for a choice."""

from __future__ import annotations

import pytest
from conftest import make_tables
from test_sources_writers import DERBY, _derby_with

from shelfwise.operators.filters import Filters
from shelfwise.plans import reports
from shelfwise.plans.dashboard import FILTERED_REPORTS, dashboard_from_database, dashboard_refresh, filtered_report_export


def test_figures_equal_those_of_the_same_tables(spark, fixture_tables, tmp_path):
    url, properties = _derby_with(spark, fixture_tables)
    figures = {tuple(row) for row in dashboard_from_database(spark, url, properties, f"{tmp_path}/a").collect()}
    assert len(figures) == 13
    assert figures == {tuple(row) for row in dashboard_refresh(fixture_tables, Filters(), f"{tmp_path}/b").collect()}


def test_no_figures_without_a_database_or_a_table(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)not found|XJ004"):
        dashboard_from_database(spark, "jdbc:derby:memory:missing", {"driver": DERBY}, str(tmp_path))
    url = "jdbc:derby:memory:no_tables;create=true"
    with pytest.raises(Exception, match="(?i)does not exist"):
        dashboard_from_database(spark, url, {"driver": DERBY}, str(tmp_path))


def test_export_writes_each_report_for_the_choice(spark, tmp_path):
    tables = make_tables(spark)
    choice = Filters(region="West", start_date="2024-01-01", end_date="2024-01-31")
    counts = {row.report_name: row.row_count for row in filtered_report_export(tables, choice, str(tmp_path)).collect()}
    assert counts == {name: report(tables, choice).count() for name, report in FILTERED_REPORTS}
    written = spark.read.parquet(f"{tmp_path}/category_revenue/*").collect()
    assert sorted(map(tuple, written), key=repr) == sorted(map(tuple, reports.category_revenue(tables, choice).collect()), key=repr)
