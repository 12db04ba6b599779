"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os
import random
import re
from datetime import date

import pytest
from conftest import plan_text

from shelfwise import jobs
from shelfwise.session import INITIAL_PARTITIONS, LEAST_PARTITIONS

REPORTS = [
    "category_revenue", "warehouse_performance", "restock_alerts", "warehouse_category_revenue",
    "promotion_candidates", "category_revenue_all", "warehouse_performance_all",
    "restock_alerts_all", "warehouse_category_revenue_all", "promotion_candidates_all",
    "report_metric_summary", "category_strongest_weakest", "alert_counts", "stock_vs_reorder",
    "category_revenue_share", "region_category_rollup", "top_products_per_category",
    "product_revenue_pareto", "days_of_cover", "monthly_category_revenue",
]


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _path_to_first_join(plan: str, table: str) -> list[str]:
    """Operator lines from the scan of ``table`` up to the first join above it."""
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines)
                if "FileScan" in line and f"/{table}.parquet" in line)
    depth = len(lines[scan]) - len(lines[scan].lstrip(" :+-"))
    path = []
    for line in reversed(lines[:scan]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            path.append(line.strip(" :+-"))
            depth = indent
            if "Join" in line:
                break
    return path


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_report_plans(spark, sf, name):
    plan = plan_text(getattr(jobs, name)(spark, sf), "extended")
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_promotion_aggregates_sales_before_meeting_stock(spark, sf):
    plan = plan_text(jobs.promotion_candidates_all(spark, sf), "simple")
    path = _path_to_first_join(plan, "salestransactionitem")
    assert path[-1].split(" ")[0].endswith("Join")
    assert any(step.startswith("HashAggregate(keys=[productid") for step in path[:-1])


def test_warehouse_ranking_aggregates_headers_before_the_outer_join(spark, sf):
    plan = plan_text(jobs.warehouse_performance_all(spark, sf), "simple")
    path = _path_to_first_join(plan, "salestransaction")
    assert any(step.startswith("HashAggregate(keys=[warehouseid") for step in path[:-1])


@pytest.mark.parametrize("name", ["category_revenue", "warehouse_category_revenue",
                                  "restock_alerts_all", "promotion_candidates"])
def test_only_proven_small_dimensions_are_broadcast_when_planned(spark, sf, name):
    plan = plan_text(getattr(jobs, name)(spark, sf), "simple")
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            scan = next(x for x in lines[i:] if "FileScan" in x)
            assert "/warehouse.parquet" in scan or "/category.parquet" in scan, scan


def test_top_k_limits_each_group_before_the_shuffle(spark, sf):
    plan = plan_text(jobs.top_products_per_category(spark, sf), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_exact_distinct_counts_are_two_level_aggregates(spark, sf):
    plan = plan_text(jobs.category_revenue_all(spark, sf), "simple")
    assert "partial_count(distinct transactionid" in plan
    assert "keys=[category_name#" in plan and "transactionid#" in plan


@pytest.mark.parametrize("name", ["category_revenue_all", "warehouse_category_revenue", "warehouse_category_revenue_all",
                                  "region_category_rollup", "sales_lines_enriched_view"])
def test_lines_are_exchanged_by_product_and_then_by_receipt_only(spark, sf, name):
    """Distinct receipts are counted where the header join left the lines."""
    plan = plan_text(getattr(jobs, name)(spark, sf), "simple")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert not any("transactionid#" in line and "category_name#" in line for line in exchanges)
    assert plan.index("hashpartitioning(transactionid#") < plan.index("hashpartitioning(productid#")


def test_lines_are_grouped_by_numbers_of_warehouses_and_categories(spark, sf):
    """Sums of equal names meet under one number; texts would take most of a task's memory."""
    plan = plan_text(jobs.warehouse_category_revenue(spark, sf), "simple")
    grouped = [line for line in plan.splitlines() if "HashAggregate(" in line and "transactionid#" in line]
    assert grouped and not any("warehouse_name#" in line or "category_name#" in line for line in grouped)


def test_headers_are_exchanged_without_names_of_warehouses(spark, sf):
    """Each receipt carries its warehouse's id; the few names are added where the lines meet their receipts."""
    plan = plan_text(jobs.sales_lines_enriched_view(spark, sf), "simple")
    headers = re.search(r"Exchange hashpartitioning\(transactionid#.*?FileScan parquet \[transactionid[^\n]*", plan[plan.rindex(
        "Exchange hashpartitioning(transactionid#"):], re.S)[0]
    assert "warehouseid#" in headers and "LeftSemi" in headers
    assert not re.search(r"Project \[[^\n]*warehouse_name#", headers.split("BroadcastExchange")[0])


def test_salted_join_equals_plain_join_and_spreads_the_hot_key(spark):
    from shelfwise.operators.joins import hot_keys, salted_join

    # Made-up skew: key 1 holds about 40% of the rows; key NULL and key 9 match nothing.
    big = spark.createDataFrame(
        [(1 if i % 5 < 2 else i % 7, i) for i in range(3000)] + [(None, -1), (9, -2)],
        "k long, v long")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(7)], "k long, name string")
    hot = hot_keys(big, "k", 0.2)
    assert 1 in hot
    salted = salted_join(big, small, "k", "inner", hot, salts=8, spread_by=["v"])
    plain = big.join(small, "k", "inner")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    left = salted_join(big, small, "k", "left", hot, salts=8, spread_by=["v"])
    assert left.count() == big.count()
    # Tiny inputs would be coalesced into one partition or broadcast; switch that
    # off to see where the hot key's rows go.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled",
                                             "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        spread = salted_join(big, small, "k", "inner", hot, salts=8, spread_by=["v"])
        per_task = spread.filter("k = 1").rdd.glom().map(len).collect()
        unsalted = plain.filter("k = 1").rdd.glom().map(len).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(1 for n in per_task if n > 0) > 1
    assert sum(1 for n in unsalted if n > 0) == 1


def test_no_hot_key_means_a_plain_join(spark):
    from shelfwise.operators.joins import hot_keys, salted_join

    flat = spark.createDataFrame([(i % 500, i) for i in range(2000)], "k long, v long")
    small = spark.createDataFrame([(k, k) for k in range(500)], "k long, w long")
    hot = hot_keys(flat, "k", 0.05)
    assert hot == []
    assert "_salt" not in plan_text(salted_join(flat, small, "k", "inner", hot), "simple")


def test_exchanges_begin_with_many_parts(spark, sf):
    """A session made for few cores still deals receipt lines to many tasks; a chosen number of parts stays."""
    chosen = spark.conf.get(INITIAL_PARTITIONS)
    try:
        jobs.warehouse_category_revenue(spark, sf)
        assert spark.conf.get(INITIAL_PARTITIONS) == chosen
        spark.conf.unset(INITIAL_PARTITIONS)
        plan = plan_text(jobs.warehouse_category_revenue(spark, sf))
        assert f", {LEAST_PARTITIONS})" in plan
    finally:
        spark.conf.set(INITIAL_PARTITIONS, chosen)


def _tasks_for_lines(df):
    return set(re.findall(r"hashpartitioning\(transactionid#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_text(df)))
