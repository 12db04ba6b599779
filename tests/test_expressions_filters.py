"""Scalar rules and filter predicates, including their NULL and boundary cases."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from conftest import plan_text
from pyspark.sql import functions as F

from shelfwise.functions import expressions as X
from shelfwise.operators.filters import (
    ALL,
    Filters,
    date_range_filter,
    date_range_or_null_filter,
    dimension_filter,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_rounding_is_half_away_from_zero(spark):
    got = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),)], "x decimal(10,3)") \
        .select(X.round_money("x").alias("r")).collect()
    assert [r.r for r in got] == [Decimal("2.35"), Decimal("-2.35")]


@pytest.mark.parametrize("stock,reorder,expected", [
    (0, 10, "Out of Stock"),
    (0, None, "Out of Stock"),
    (-1, 10, "Restock Now"),
    (9, 10, "Restock Now"),
    (10, 10, "Monitor Closely"),
    (15, 10, "Monitor Closely"),
    (16, 10, "Healthy"),
    (None, 10, "Healthy"),
    (5, None, "Healthy"),
    (2147483647, 2147483647, "Monitor Closely"),
])
def test_inventory_status(spark, stock, reorder, expected):
    got = one(spark, X.inventory_status("s", "r"), "s int, r int", (stock, reorder))
    assert got == expected


@pytest.mark.parametrize("stock,reorder,units,details,expected", [
    (20, 10, 0, '{"season": "Winter"}', "Potential Dead Stock"),
    (20, 10, 3, '{"season": "WINTER"}', "Seasonal Promotion Candidate"),
    (20, 10, 3, '{"season": "Summer", "winterized": false}', "Seasonal Promotion Candidate"),
    (20, 10, 3, '{"season": "summer"}', "Seasonal Inventory Review"),
    (20, 10, 3, None, "No Immediate Promotion Needed"),
    (10, 10, 0, '{"season": "Winter"}', "No Immediate Promotion Needed"),
    (None, 10, 0, '{"season": "Winter"}', "No Immediate Promotion Needed"),
    (20, None, 0, '{"season": "Winter"}', "No Immediate Promotion Needed"),
])
def test_promotion_recommendation(spark, stock, reorder, units, details, expected):
    expr = X.promotion_recommendation("s", "r", "u", "d")
    got = one(spark, expr, "s int, r int, u long, d string", (stock, reorder, units, details))
    assert got == expected


def test_label_and_amount_formatting(spark):
    df = spark.createDataFrame([("Alder", "Garden", Decimal("1234.5")), ("Alder", None, Decimal("-7"))],
                               "w string, c string, v decimal(20,2)")
    got = df.select(X.warehouse_category_label("w", "c").alias("l"), X.format_amount("v").alias("f"),
                    X.display_name("c").alias("n")).collect()
    assert [tuple(r) for r in got] == [("Alder - Garden", "1,234.50", "Garden"),
                                       (None, "-7.00", "None")]


def test_filters_reject_start_after_end_and_accept_equal_dates():
    with pytest.raises(ValueError):
        Filters(start_date=date(2024, 2, 1), end_date=date(2024, 1, 31))
    same = Filters(start_date="2024-01-31", end_date="2024-01-31")
    assert same.start_date == same.end_date == date(2024, 1, 31)


def test_all_is_a_sentinel_and_null_passes_only_under_all(spark):
    df = spark.createDataFrame([("All",), ("West",), (None,)], "region string")
    assert dimension_filter(df, Filters(), region_col="region").count() == 3
    picked = dimension_filter(df, Filters(region="West"), region_col="region").collect()
    assert [r.region for r in picked] == ["West"]
    assert dimension_filter(df, Filters(region=ALL), region_col="region").count() == 3


def test_date_ranges_include_both_ends_and_treat_null_differently(spark):
    rows = [(datetime(2024, 1, 1, 0, 0, 0),), (datetime(2024, 1, 31, 23, 59, 59),),
            (datetime(2024, 2, 1, 0, 0, 0),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    strict = date_range_filter(df, "ts", date(2024, 1, 1), date(2024, 1, 31))
    assert strict.count() == 2
    lenient = date_range_or_null_filter(df, "ts", date(2024, 1, 1), date(2024, 1, 31))
    assert lenient.count() == 3
    open_range = date_range_filter(df, "ts", None, None)
    assert open_range.count() == 3


def test_date_bounds_reach_the_parquet_scan(spark, data_root):
    from shelfwise.sources.tables import read_tables

    tables = read_tables(spark, f"{data_root}/sf0.001")
    df = date_range_filter(tables.salestransaction, "transactiondate", date(2022, 3, 1),
                           date(2022, 3, 3))
    plan = plan_text(df)
    assert "GreaterThanOrEqual(transactiondate,2022-03-01T00:00)" in plan
    assert "LessThan(transactiondate,2022-03-04T00:00)" in plan
    assert df.filter(F.col("transactiondate") >= "2022-03-04").count() == 0
