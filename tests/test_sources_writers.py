"""Loading, writing, merging, parameterized SQL and the JDBC extract."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.filters import Filters
from shelfwise.plans.dashboard import all_time_report_export
from shelfwise.schema import EXPORTED_NAMES, SALESTRANSACTION, SCHEMAS
from shelfwise.sources.tables import read_tables


def _write_raw(spark, tables, folder):
    for logical, df in tables.items():
        df.write.parquet(f"{folder}/{EXPORTED_NAMES[logical]}.parquet")


def test_load_casts_wider_source_types_and_drops_extra_columns(spark, fixture_tables, tmp_path):
    raw = tmp_path / "raw"
    _write_raw(spark, fixture_tables.with_table(
        "salestransactionitem",
        fixture_tables.salestransactionitem.select(
            "transactionid", "productid", F.col("quantity").cast("double").alias("quantity"),
            F.col("subtotal").cast("double").alias("subtotal"), F.lit("x").alias("extra"))),
        raw)
    tables = read_tables(spark, str(raw), validate=True)
    assert tables.salestransactionitem.columns == ["transactionid", "productid", "quantity", "subtotal"]
    assert dict(tables.salestransactionitem.dtypes)["subtotal"] == "decimal(18,2)"


def test_export_writes_sorted_reports(spark, fixture_tables, tmp_path):
    counts = {r.report_name: r.row_count for r in
              all_time_report_export(fixture_tables, str(tmp_path / "export")).collect()}
    assert counts == {"category_revenue_all": 3, "warehouse_performance_all": 5,
                      "restock_alerts_all": 6, "warehouse_category_revenue_all": 7,
                      "promotion_candidates_all": 10}
    written = spark.table("promotion_candidates_all").collect()
    assert [r.product_name for r in written][:2] == ["Rake", "Tea"]


def _headers(spark, rows):
    return spark.createDataFrame(rows, SALESTRANSACTION)


# An in-memory Derby database inside the test's own JVM stands in for the
# operational database: no server, no port, visible to this process only.
DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _derby_with(spark, tables):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": DERBY}
    for logical, df in tables.items():
        df.write.jdbc(url, EXPORTED_NAMES[logical], properties=props)
    return url, props


def test_declared_schema_read_matches_validated_read(spark, data_root):
    fast = read_tables(spark, f"{data_root}/sf0.001")
    checked = read_tables(spark, f"{data_root}/sf0.001", validate=True)
    for name in SCHEMAS:
        assert getattr(fast, name).schema == getattr(checked, name).schema
        assert getattr(fast, name).count() == getattr(checked, name).count()
