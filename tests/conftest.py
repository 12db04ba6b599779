"""Shared test fixtures: a local Spark session, a hand-made retail chain and data paths.

The hand-made chain is small enough to work out every report by hand.  Each
row is there to expose one rule: a warehouse that never sold, one that sold
only in February, a NULL region, a product with two suppliers, one with
none, stock exactly at the alert threshold, a receipt without a warehouse,
one without a date and a line without a header.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from shelfwise.schema import SCHEMAS
from shelfwise.session import build_session
from shelfwise.sources.tables import Tables, tables_from_frames


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    session = build_session(
        master="local[4]",
        app_name="shelfwise-tests",
        shuffle_partitions=4,
        checkpoint_dir=checkpoints,
        conf={"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4",
              "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="shelfwise-warehouse-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 samples."""
    return os.environ["TEST_DATA_DIR"]


def d(text: str) -> Decimal:
    return Decimal(text)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


FIXTURE_ROWS = {
    "warehouse": [
        (1, "Alder", "Seattle", "West"),
        (2, "Birch", "Portland", "West"),
        (3, "Cedar", "Fresno", "West"),
        (4, "Dune", "Boston", "East"),
        (5, "Elm", "Austin", None),
    ],
    "category": [
        (10, "Grocery", "D1"),
        (20, "Apparel", "D2"),
        (30, "Garden", "D3"),
        (40, "Books", "D4"),
    ],
    "product": [
        (100, "Rice", 10, '{"size": "10kg"}'),
        (101, "Parka", 20, '{"season": "WINTER"}'),
        (102, "Hose", 30, '{"season": "summer"}'),
        (103, "Tarp", 30, '{"season": "Summer", "winterized": false}'),
        (104, "Scarf", 20, '{"season": "Winter"}'),
        (105, "Tea", 10, None),
        (106, "Rake", 30, "{}"),
    ],
    "supplier": [(1, "Acme"), (2, "Bolt")],
    "productsupplier": [(100, 1, 7), (100, 2, 14), (102, 1, 3)],
    "inventory": [
        (1, 100, 0, 10),
        (1, 101, 50, 10),
        (1, 102, 15, 10),
        (1, 104, 30, 10),
        (2, 100, 9, 10),
        (2, 103, 16, 10),
        (2, 105, 10, 10),
        (3, 101, 40, 10),
        (4, 106, 25, 10),
        (5, 105, 0, None),
    ],
    "salestransaction": [
        (1, 1, ts("2024-01-01 00:00:00"), d("100.00")),
        (2, 1, ts("2024-01-31 23:59:59"), d("50.00")),
        (3, 2, ts("2024-01-15 12:00:00"), d("150.00")),
        (4, 4, ts("2024-02-01 00:00:00"), d("70.00")),
        (5, 5, None, d("20.00")),
        (6, None, ts("2024-01-10 09:00:00"), d("5.00")),
    ],
    "salestransactionitem": [
        (1, 100, 2, d("20.00")),
        (1, 105, 1, d("10.00")),
        (1, 101, 1, d("60.00")),
        (2, 102, 2, d("50.00")),
        (3, 101, 2, d("120.00")),
        (3, 103, 1, d("30.00")),
        (4, 106, 7, d("70.00")),
        (5, 100, 2, d("20.00")),
        (6, 105, 1, d("5.00")),
        (99, 100, 4, d("40.00")),
    ],
}


def make_tables(spark: SparkSession, rows: dict | None = None, **extra_rows) -> Tables:
    """Typed tables from the fixture rows, with rows appended per table."""
    rows = {k: list(v) for k, v in (rows or FIXTURE_ROWS).items()}
    for name, more in extra_rows.items():
        rows[name] = rows[name] + list(more)
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return tables_from_frames(frames)


@pytest.fixture(scope="session")
def fixture_tables(spark) -> Tables:
    return make_tables(spark)


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
