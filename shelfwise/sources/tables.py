"""The eight retail tables as one bundle of typed DataFrames.

``read_tables`` scans a folder of Parquet tables (or catalog tables under a
namespace).  By default it reads with the declared schemas, which needs no
schema-discovery job; with ``validate=True`` it discovers each file's own
schema, fails on a missing column and casts every column to its declared
type, as the loading job does once for raw exports.  Casting to a type a
column already has is removed by the optimizer, so filters and column
pruning still reach the Parquet scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shelfwise.schema import EXPORTED_NAMES, SCHEMAS

# Dimension tables hold a few hundred rows at every scale.  They are
# broadcast only after a run-time check proves they are at most this many
# rows; above it, joins fall back to Spark's shuffle joins.
BROADCAST_ROW_LIMIT = 200_000


class MissingColumnError(ValueError):
    """A source table lacks a declared column."""


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns, cast to the declared types, drop the rest."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks column(s): {', '.join(missing)}")
    return df.select(
        [F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


# Size proofs already made, keyed by the exact list of input files (files of
# a table are replaced, never edited in place, so a new file list is a new key).
_PROVEN: dict[tuple[tuple[str, ...], int], bool] = {}


def is_provably_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    files = tuple(sorted(df.inputFiles()))
    key = (files, max_rows)
    if files and key in _PROVEN:
        return _PROVEN[key]
    small = df.limit(max_rows + 1).count() <= max_rows
    if files:
        _PROVEN[key] = small
    return small


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it provably has at most ``max_rows`` rows.

    A larger input is returned unmarked, so the join is planned as a shuffle
    join instead.
    """
    return F.broadcast(df) if is_provably_small(df, max_rows) else df


@dataclass(frozen=True)
class Tables:
    """Typed DataFrames of the eight retail tables, by logical name."""

    warehouse: DataFrame
    category: DataFrame
    product: DataFrame
    supplier: DataFrame
    productsupplier: DataFrame
    inventory: DataFrame
    salestransaction: DataFrame
    salestransactionitem: DataFrame
    _small: dict = field(default_factory=dict, compare=False, repr=False)

    def names(self) -> list[str]:
        return [f.name for f in fields(self) if not f.name.startswith("_")]

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in self.names()]

    def small(self, name: str) -> DataFrame:
        """A dimension table, broadcast-marked once its size is proven small."""
        if name not in self._small:
            self._small[name] = bounded_broadcast(getattr(self, name))
        return self._small[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return replace(self, **{name: df}, _small={})

    def register_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view under its exported name."""
        for name, df in self.items():
            df.createOrReplaceTempView(prefix + EXPORTED_NAMES[name])


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build a bundle from DataFrames keyed by logical or exported name."""
    by_logical = {}
    for logical, exported in EXPORTED_NAMES.items():
        df = frames.get(logical, frames.get(exported))
        if df is None:
            raise KeyError(f"missing table {logical}")
        by_logical[logical] = conform(df, SCHEMAS[logical], logical)
    return Tables(**by_logical)


def read_tables(spark: SparkSession, base_dir: str, file_format: str = "parquet",
                validate: bool = False) -> Tables:
    """Scan the eight tables stored as ``<base_dir>/<exported name>.<format>``.

    A folder without the extension is accepted too, as Spark writes tables as
    folders of part files.  ``validate`` discovers the stored schemas and
    rejects a missing column instead of reading it as NULL.
    """
    base = base_dir.rstrip("/")

    def open_table(item: tuple[str, str]) -> tuple[str, DataFrame]:
        logical, exported = item
        schema = None if validate else SCHEMAS[logical]
        return logical, _read_one(spark, base, exported, file_format, schema)

    # Opening a table lists its files on the driver; the eight listings are
    # independent, so they run side by side.
    with ThreadPoolExecutor(max_workers=len(EXPORTED_NAMES)) as pool:
        frames = dict(pool.map(open_table, EXPORTED_NAMES.items()))
    return tables_from_frames(frames)


def _reader(spark: SparkSession, file_format: str, schema: StructType | None):
    reader = spark.read.format(file_format)
    return reader.schema(schema) if schema is not None else reader


def _read_one(spark: SparkSession, base: str, exported: str, file_format: str,
              schema: StructType | None) -> DataFrame:
    last_error: Exception | None = None
    for path in _candidates(base, exported, file_format):
        try:
            return _reader(spark, file_format, schema).load(path)
        except AnalysisException as exc:
            last_error = exc
    raise FileNotFoundError(f"table {exported} not found under {base}") from last_error


def _candidates(base: str, exported: str, file_format: str) -> list[str]:
    return [f"{base.rstrip('/')}/{exported}.{file_format}", f"{base.rstrip('/')}/{exported}"]


def table_location(spark: SparkSession, base: str, exported: str,
                   file_format: str = "parquet") -> str:
    """The path of table ``exported`` under ``base``: ``<name>.<format>`` or ``<name>``."""
    logical = {v: k for k, v in EXPORTED_NAMES.items()}.get(exported)
    schema = SCHEMAS.get(logical) if logical else None
    last_error: Exception | None = None
    for path in _candidates(base, exported, file_format):
        try:
            _reader(spark, file_format, schema).load(path)
            return path
        except AnalysisException as exc:
            last_error = exc
    raise FileNotFoundError(f"table {exported} not found under {base}") from last_error


def read_catalog_tables(spark: SparkSession, namespace: str) -> Tables:
    """Read the eight tables registered in the catalog under ``namespace``."""
    frames = {
        logical: spark.table(f"{namespace}.{exported}")
        for logical, exported in EXPORTED_NAMES.items()
    }
    return tables_from_frames(frames)
