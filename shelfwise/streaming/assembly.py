"""Assembling whole receipts from a stream of headers and a stream of lines.

Both streams are joined on the receipt's id.  Spark keeps what it has read of
either side in its state store, so a line finds its header however much
earlier or later it arrives, and nothing expires.  The state lies on disk
(RocksDB), as it grows with the receipts.  Each line with a header is appended
once to a table of matched lines, from which receipts are put together.

Lines whose header is still missing are read from the stream's own state, so
that every line read so far is in either place.  Receipt ids are never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfwise.schema import SALESTRANSACTION, SALESTRANSACTIONITEM
from shelfwise.sources.writing import read_if_exists

KEY = "transactionid"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LINE_COLUMNS = [c for c in SALESTRANSACTIONITEM.names if c != KEY]


def start_receipt_assembly(headers: DataFrame, lines: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append each line together with its header to ``out`` as soon as both have been read."""
    spark = lines.sparkSession
    matched = lines.select(SALESTRANSACTIONITEM.names).join(headers.select(SALESTRANSACTION.names), KEY)
    writer = matched.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # a query keeps the settings it was started with
    try:
        return writer.start(out)
    finally:
        spark.conf.set(STATE_STORE, before)


def assembled_receipts(spark: SparkSession, out: str) -> DataFrame:
    """One row per header that has lines, with its lines sorted by product, quantity and subtotal, nulls first."""
    schema = StructType([*SALESTRANSACTIONITEM.fields, *[f for f in SALESTRANSACTION.fields if f.name != KEY]])
    matched = read_if_exists(spark, out)
    if matched is None:  # no line has met its header yet
        matched = spark.createDataFrame([], schema)
    return matched.groupBy(SALESTRANSACTION.names).agg(
        F.sort_array(F.collect_list(F.struct(*LINE_COLUMNS))).alias("lines"))


def waiting_lines(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """Lines read so far whose header has not come, each as often as it was read."""
    read = spark.read.format("statestore").option("joinSide", "left").load(checkpoint).select("value.*").select(
        SALESTRANSACTIONITEM.names)
    return read.join(assembled_receipts(spark, out).select(KEY), KEY, "left_anti")
