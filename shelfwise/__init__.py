"""shelfwise: retail sales and inventory analytics as lazy Spark DataFrame jobs.

The library reads the eight tables of a retail chain (warehouses, categories,
products, suppliers, supply relations, stock, receipt headers and receipt
lines) and answers five questions with Spark's built-in operators: which
categories earn most, how warehouses rank, what needs restocking, which
warehouse/category pairs lag, and what should be promoted.  Around those
reports sit summaries, data-quality audits, trend and basket analytics,
approximate variants, loaders, writers and streaming jobs.

Every report is a function from DataFrames to a DataFrame; nothing is
collected to the driver, so the same code runs on a laptop or a cluster.
"""

from shelfwise.operators.filters import ALL, Filters
from shelfwise.sources.tables import Tables, read_tables

__all__ = ["ALL", "Filters", "Tables", "read_tables"]
