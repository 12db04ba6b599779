"""Grouped measures of the reports.

Revenue is summed as decimal and rounded once, after summing.  Receipt counts
are exact distinct counts, which Spark plans as a two-level aggregation keyed
by (group, receipt) so that no single group has to gather its receipts in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import round_money

REVENUE_TYPE = "decimal(29,2)"


def zero_filled_sum(c: Column | str) -> Column:
    """A sum that is 0 when there is nothing (or only NULL) to add."""
    return F.coalesce(F.sum(c), F.lit(0))


def sales_measures(revenue: str, units: str, receipts: str) -> list[Column]:
    """Rounded line revenue, units and distinct receipts (A1 and A2)."""
    return [
        round_money(F.sum("subtotal")).cast(REVENUE_TYPE).alias(revenue),
        F.sum("quantity").cast("long").alias(units),
        F.count_distinct("transactionid").alias(receipts),
    ]


def grouped_sales_totals(lines: DataFrame, keys: Sequence[str],
                         revenue: str = "revenue", units: str = "units") -> DataFrame:
    """Unrounded line revenue and units per group; an all-NULL group stays NULL."""
    return lines.groupBy(*keys).agg(
        F.sum("subtotal").alias(revenue), F.sum("quantity").cast("long").alias(units)
    )


def distinct_transaction_count(lines: DataFrame, keys: Sequence[str],
                               name: str = "transaction_count") -> DataFrame:
    """Exact number of distinct receipts per group (not additive across groups)."""
    return lines.groupBy(*keys).agg(F.count_distinct("transactionid").alias(name))


def matched_transaction_count(c: str = "transactionid") -> Column:
    """Counts non-NULL receipt ids, so an unmatched outer-join row counts 0."""
    return F.count(c)


PROMOTION_KEYS = [
    "warehouse_name", "location", "region", "productid", "product_name", "category_name",
    "stockquantity", "reorderlevel", "product_details",
]


def units_sold_by_position(joined: DataFrame, units_col: str = "product_units") -> DataFrame:
    """Zero-filled units per promotion position (nine keys, NULLs group together).

    Stock rows equal on all nine keys merge, and their units add up, so m equal
    rows show m times the product's units.
    """
    return joined.groupBy(*PROMOTION_KEYS).agg(zero_filled_sum(units_col).cast("long")
                                               .alias("units_sold"))
