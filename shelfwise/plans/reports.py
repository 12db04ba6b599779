"""The five dashboard reports, in a filtered form and an all-time form.

Filtered forms take a :class:`Filters` choice.  All-time forms follow the
stand-alone report script, which differs in more than the filters:
category revenue there skips the warehouse join, and the promotion report
skips the header join and sorts by label text.

Semantics kept on purpose, since they decide the answers:

* Two revenues: warehouse performance sums receipt header totals; category
  and warehouse/category revenue sum line subtotals.  They never agree.
* Warehouse performance tests dates after the outer join: an idle warehouse
  shows zero, one whose receipts all fall outside the range disappears, and
  receipts without a date count in every range.  Rank follows filtering.
* Restock alerts are per supplier: k suppliers give k rows per stock row.
* Promotion units are chain-wide (sales join on product alone) and positions
  group on names, so equal-looking stock rows merge and their units add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import inventory_status, promotion_recommendation, round_money
from shelfwise.operators.aggregates import REVENUE_TYPE, sales_measures, units_sold_by_position
from shelfwise.operators.filters import Filters, near_reorder_filter
from shelfwise.operators.joins import (
    category_attributes,
    inventory_positions,
    inventory_suppliers,
    product_sales,
    sales_lines,
    warehouse_attributes,
    warehouse_transactions,
)
from shelfwise.operators.ordering import (
    order_by_recommendation,
    order_by_revenue,
    order_by_urgency,
    order_flagged_first,
    regional_rank,
)
from shelfwise.sources.tables import Tables

NO_FILTERS = Filters()

CATEGORY_REVENUE_COLUMNS = [
    "category_name", "department_code", "total_revenue", "total_units_sold", "transaction_count",
]
WAREHOUSE_PERFORMANCE_COLUMNS = [
    "warehouseid", "warehouse_name", "location", "region", "total_revenue", "transaction_count",
    "regional_rank",
]
RESTOCK_ALERT_COLUMNS = [
    "warehouse_name", "location", "region", "productid", "product_name", "category_name",
    "stockquantity", "reorderlevel", "leadtimedays", "supplier_name", "inventory_status",
]
WAREHOUSE_CATEGORY_COLUMNS = [
    "warehouse_name", "location", "region", "category_name", "category_revenue", "units_sold",
    "transaction_count",
]
PROMOTION_COLUMNS = [
    "warehouse_name", "location", "region", "productid", "product_name", "category_name",
    "stockquantity", "reorderlevel", "units_sold", "product_details", "promotion_recommendation",
]


# --- category revenue ---

def category_revenue_unsorted(tables: Tables, filters: Filters = NO_FILTERS,
                              all_time: bool = False) -> DataFrame:
    lines = sales_lines(tables, filters, with_warehouse=not all_time, require_date=not all_time)
    return lines.groupBy("category_name", "department_code").agg(
        *sales_measures("total_revenue", "total_units_sold", "transaction_count")
    )


def category_revenue(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Line revenue, units and distinct receipts per category, highest first.

    Lines need a product, category, header and warehouse; NULL dates fail
    the range.  Categories group by (name, department code).
    """
    df = category_revenue_unsorted(tables, filters)
    return order_by_revenue(df, "total_revenue", descending=True)


def category_revenue_all(tables: Tables) -> DataFrame:
    """All-time category revenue: no filters and no warehouse join.

    Receipts with an unknown warehouse or no date count here, unlike in the
    filtered form.
    """
    df = category_revenue_unsorted(tables, all_time=True)
    return order_by_revenue(df, "total_revenue", descending=True)


# --- warehouse performance ---

def warehouse_performance(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Header revenue and receipt count per warehouse, ranked within its region.

    The category choice is ignored.  Rank uses the unrounded revenue; the
    final order uses the rounded one.
    """
    joined = warehouse_transactions(tables, filters)
    base = joined.select(
        "warehouseid", "warehouse_name", "location", "region",
        F.coalesce(F.col("revenue_raw"), F.lit(0)).alias("revenue_raw"),
        F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long").alias("transaction_count"),
    )
    ranked = regional_rank(base, revenue="revenue_raw")
    out = ranked.select(
        "warehouseid", "warehouse_name", "location", "region",
        round_money("revenue_raw").cast(REVENUE_TYPE).alias("total_revenue"),
        "transaction_count", "regional_rank",
    )
    return order_by_revenue(out, "total_revenue", descending=True)


def warehouse_performance_all(tables: Tables) -> DataFrame:
    """All-time header revenue for every warehouse, ranked within its region."""
    return warehouse_performance(tables, NO_FILTERS)


# --- restock alerts ---

def restock_alert_rows(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Restock alert rows in no particular order (for figures drawn from them)."""
    positions = near_reorder_filter(inventory_positions(tables, filters))
    return inventory_suppliers(positions, tables).select(
        *RESTOCK_ALERT_COLUMNS[:-1],
        inventory_status("stockquantity", "reorderlevel").alias("inventory_status"),
    )


def restock_alerts(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Stock at or near its reorder level, one row per possible supplier.

    Dates are ignored.  Most urgent first: zero stock, then below reorder
    level, then the rest; longest lead time first, unknown last.
    """
    return order_by_urgency(restock_alert_rows(tables, filters))


def restock_alerts_all(tables: Tables) -> DataFrame:
    """Restock alerts across the whole chain (every filter off)."""
    return restock_alerts(tables, NO_FILTERS)


# --- warehouse x category revenue ---

def warehouse_category_unsorted(tables: Tables, filters: Filters = NO_FILTERS,
                                all_time: bool = False) -> DataFrame:
    """Lines are grouped by numbers, which take less room than names, and the names are added to the sums."""
    lines = sales_lines(tables, filters, with_warehouse=True, require_date=not all_time)
    sums = lines.groupBy("place", "kind").agg(
        *sales_measures("category_revenue", "units_sold", "transaction_count")
    )
    places = warehouse_attributes(tables, filters).select("place", "warehouse_name", "location", "region").distinct()
    kinds = category_attributes(tables, filters).select("kind", "category_name").distinct()
    return sums.join(places, "place").join(kinds, "kind").select(WAREHOUSE_CATEGORY_COLUMNS)


def warehouse_category_revenue(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Line revenue per (warehouse name, location, region, category name), lowest first.

    Pairs without sales are absent; equal names merge.
    """
    df = warehouse_category_unsorted(tables, filters)
    return order_by_revenue(df, "category_revenue", descending=False)


def warehouse_category_revenue_all(tables: Tables) -> DataFrame:
    """All-time warehouse/category revenue; receipts without a date count."""
    df = warehouse_category_unsorted(tables, all_time=True)
    return order_by_revenue(df, "category_revenue", descending=False)


# --- promotion candidates ---

def promotion_positions(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Labelled promotion positions, unsorted.

    Sales are aggregated per product first (counting only lines whose header
    is missing, undated or in range), then joined to the filtered stock rows
    on product alone.  A stock row whose product sold only outside the range
    disappears; one that never sold stays with zero units.
    """
    positions = inventory_positions(tables, filters)
    sales = product_sales(tables, filters.start_date, filters.end_date).withColumnRenamed(
        "units_sold", "product_units"
    )
    joined = positions.join(sales, "productid", "left").filter(
        F.col("all_lines").isNull() | (F.col("kept_lines") > 0)
    )
    grouped = units_sold_by_position(joined, "product_units")
    return grouped.select(
        *PROMOTION_COLUMNS[:-1],
        promotion_recommendation(
            "stockquantity", "reorderlevel", "units_sold", "product_details"
        ).alias("promotion_recommendation"),
    )


def promotion_candidates(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Promotion labels from chain-wide units in the range; flagged rows first.

    Region and warehouse choices narrow the stock rows, not the sales.
    """
    return order_flagged_first(promotion_positions(tables, filters))


def promotion_candidates_all(tables: Tables) -> DataFrame:
    """All-time promotion labels, headers ignored, sorted by label text."""
    return order_by_recommendation(promotion_positions(tables, NO_FILTERS))
