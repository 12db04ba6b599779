"""The joins the reports are made of.

All are single-key equi-joins.  Dimension tables (warehouse, category) are
broadcast once their size is proven small; product, supplier, header and line
tables grow with the data and are left to shuffle joins, which adaptive
execution may still turn into broadcasts from measured run-time sizes.  The
line-to-product join salts hot products explicitly, so a product holding a
third of all lines is spread over every shuffle partition even where
adaptive skew splitting cannot act (for example with bucketed products).  Filter choices are applied to the
smallest table that carries the filtered column, before it is joined, which
is equivalent for inner joins and lets the bounds reach the scans.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import transaction_day
from shelfwise.operators.filters import (
    Filters,
    date_range_filter,
    day_in_range_or_null,
    dimension_filter,
)
from shelfwise.sources.tables import Tables

NO_FILTERS = Filters()

#: Receipt lines that a task joins and groups at once, on average.
LINES_AT_ONCE = 1_000_000

# A key holding at least this share of a fact table's rows is "hot".
HOT_KEY_SUPPORT = 0.01


# --- skew: hot keys and salted joins ---

# Hot-key lists already found, keyed by the exact input files and support.
_HOT: dict[tuple[tuple[str, ...], str, float], list] = {}


def hot_keys(df: DataFrame, key: str, support: float = HOT_KEY_SUPPORT) -> list:
    """Keys holding at least ``support`` of the rows of ``df``.

    Spark's frequent-items aggregate finds every such key in one pass, plus
    possibly some false candidates, never more than 1/support in all; a
    second pass counts just those candidates (every other row falls into one
    group) and keeps the truly hot ones.  The list is bounded by 1/support,
    small enough to bring to the driver and ship with the plan, and is
    remembered per input-file list.
    """
    files = tuple(sorted(df.inputFiles()))
    cache_key = (files, key, support)
    if files and cache_key in _HOT:
        return _HOT[cache_key]
    row = df.select(key).stat.freqItems([key], support).first()
    candidates = [v for v in (row[0] if row else []) if v is not None]
    found: list = []
    if candidates:
        marked = F.when(F.col(key).isin(candidates), F.col(key)).alias("_k")
        counts = df.select(marked).groupBy("_k").count().collect()
        total = sum(r["count"] for r in counts)
        found = sorted(r["_k"] for r in counts
                       if r["_k"] is not None and r["count"] >= support * total)
    if files:
        _HOT[cache_key] = found
    return found


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot: list | None = None, salts: int | None = None,
                spread_by: list[str] | None = None) -> DataFrame:
    """Many-to-one join that spreads each hot key of ``big`` over ``salts`` partitions.

    Rows of ``big`` with a hot key get a salt from a hash of ``spread_by``;
    the matching rows of ``small`` (one per key) are repeated once per salt.
    Other keys keep salt 0, so only hot keys are replicated, and with no hot
    key this is the plain join.  The answer is the plain join's: each row of
    ``big`` meets every ``small`` row of its key exactly once, whatever salt
    it drew.
    """
    if not hot:
        return big.join(small, key, how)
    spark = big.sparkSession
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(list(hot))
    spread = [F.col(c) for c in (spread_by or big.columns)]
    salted_big = big.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
        .otherwise(F.lit(0)))
    replicas = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt", F.explode(replicas))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


def lines_by_receipt(tables: Tables) -> DataFrame:
    """All receipt lines, dealt by receipt to as many tasks as there are lines for.

    What a task needs of memory then does not grow with the number of lines.
    They are counted before any filter, which reads no more than file footers.
    """
    lines = tables.salestransactionitem
    least = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(least, ceil(lines.count() / LINES_AT_ONCE)), "transactionid")


# --- dimensions, renamed so that no two joined tables share a "name" column ---

def warehouse_attributes(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """(warehouseid, warehouse_name, location, region, place), filtered on region and name.

    ``place`` is one number for all warehouses of equal name, location and region.
    """
    w = tables.warehouse.select(
        "warehouseid", F.col("name").alias("warehouse_name"), "location", "region"
    )
    w = w.withColumn("place", F.min("warehouseid").over(Window.partitionBy("warehouse_name", "location", "region")))
    w = dimension_filter(w, filters, region_col="region", warehouse_col="warehouse_name")
    return F.broadcast(w) if _is_small(tables, "warehouse") else w


def category_attributes(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """(categoryid, category_name, department_code, kind), filtered on category name.

    ``kind`` is one number for all categories of equal name.
    """
    c = tables.category.select(
        "categoryid", F.col("name").alias("category_name"), F.col("deptcode").alias("department_code")
    )
    c = c.withColumn("kind", F.min("categoryid").over(Window.partitionBy("category_name")))
    c = dimension_filter(c, filters, category_col="category_name")
    return F.broadcast(c) if _is_small(tables, "category") else c


def _is_small(tables: Tables, name: str) -> bool:
    """True when the dimension table passed its broadcast size check."""
    marked = tables.small(name)
    return marked is not getattr(tables, name)


def product_categories(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Products with their category attributes; unmatched categories drop."""
    p = tables.product.select(
        "productid", F.col("name").alias("product_name"), "categoryid", "product_details"
    )
    return p.join(category_attributes(tables, filters), "categoryid", "inner")


def dated_headers(tables: Tables, filters: Filters = NO_FILTERS, strict_dates: bool = True) -> DataFrame:
    """Receipt headers that pass the date filter; without one, those that have a date."""
    h = tables.salestransaction
    if strict_dates and filters.has_dates:
        return date_range_filter(h, "transactiondate", filters.start_date, filters.end_date)
    return h.filter(F.col("transactiondate").isNotNull()) if strict_dates else h


# --- J1: one row per receipt line with all its attributes ---

def sales_lines(tables: Tables, filters: Filters = NO_FILTERS, with_warehouse: bool = True,
                require_date: bool = True, spread_hot_products: bool = True) -> DataFrame:
    """Receipt lines inner-joined to header, warehouse, product and category.

    A NULL or dangling key at any step drops the line; repeated lines stay.
    With ``with_warehouse`` False the warehouse join and every header
    condition are skipped (all-time forms): the header only has to exist.
    ``require_date`` drops headers without a date, as any date range does.
    The product join salts hot products (the best seller alone holds about
    a tenth of all lines) unless ``spread_hot_products`` is False.

    Lines meet their products first and their headers last.  They then lie
    together by receipt, so distinct receipts are counted where the lines are.
    Category and warehouse attributes are added after that if they can be
    broadcast, so that lines and headers carry only ids through the exchanges.
    """
    lines = tables.salestransactionitem
    products, add_categories = _kept_or_joined(
        tables.product.select("productid", F.col("name").alias("product_name"), "categoryid", "product_details"),
        category_attributes(tables, filters), "categoryid", _is_small(tables, "category"))
    hot = hot_keys(lines, "productid") if spread_hot_products else None
    sold = salted_join(lines, products, "productid", "inner", hot, spread_by=["transactionid", "quantity", "subtotal"])
    if not with_warehouse:
        # Only tests existence.  Spark would move a semi-join ahead of the product join.
        return add_categories(sold.join(tables.salestransaction.select("transactionid").distinct(), "transactionid", "inner"))
    headers, add_warehouses = _kept_or_joined(
        dated_headers(tables, filters, strict_dates=require_date), warehouse_attributes(tables, filters), "warehouseid",
        _is_small(tables, "warehouse"))
    return add_warehouses(add_categories(sold.join(headers, "transactionid", "inner")))


def _kept_or_joined(rows: DataFrame, attributes: DataFrame, key: str,
                    add_last: bool) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rows that have attributes, and what adds these later; or rows with their attributes, and nothing to add."""
    if add_last:
        return rows.join(attributes.select(key), key, "left_semi"), lambda joined: joined.join(attributes, key, "inner")
    return rows.join(attributes, key, "inner"), lambda joined: joined


def enriched_sales_lines(tables: Tables) -> DataFrame:
    """J1 with the columns of the shared denormalised line table, in order."""
    return sales_lines(tables, require_date=False).select(
        "transactionid", "productid", "quantity", "subtotal", "product_name", "categoryid",
        "category_name", "department_code", "warehouseid", "warehouse_name", "location",
        "region", "transactiondate", transaction_day("transactiondate").alias("transaction_day"),
    )


# --- J2: warehouses with their (pre-aggregated) headers ---

def warehouse_header_totals(tables: Tables, start: date | None = None,
                            end: date | None = None) -> DataFrame:
    """Per warehouseid: header count, and count and total of headers that pass.

    A header passes when its date is NULL or its day is in range.  Headers are
    aggregated before they meet the warehouse table, so the join is between
    two small tables however many receipts there are.
    """
    h = tables.salestransaction.filter(F.col("warehouseid").isNotNull())
    passes = day_in_range_or_null("transactiondate", start, end)
    return h.groupBy("warehouseid").agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.count(F.when(passes, F.col("transactionid"))).alias("transaction_count"),
        F.count_if(passes).alias("kept_rows"),
        F.sum(F.when(passes, F.col("totalamount"))).alias("revenue_raw"),
    )


def warehouse_transactions(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Warehouses left-joined to their headers' totals, after the date test.

    A warehouse with no headers at all is kept with zero revenue.  One whose
    headers all fail the date test is dropped, as the test runs after the
    outer join.
    """
    totals = warehouse_header_totals(tables, filters.start_date, filters.end_date)
    w = tables.warehouse.select(
        "warehouseid", F.col("name").alias("warehouse_name"), "location", "region"
    )
    w = dimension_filter(w, filters, region_col="region", warehouse_col="warehouse_name")
    joined = w.join(totals, "warehouseid", "left")
    return joined.filter(F.col("header_rows").isNull() | (F.col("kept_rows") > 0))


# --- J3 / J4: stock positions and their suppliers ---

def inventory_positions(tables: Tables, filters: Filters = NO_FILTERS) -> DataFrame:
    """Stock rows inner-joined to warehouse, product and category, filtered."""
    inv = tables.inventory.join(warehouse_attributes(tables, filters), "warehouseid", "inner")
    return inv.join(product_categories(tables, filters), "productid", "inner")


def product_suppliers(tables: Tables) -> DataFrame:
    """Supply relations with the supplier's name (NULL when it points nowhere).

    A supplier serving a large share of all products is salted.
    """
    s = tables.supplier.select("supplierid", F.col("name").alias("supplier_name"))
    relations = tables.productsupplier
    return salted_join(relations, s, "supplierid", "left", hot_keys(relations, "supplierid"),
                       spread_by=["productid"]).select("productid", "leadtimedays", "supplier_name")


def inventory_suppliers(positions: DataFrame, tables: Tables) -> DataFrame:
    """One row per stock row and supply relation of its product.

    A product with k relations gives k rows; one with none gives one row with
    NULL lead time and supplier.
    """
    return positions.join(product_suppliers(tables), "productid", "left")


# --- J5: the sales side of the promotion report ---

def product_sales(tables: Tables, start: date | None = None, end: date | None = None) -> DataFrame:
    """Chain-wide sales per product: all lines, counted lines and their units.

    A line counts unless its header exists with a non-NULL day outside the
    range.  With no range every line counts and headers are not read at all.
    Lines are aggregated per product before anything joins them to stock, so
    the best seller's lines never multiply by the warehouses that stock it.
    """
    lines = tables.salestransactionitem.filter(F.col("productid").isNotNull())
    if start is None and end is None:
        counted = F.lit(True)
    else:
        dates = tables.salestransaction.select("transactionid", "transactiondate")
        lines = lines.join(dates, "transactionid", "left")
        counted = day_in_range_or_null("transactiondate", start, end)
    return lines.groupBy("productid").agg(
        F.count(F.lit(1)).alias("all_lines"),
        F.count_if(counted).alias("kept_lines"),
        F.sum(F.when(counted, F.col("quantity"))).alias("units_sold"),
    )
