"""Trend, ranking and stock analytics built on the report joins.

These answer follow-up questions the dashboard raises: how category revenue
moves month by month, how each warehouse's revenue changes, where revenue
concentrates, which products and pairs lead or lag, how long stock lasts,
which suppliers the alerts depend on and how much is returned.

Grouping always happens before any window, so every window partition holds
at most one row per (key, period) -- never raw receipt lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (
    OUT_OF_STOCK,
    RESTOCK_NOW,
    inventory_status,
    transaction_day,
)
from shelfwise.operators.filters import near_reorder_filter
from shelfwise.operators.joins import (
    hot_keys,
    inventory_positions,
    product_categories,
    sales_lines,
    salted_join,
    warehouse_attributes,
)
from shelfwise.operators.windows import global_running_total, rank_within_groups
from shelfwise.sources.tables import Tables

SUM_TYPE = "decimal(28,2)"
WIDE_SUM_TYPE = "decimal(38,2)"


def _all_time_lines(tables: Tables) -> DataFrame:
    """Lines with product, category and an existing header; dates not tested."""
    return sales_lines(tables, with_warehouse=False)


# --- monthly and daily revenue ---

def monthly_category_revenue(tables: Tables) -> DataFrame:
    """Line revenue, units and distinct receipts per category name and month."""
    dated = tables.salestransaction.select("transactionid", "transactiondate").filter(
        F.col("transactiondate").isNotNull()
    )
    hot = hot_keys(tables.salestransactionitem, "productid")
    lines = salted_join(tables.salestransactionitem.join(dated, "transactionid", "inner"),
                        product_categories(tables), "productid", "inner", hot,
                        spread_by=["transactionid", "quantity", "subtotal"])
    month = F.trunc(transaction_day("transactiondate"), "month").alias("month")
    return lines.groupBy("category_name", month).agg(
        F.sum("subtotal").cast(SUM_TYPE).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("transactionid").alias("receipts"),
    )


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT c.name AS category_name, CAST(date_trunc('month', st.transactiondate) AS DATE) AS month,
       CAST(SUM(sti.subtotal) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(sti.quantity) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT sti.transactionid) AS BIGINT) AS receipts
FROM salestransactionitem sti
JOIN product p ON sti.productid = p.productid
JOIN category c ON p.categoryid = c.categoryid
JOIN salestransaction st ON sti.transactionid = st.transactionid
WHERE st.transactiondate IS NOT NULL
GROUP BY 1, 2
"""


def warehouse_monthly_revenue_change(tables: Tables) -> DataFrame:
    """Header revenue per warehouse and month, with the previous month's and the change."""
    w = warehouse_attributes(tables).select("warehouseid", "warehouse_name")
    headers = tables.salestransaction.filter(F.col("transactiondate").isNotNull()).join(
        w, "warehouseid", "inner"
    )
    month = F.trunc(transaction_day("transactiondate"), "month")
    monthly = headers.groupBy("warehouseid", "warehouse_name", month.alias("month")).agg(
        F.sum("totalamount").cast(SUM_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("receipts"),
    )
    by_month = Window.partitionBy("warehouseid").orderBy("month")
    prev_month = F.lag("month").over(by_month)
    prev_rev = F.lag("revenue").over(by_month)
    with_prev = monthly.select(
        "*",
        F.when(prev_month == F.add_months("month", -1), prev_rev).alias("prev_revenue"),
    )
    return with_prev.withColumn(
        "change", (F.col("revenue") - F.col("prev_revenue")).cast("decimal(29,2)")
    )


WAREHOUSE_MONTHLY_REVENUE_CHANGE_SQL = """
WITH m AS (
  SELECT w.warehouseid, w.name AS warehouse_name,
         CAST(date_trunc('month', st.transactiondate) AS DATE) AS month,
         CAST(SUM(st.totalamount) AS DECIMAL(28,2)) AS revenue,
         CAST(COUNT(*) AS BIGINT) AS receipts
  FROM salestransaction st JOIN warehouse w ON st.warehouseid = w.warehouseid
  WHERE st.transactiondate IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT m.warehouseid, m.warehouse_name, m.month, m.revenue, m.receipts,
       p.revenue AS prev_revenue,
       CAST(m.revenue - p.revenue AS DECIMAL(29,2)) AS change
FROM m LEFT JOIN m p
  ON p.warehouseid = m.warehouseid AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""


def warehouse_daily_revenue_rolling(tables: Tables) -> DataFrame:
    """Header revenue per warehouse and day, with a trailing seven-day sum."""
    headers = tables.salestransaction.filter(
        F.col("warehouseid").isNotNull() & F.col("transactiondate").isNotNull()
    )
    daily = headers.groupBy("warehouseid", transaction_day("transactiondate").alias("day")).agg(
        F.sum("totalamount").cast(SUM_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("receipts"),
    )
    day_number = F.unix_date("day")
    trailing = Window.partitionBy("warehouseid").orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("revenue_7d", F.sum("revenue").over(trailing).cast(WIDE_SUM_TYPE))


WAREHOUSE_DAILY_REVENUE_ROLLING_SQL = """
WITH d AS (
  SELECT warehouseid, CAST(transactiondate AS DATE) AS day,
         CAST(SUM(totalamount) AS DECIMAL(28,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS receipts
  FROM salestransaction
  WHERE warehouseid IS NOT NULL AND transactiondate IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.warehouseid, a.day, a.revenue, a.receipts,
       CAST((SELECT SUM(b.revenue) FROM d b
             WHERE b.warehouseid = a.warehouseid AND b.day BETWEEN a.day - 6 AND a.day)
            AS DECIMAL(38,2)) AS revenue_7d
FROM d a
"""


# --- rollups and top lists ---

def region_category_rollup(tables: Tables) -> DataFrame:
    """Revenue by (region, category), per region and overall, each with its own receipts."""
    lines = sales_lines(tables, require_date=False)
    # One row per receipt, region and category; one of them stands for the receipt in its region, and one in all.
    parts = lines.groupBy("transactionid", "region", "category_name").agg(
        F.sum("subtotal").alias("subtotal"), F.sum("quantity").alias("quantity"))
    in_receipt = Window.partitionBy("transactionid").orderBy("region", "category_name")
    marked = parts.withColumn("first", F.row_number().over(in_receipt) == 1).withColumn(
        "first_in_region", F.col("first") | ~F.col("region").eqNullSafe(F.lag("region").over(in_receipt)))
    rolled = marked.rollup("region", "category_name").agg(
        F.grouping_id().alias("_gid"),
        F.sum("subtotal").cast(SUM_TYPE).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.when(F.grouping_id() == 0, F.count("*")).when(F.grouping_id() == 1, F.count_if("first_in_region"))
        .otherwise(F.count_if("first")).alias("receipts"),
    )
    level = (F.when(F.col("_gid") == 0, F.lit("region_category"))
             .when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "region", "category_name", "revenue", "units",
                         "receipts")


_WC_LINES = """
FROM salestransactionitem sti
JOIN salestransaction st ON st.transactionid = sti.transactionid
JOIN warehouse w ON w.warehouseid = st.warehouseid
JOIN product p ON p.productid = sti.productid
JOIN category c ON c.categoryid = p.categoryid
"""

REGION_CATEGORY_ROLLUP_SQL = f"""
SELECT 'region_category' AS level, w.region, c.name AS category_name,
       CAST(SUM(sti.subtotal) AS DECIMAL(28,2)) AS revenue, CAST(SUM(sti.quantity) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT sti.transactionid) AS BIGINT) AS receipts
{_WC_LINES} GROUP BY w.region, c.name
UNION ALL
SELECT 'region', w.region, NULL,
       CAST(SUM(sti.subtotal) AS DECIMAL(28,2)), CAST(SUM(sti.quantity) AS BIGINT),
       CAST(COUNT(DISTINCT sti.transactionid) AS BIGINT)
{_WC_LINES} GROUP BY w.region
UNION ALL
SELECT 'all', NULL, NULL,
       CAST(SUM(sti.subtotal) AS DECIMAL(28,2)), CAST(SUM(sti.quantity) AS BIGINT),
       CAST(COUNT(DISTINCT sti.transactionid) AS BIGINT)
{_WC_LINES}
"""


def top_products_per_category(tables: Tables, k: int = 5) -> DataFrame:
    """The k best-selling products by units in each category name, ties kept."""
    per_product = _all_time_lines(tables).groupBy("category_name", "productid").agg(
        F.first("product_name").alias("product_name"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("subtotal").cast(SUM_TYPE).alias("revenue"),
    )
    return rank_within_groups(per_product, ["category_name"], [F.desc_nulls_last("units")], k,
                              "rank_in_category")


def weakest_pairs_per_region(pairs_all: DataFrame, k: int = 3) -> DataFrame:
    """The k lowest-revenue warehouse/category pairs in each region, ties kept."""
    present = pairs_all.filter(F.col("category_revenue").isNotNull()).select(
        "region", "warehouse_name", "location", "category_name", "category_revenue"
    )
    return rank_within_groups(present, ["region"], [F.asc("category_revenue")], k,
                              "rank_in_region")


def product_revenue_pareto(tables: Tables) -> DataFrame:
    """Products by all-time line revenue with cumulative revenue and share.

    Position and cumulative sums come from a distributed prefix sum over the
    sorted products; the grand total is a scalar subquery.
    """
    lines = tables.salestransactionitem.filter(
        F.col("productid").isNotNull() & F.col("subtotal").isNotNull()
    )
    per_product = lines.groupBy("productid").agg(F.sum("subtotal").cast(SUM_TYPE).alias("revenue"))
    ranked = global_running_total(
        per_product, [F.desc("revenue"), F.asc("productid")], "revenue",
        position="position", running="cumulative_revenue", running_type=WIDE_SUM_TYPE,
    )
    grand = per_product.agg(F.sum("revenue")).scalar()
    share = F.try_divide(F.col("cumulative_revenue").cast("double"), grand.cast("double"))
    return ranked.withColumn("cumulative_share", share)


PRODUCT_REVENUE_PARETO_SQL = """
WITH per AS (
  SELECT productid, CAST(SUM(subtotal) AS DECIMAL(28,2)) AS revenue
  FROM salestransactionitem
  WHERE productid IS NOT NULL AND subtotal IS NOT NULL
  GROUP BY productid
), ranked AS (
  SELECT productid, revenue,
         CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, productid) AS BIGINT) AS position,
         CAST(SUM(revenue) OVER (ORDER BY revenue DESC, productid
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue
  FROM per
)
SELECT *, CASE WHEN (SELECT SUM(revenue) FROM per) = 0 THEN NULL
               ELSE CAST(cumulative_revenue AS DOUBLE) / CAST((SELECT SUM(revenue) FROM per) AS DOUBLE)
          END AS cumulative_share
FROM ranked
"""


# --- stock analytics ---

def inventory_positions_with_status(tables: Tables) -> DataFrame:
    """Every stock row with its attributes and stock status, Healthy included."""
    return inventory_positions(tables).select(
        "warehouseid", "warehouse_name", "location", "region", "productid", "product_name",
        "category_name", "product_details", "stockquantity", "reorderlevel",
        inventory_status("stockquantity", "reorderlevel").alias("inventory_status"),
    )


def stock_status_by_region(positions: DataFrame) -> DataFrame:
    """Stock rows, total stock and distinct products per region, category and status."""
    return positions.groupBy("region", "category_name", "inventory_status").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.sum("stockquantity").cast("long").alias("total_stock"),
        F.count_distinct("productid").alias("products"),
    )


def days_of_cover(tables: Tables) -> DataFrame:
    """Average daily units each stock row's warehouse sells of its product, and days left.

    The selling span is the whole data's first to last sales day (a scalar
    subquery).  Units are summed per (warehouse, product) before joining the
    stock rows, so each stock row meets at most one sales row.
    """
    dated = tables.salestransaction.filter(
        F.col("warehouseid").isNotNull() & F.col("transactiondate").isNotNull()
    )
    span = tables.salestransaction.agg(
        (F.datediff(F.max(transaction_day("transactiondate")),
                    F.min(transaction_day("transactiondate"))) + F.lit(1)).alias("span")
    ).scalar()
    sold = tables.salestransactionitem.filter(F.col("productid").isNotNull()).join(
        dated.select("transactionid", "warehouseid"), "transactionid", "inner"
    ).groupBy("warehouseid", "productid").agg(F.sum("quantity").alias("sold"))
    joined = tables.inventory.join(sold, ["warehouseid", "productid"], "left")
    avg_daily = (F.coalesce(F.col("sold"), F.lit(0)).cast("double") / span.cast("double"))
    out = joined.select("warehouseid", "productid", "stockquantity",
                        avg_daily.alias("avg_daily_units"))
    cover = F.when(F.col("stockquantity").isNotNull() & (F.col("avg_daily_units") > 0),
                   F.col("stockquantity").cast("double") / F.col("avg_daily_units"))
    return out.withColumn("days_of_cover", cover)


DAYS_OF_COVER_SQL = """
WITH span AS (
  SELECT CAST(MAX(CAST(transactiondate AS DATE)) - MIN(CAST(transactiondate AS DATE)) + 1 AS DOUBLE) AS d
  FROM salestransaction
), sold AS (
  SELECT st.warehouseid, sti.productid, SUM(sti.quantity) AS sold
  FROM salestransactionitem sti JOIN salestransaction st ON sti.transactionid = st.transactionid
  WHERE st.warehouseid IS NOT NULL AND st.transactiondate IS NOT NULL AND sti.productid IS NOT NULL
  GROUP BY 1, 2
)
SELECT i.warehouseid, i.productid, i.stockquantity,
       CAST(COALESCE(s.sold, 0) AS DOUBLE) / span.d AS avg_daily_units,
       CASE WHEN i.stockquantity IS NOT NULL AND CAST(COALESCE(s.sold, 0) AS DOUBLE) / span.d > 0
            THEN CAST(i.stockquantity AS DOUBLE) / (CAST(COALESCE(s.sold, 0) AS DOUBLE) / span.d)
       END AS days_of_cover
FROM inventory i
LEFT JOIN sold s ON s.warehouseid = i.warehouseid AND s.productid = i.productid
CROSS JOIN span
"""


def supplier_alert_exposure(tables: Tables) -> DataFrame:
    """Per supplier: alerted stock rows and products that depend on it, by urgency."""
    alerted = near_reorder_filter(inventory_positions(tables)).select(
        "productid", inventory_status("stockquantity", "reorderlevel").alias("status")
    )
    suppliers = tables.supplier.select("supplierid", "name")
    relations = tables.productsupplier.join(suppliers, "supplierid", "inner")
    pairs = alerted.join(relations, "productid", "inner")
    return pairs.groupBy("supplierid", "name").agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.count_if(F.col("status") == F.lit(OUT_OF_STOCK)).alias("out_of_stock_rows"),
        F.count_if(F.col("status") == F.lit(RESTOCK_NOW)).alias("restock_now_rows"),
        F.count_distinct("productid").alias("products"),
        F.max("leadtimedays").alias("max_leadtimedays"),
    )


# --- returns and baskets ---

def category_returns(tables: Tables) -> DataFrame:
    """Returned units, amount and share of return lines per category."""
    lines = _all_time_lines(tables)
    is_return = F.col("quantity") < 0
    counted = lines.groupBy("category_name", "department_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_return).alias("return_lines"),
        F.coalesce(-F.sum(F.when(is_return, F.col("quantity"))), F.lit(0)).cast("long")
        .alias("returned_units"),
        F.coalesce(-F.sum(F.when(is_return, F.col("subtotal"))), F.lit(0)).cast(SUM_TYPE)
        .alias("returned_amount"),
    )
    return counted.withColumn("return_share",
                              F.col("return_lines").cast("double") / F.col("lines").cast("double"))


CATEGORY_RETURNS_SQL = """
SELECT c.name AS category_name, c.deptcode AS department_code,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE sti.quantity < 0) AS BIGINT) AS return_lines,
       CAST(COALESCE(-SUM(sti.quantity) FILTER (WHERE sti.quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(COALESCE(-SUM(sti.subtotal) FILTER (WHERE sti.quantity < 0), 0) AS DECIMAL(28,2)) AS returned_amount,
       CAST(COUNT(*) FILTER (WHERE sti.quantity < 0) AS DOUBLE) / COUNT(*) AS return_share
FROM salestransactionitem sti
JOIN product p ON sti.productid = p.productid
JOIN category c ON p.categoryid = c.categoryid
JOIN salestransaction st ON sti.transactionid = st.transactionid
GROUP BY c.name, c.deptcode
"""


def basket_size_distribution(tables: Tables) -> DataFrame:
    """Receipts per number of lines, with their average header total."""
    per_receipt = tables.salestransactionitem.groupBy("transactionid").agg(
        F.count(F.lit(1)).alias("n")
    )
    headers = tables.salestransaction.select("transactionid", "totalamount").join(
        per_receipt, "transactionid", "left"
    )
    return headers.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("basket_lines")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg(F.col("totalamount").cast("double")).alias("avg_totalamount"),
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(COALESCE(l.n, 0) AS BIGINT) AS basket_lines, CAST(COUNT(*) AS BIGINT) AS receipts,
       AVG(CAST(st.totalamount AS DOUBLE)) AS avg_totalamount
FROM salestransaction st
LEFT JOIN (SELECT transactionid, COUNT(*) AS n FROM salestransactionitem GROUP BY 1) l
  ON l.transactionid = st.transactionid
GROUP BY 1
"""


def promotion_label_counts_by_region(promotions_all: DataFrame) -> DataFrame:
    """Promotion positions, their stock and distinct products per region and label."""
    return promotions_all.groupBy("region", "promotion_recommendation").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("stockquantity").cast("long").alias("stock"),
        F.count_distinct("productid").alias("products"),
    )


# --- product attributes and sales ---

def seasonal_product_flags(product: DataFrame) -> DataFrame:
    """Whether each product's details mention winter or summer, as the promotion rules read them."""
    from shelfwise.functions.expressions import SUMMER, WINTER, details_mention

    winter = details_mention("product_details", WINTER)
    summer = details_mention("product_details", SUMMER)
    tag = F.when(winter, F.lit("Winter")).when(summer, F.lit("Summer"))
    return product.select("productid", winter.alias("mentions_winter"),
                          summer.alias("mentions_summer"), tag.alias("season_tag"))


SEASONAL_PRODUCT_FLAGS_SQL = """
SELECT productid, product_details ILIKE '%winter%' AS mentions_winter,
       product_details ILIKE '%summer%' AS mentions_summer,
       CASE WHEN product_details ILIKE '%winter%' THEN 'Winter'
            WHEN product_details ILIKE '%summer%' THEN 'Summer' END AS season_tag
FROM product
"""

PRODUCT_UNITS_SOLD_SQL = """
SELECT productid, CAST(COUNT(*) AS BIGINT) AS all_lines, CAST(COUNT(*) AS BIGINT) AS kept_lines,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM salestransactionitem WHERE productid IS NOT NULL GROUP BY productid
"""

SALES_LINES_ENRICHED_SQL = """
SELECT sti.transactionid, sti.productid, sti.quantity, sti.subtotal, p.name AS product_name,
       p.categoryid, c.name AS category_name, c.deptcode AS department_code, st.warehouseid,
       w.name AS warehouse_name, w.location, w.region, st.transactiondate,
       CAST(st.transactiondate AS DATE) AS transaction_day
FROM salestransactionitem sti
JOIN product p ON sti.productid = p.productid
JOIN category c ON p.categoryid = c.categoryid
JOIN salestransaction st ON sti.transactionid = st.transactionid
JOIN warehouse w ON st.warehouseid = w.warehouseid
"""
