"""Column expressions shared by the reports: money rounding, days, labels.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Both classifiers take the first rule that holds, and a rule whose
condition is NULL does not hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock status labels, most urgent first.
OUT_OF_STOCK = "Out of Stock"
RESTOCK_NOW = "Restock Now"
MONITOR_CLOSELY = "Monitor Closely"
HEALTHY = "Healthy"

# Promotion labels; the last one means "not flagged".
DEAD_STOCK = "Potential Dead Stock"
SEASONAL_PROMOTION = "Seasonal Promotion Candidate"
SEASONAL_REVIEW = "Seasonal Inventory Review"
NO_PROMOTION = "No Immediate Promotion Needed"

# Stock within this many units above the reorder level is still alerted.
REORDER_MARGIN = 5

# Season words searched for in product details, ignoring case.
WINTER = "winter"
SUMMER = "summer"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: Column | str) -> Column:
    """Round to 2 decimal places, halves away from zero (decimal stays decimal)."""
    return F.round(_col(c), 2)


def transaction_day(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return _col(ts).cast("date")


def near_reorder(stock: Column | str, reorder: Column | str) -> Column:
    """Stock at most ``REORDER_MARGIN`` above the reorder level (NULL if either is NULL).

    Compared in 64 bits so a reorder level near the int limit cannot overflow.
    """
    return _col(stock).cast("long") <= _col(reorder).cast("long") + F.lit(REORDER_MARGIN)


def inventory_status(stock: Column | str, reorder: Column | str) -> Column:
    """Out of Stock, Restock Now, Monitor Closely or Healthy.

    Only a stock of exactly zero is out of stock; negative stock falls to the
    next rules.  A NULL stock or reorder level gives Healthy.
    """
    stock, reorder = _col(stock), _col(reorder)
    return (
        F.when(stock == 0, F.lit(OUT_OF_STOCK))
        .when(stock < reorder, F.lit(RESTOCK_NOW))
        .when(near_reorder(stock, reorder), F.lit(MONITOR_CLOSELY))
        .otherwise(F.lit(HEALTHY))
    )


def urgency_rank(stock: Column | str, reorder: Column | str) -> Column:
    """1 for zero stock, 2 for stock below the reorder level, else 3."""
    stock, reorder = _col(stock), _col(reorder)
    return F.when(stock == 0, F.lit(1)).when(stock < reorder, F.lit(2)).otherwise(F.lit(3))


def details_mention(details: Column | str, word: str) -> Column:
    """Case-blind substring test over the whole details text, keys included.

    The text is not parsed, so a key such as ``winterized`` matches ``winter``.
    NULL details give NULL, which no rule treats as a match.
    """
    return F.lower(_col(details)).contains(word.lower())


def promotion_recommendation(
    stock: Column | str,
    reorder: Column | str,
    units_sold: Column | str,
    details: Column | str,
) -> Column:
    """Promotion label of a stock position.

    Overstocked and never sold beats a winter mention, which beats a summer
    mention; anything else is not flagged.
    """
    stock, reorder, units, details = map(_col, (stock, reorder, units_sold, details))
    over = stock > reorder
    return (
        F.when(over & (units == 0), F.lit(DEAD_STOCK))
        .when(details_mention(details, WINTER) & over, F.lit(SEASONAL_PROMOTION))
        .when(details_mention(details, SUMMER) & over, F.lit(SEASONAL_REVIEW))
        .otherwise(F.lit(NO_PROMOTION))
    )


def is_flagged(label: Column | str) -> Column:
    """True for every promotion label except the not-flagged one."""
    return _col(label) != F.lit(NO_PROMOTION)


def warehouse_category_label(warehouse: Column | str, category: Column | str) -> Column:
    """``"<warehouse> - <category>"``; NULL if either name is NULL."""
    return F.concat(_col(warehouse), F.lit(" - "), _col(category))


def format_amount(x: Column | str) -> Column:
    """Thousands separators and two decimals, e.g. ``1,234.50``."""
    return F.format_number(_col(x), 2)


def display_name(name: Column | str) -> Column:
    """A name as printed in a sentence: ``None`` stands for a missing name."""
    return F.coalesce(_col(name), F.lit("None"))
