"""The dashboard's filter choice and the predicates it turns into.

Three dimensions (region, warehouse name, category name) match exactly, case
and spaces included; the text ``All`` switches a dimension off, so a real
value named ``All`` cannot be picked alone and a NULL value passes only under
``All``.  Dates bound the calendar day of a receipt, both ends included.  An
omitted end leaves that side open, which selects the same receipts as the
data's own first or last day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import is_flagged, near_reorder

ALL = "All"


def _as_date(value: date | str | None) -> date | None:
    if value is None or (isinstance(value, date) and not isinstance(value, datetime)):
        return value
    if isinstance(value, datetime):
        return value.date()
    return date.fromisoformat(str(value))


@dataclass(frozen=True)
class Filters:
    """One filter choice: three dimension values and an inclusive day range."""

    region: str = ALL
    warehouse: str = ALL
    category: str = ALL
    start_date: date | str | None = None
    end_date: date | str | None = None

    def __post_init__(self) -> None:
        start, end = _as_date(self.start_date), _as_date(self.end_date)
        object.__setattr__(self, "start_date", start)
        object.__setattr__(self, "end_date", end)
        for label, value in (("region", self.region), ("warehouse", self.warehouse),
                             ("category", self.category)):
            if value is None:
                raise ValueError(f"{label} must be a value or {ALL!r}, not None")
        if start is not None and end is not None and start > end:
            raise ValueError(f"start date {start} is after end date {end}")

    @property
    def has_dates(self) -> bool:
        return self.start_date is not None or self.end_date is not None

    def with_dates(self, start: date | None, end: date | None) -> "Filters":
        return Filters(self.region, self.warehouse, self.category, start, end)


def _ntz(day: date) -> Column:
    return F.lit(datetime(day.year, day.month, day.day).isoformat(sep=" ")).cast("timestamp_ntz")


def equals_choice(column: Column | str, value: str) -> Column | None:
    """Exact-match predicate for one dimension, or None when it is ``All``."""
    if value == ALL:
        return None
    c = F.col(column) if isinstance(column, str) else column
    return c == F.lit(value)


def dimension_filter(
    df: DataFrame,
    filters: Filters,
    region_col: str | None = None,
    warehouse_col: str | None = None,
    category_col: str | None = None,
) -> DataFrame:
    """Keep rows matching every active dimension choice (ANDed)."""
    for column, value in ((region_col, filters.region), (warehouse_col, filters.warehouse),
                          (category_col, filters.category)):
        if column is None:
            continue
        predicate = equals_choice(column, value)
        if predicate is not None:
            df = df.filter(predicate)
    return df


def day_in_range(ts: Column | str, start: date | None, end: date | None) -> Column:
    """The day of ``ts`` lies in [start, end]; NULL ``ts`` gives NULL or False.

    Written as a timestamp range rather than a cast to date so that the bound
    reaches the Parquet scan as a pushed filter.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    predicate = c.isNotNull()
    if start is not None:
        predicate = predicate & (c >= _ntz(start))
    if end is not None:
        predicate = predicate & (c < _ntz(end + timedelta(days=1)))
    return predicate


def date_range_filter(df: DataFrame, ts: str, start: date | None, end: date | None) -> DataFrame:
    """Keep rows whose day is in range; NULL timestamps are dropped."""
    return df.filter(day_in_range(ts, start, end))


def day_in_range_or_null(ts: Column | str, start: date | None, end: date | None) -> Column:
    """Like :func:`day_in_range`, except that a NULL timestamp passes."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.isNull() | day_in_range(c, start, end)


def date_range_or_null_filter(df: DataFrame, ts: str, start: date | None,
                              end: date | None) -> DataFrame:
    """Keep rows whose day is in range or unknown."""
    return df.filter(day_in_range_or_null(ts, start, end))


def near_reorder_filter(df: DataFrame, stock: str = "stockquantity",
                        reorder: str = "reorderlevel") -> DataFrame:
    """Keep stock at most five units above its reorder level; NULLs fail."""
    return df.filter(near_reorder(stock, reorder))


def flagged_promotions(df: DataFrame, label: str = "promotion_recommendation") -> DataFrame:
    """Keep promotion rows carrying any label but the not-flagged one."""
    return df.filter(is_flagged(label))
