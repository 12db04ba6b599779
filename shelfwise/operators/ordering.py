"""Windows, sorts and top-1 picks of the reports.

Sorts state the NULL placement of every key explicitly.  Ties left open by a
report's own order are broken on its remaining output columns, ascending with
NULLs last, so every ordered result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import is_flagged, urgency_rank


def tie_breaks(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last sort keys on every column not already used."""
    return [F.asc_nulls_last(c) for c in df.columns if c not in set(used)]


def regional_rank(df: DataFrame, revenue: str = "revenue_raw", region: str = "region",
                  name: str = "regional_rank") -> DataFrame:
    """Rank by revenue, descending, within each region; ties share and leave gaps.

    NULL regions form one partition.  The window only ever sees one row per
    warehouse, a table of fixed size.
    """
    w = Window.partitionBy(region).orderBy(F.desc_nulls_last(revenue))
    return df.withColumn(name, F.rank().over(w).cast("long"))


def order_by_revenue(df: DataFrame, measure: str, descending: bool) -> DataFrame:
    """Revenue order: descending with NULLs first, or ascending with NULLs last."""
    first = F.desc_nulls_first(measure) if descending else F.asc_nulls_last(measure)
    return df.orderBy(first, *tie_breaks(df, [measure]))


def order_by_urgency(df: DataFrame) -> DataFrame:
    """Zero stock, then below reorder level, then the rest; longest lead time first."""
    return df.orderBy(
        F.asc(urgency_rank("stockquantity", "reorderlevel")),
        F.desc_nulls_last("leadtimedays"),
        *tie_breaks(df, ["leadtimedays"]),
    )


def order_flagged_first(df: DataFrame) -> DataFrame:
    """Flagged promotion rows as one block, then the rest; most stock first."""
    flag = F.when(is_flagged("promotion_recommendation"), F.lit(1)).otherwise(F.lit(2))
    return df.orderBy(
        F.asc(flag), F.desc_nulls_first("stockquantity"), *tie_breaks(df, ["stockquantity"])
    )


def order_by_recommendation(df: DataFrame) -> DataFrame:
    """Label text A to Z (the not-flagged label sorts first), then most stock first."""
    return df.orderBy(
        F.asc_nulls_last("promotion_recommendation"),
        F.desc_nulls_first("stockquantity"),
        *tie_breaks(df, ["promotion_recommendation", "stockquantity"]),
    )


def extreme_row(df: DataFrame, measure: str, descending: bool,
                tie_columns: Sequence[str] | None = None) -> DataFrame:
    """The single highest or lowest row by ``measure``, NULL measures excluded.

    Planned as a bounded top-1 (TakeOrderedAndProject), not a full sort.
    """
    first = F.desc(measure) if descending else F.asc(measure)
    ties = [F.asc_nulls_last(c) for c in (tie_columns or [])]
    return df.filter(F.col(measure).isNotNull()).orderBy(first, *ties).limit(1)
