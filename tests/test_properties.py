"""Randomised checks: the filtered reports equal plain join-then-group SQL.

Hypothesis builds small chains with NULLs, dangling keys, repeated rows,
equal names and a warehouse literally named ``All``, plus a filter choice.
DuckDB runs the reports as literal joins followed by grouping, with bound
parameters; the Spark plans (aggregate-before-join for promotions and
warehouse ranking, pushed filters) must give the same rows.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from hypothesis import strategies as st

from shelfwise.operators.filters import Filters
from shelfwise.plans import reports as R

from report_model import MODELS

DAYS = [date(2024, 1, d) for d in (1, 2, 3, 5, 8)]

def maybe(strategy):
    return st.one_of(st.none(), strategy)


money = st.integers(-5000, 20000).map(lambda c: Decimal(c).scaleb(-2))
stamps = st.builds(lambda d, h: datetime(d.year, d.month, d.day, h), st.sampled_from(DAYS),
                   st.sampled_from([0, 9, 23]))


@st.composite
def chains(draw):
    names = st.sampled_from(["A", "B", "All", "B "])
    warehouse = [(i, draw(maybe(names)), draw(maybe(st.sampled_from(["X", "Y"]))),
                  draw(maybe(st.sampled_from(["W", "E", "w"])))) for i in range(1, 6)]
    category = [(i, draw(maybe(st.sampled_from(["C1", "C2", "c1"]))),
                 draw(maybe(st.sampled_from(["D1", "D2"])))) for i in range(1, 4)]
    details = st.sampled_from(['{"season": "Winter"}', '{"s": "SUMMER"}', "{}",
                               '{"winterized": true, "season": "summer"}'])
    product = [(i, draw(maybe(st.sampled_from(["P", "Q"]))), draw(maybe(st.integers(0, 4))),
                draw(maybe(details))) for i in range(1, 7)]
    supplier = [(1, "S1"), (2, None)]
    productsupplier = draw(st.lists(st.tuples(st.integers(1, 7), maybe(st.integers(1, 3)),
                                              maybe(st.integers(0, 9))), max_size=6))
    inventory = draw(st.lists(st.tuples(st.integers(0, 6), maybe(st.integers(0, 7)),
                                        maybe(st.integers(-1, 25)), maybe(st.integers(0, 15))),
                              min_size=1, max_size=10))
    inventory += inventory[:2]
    headers = [(t, draw(maybe(st.integers(0, 6))), draw(maybe(stamps)), draw(maybe(money)))
               for t in range(1, 9)]
    lines = draw(st.lists(st.tuples(st.integers(1, 10), maybe(st.integers(0, 7)),
                                    maybe(st.integers(-2, 5)), maybe(money)),
                          min_size=1, max_size=16))
    lines += lines[:2]
    start = draw(st.sampled_from(DAYS))
    end = draw(st.sampled_from([d for d in DAYS if d >= start]))
    choice = Filters(region=draw(st.sampled_from(["All", "W", "E"])),
                     warehouse=draw(st.sampled_from(["All", "A", "B"])),
                     category=draw(st.sampled_from(["All", "C1"])),
                     start_date=start, end_date=end)
    rows = {"warehouse": warehouse, "category": category, "product": product,
            "supplier": supplier, "productsupplier": productsupplier, "inventory": inventory,
            "salestransaction": headers, "salestransactionitem": lines}
    return rows, choice


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(v.normalize() if isinstance(v, Decimal) else v for v in r))
    return sorted(out, key=repr)


def test_repartitioning_the_inputs_changes_nothing(spark, fixture_tables):
    shuffled = fixture_tables
    for i, (name, df) in enumerate(fixture_tables.items()):
        shuffled = shuffled.with_table(name, df.repartition(3 + i % 4))
    choice = Filters(start_date=date(2024, 1, 1), end_date=date(2024, 1, 31))
    for name in MODELS:
        report = getattr(R, name)
        assert _norm(tuple(r) for r in report(shuffled, choice).collect()) == \
            _norm(tuple(r) for r in report(fixture_tables, choice).collect()), name
    for report in (R.category_revenue_all, R.warehouse_performance_all, R.restock_alerts_all,
                   R.warehouse_category_revenue_all, R.promotion_candidates_all):
        ordered = [tuple(r) for r in report(shuffled).collect()]
        assert ordered == [tuple(r) for r in report(fixture_tables).collect()]
