"""Stock positions, supplier exposure, best sellers and streamed warehouse revenue against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from conftest import make_tables
from random_chain import random_chain
from report_model import by_id, cents, restock_alerts, stock, total

from shelfwise.operators.filters import Filters
from shelfwise.plans import trends


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.fixture(scope="module", params=[21, 22])
def chain(request, spark):
    rows = random_chain(request.param)
    return rows, make_tables(spark, rows)


def status(units, level):
    if units == 0:
        return "Out of Stock"
    if units is None or level is None or units > level + 5:
        return "Healthy"
    return "Restock Now" if units < level else "Monitor Closely"


def test_stock_positions_and_their_counts(chain):
    rows, tables = chain
    wanted = [(w[0], *w[1:4], *p[:2], c[1], p[3], units, level, status(units, level))
              for w, p, c, units, level in stock(rows, Filters())]
    positions = trends.inventory_positions_with_status(tables)
    assert rows_of(positions) == sorted(wanted, key=repr)
    groups = defaultdict(list)
    for row in wanted:
        groups[row[3], row[6], row[10]].append(row)
    assert rows_of(trends.stock_status_by_region(positions)) == sorted(
        ((*key, len(found), total(r[8] for r in found), len({r[4] for r in found})) for key, found in groups.items()), key=repr)


def test_supplier_exposure(chain):
    rows, tables = chain
    groups = defaultdict(list)
    for alert in restock_alerts(rows, Filters()):
        if alert[9] is not None:
            groups[alert[9]].append(alert)
    wanted = []
    for name, found in groups.items():
        kinds = Counter(alert[10] for alert in found)
        wanted.append((int(name[1:]), name, len(found), kinds["Out of Stock"], kinds["Restock Now"],
                       len({alert[3] for alert in found}), max((a[8] for a in found if a[8] is not None), default=None)))
    assert rows_of(trends.supplier_alert_exposure(tables)) == sorted(wanted, key=repr)


def test_best_sellers_of_each_category(chain):
    rows, tables = chain
    products, categories, headers = (by_id(rows[t]) for t in ("product", "category", "salestransaction"))
    groups = defaultdict(lambda: defaultdict(list))
    for receipt, product, quantity, subtotal in rows["salestransactionitem"]:
        if receipt in headers and product in products and products[product][2] in categories:
            groups[categories[products[product][2]][1]][product].append((quantity, subtotal))
    wanted = []
    for category, sold in groups.items():
        units = {p: total(q for q, _ in lines) for p, lines in sold.items()}
        for product, lines in sold.items():
            rank = 1 + sum(u is not None and (units[product] is None or u > units[product]) for u in units.values())
            if rank <= 5:
                wanted.append((category, product, products[product][1], units[product], cents(total(s for _, s in lines)), rank))
    assert rows_of(trends.top_products_per_category(tables)) == sorted(wanted, key=repr)
