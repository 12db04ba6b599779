"""The five filtered reports in plain Python, row by row, as the rules of each report state them."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal


def total(values):
    """Sum without nulls; null if nothing is left."""
    known = [v for v in values if v is not None]
    return sum(known[1:], known[0]) if known else None


def cents(value):
    return None if value is None else Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def by_id(rows):
    return {r[0]: r for r in rows}


def chosen(value, choice):
    return choice == "All" or value == choice


def in_range(moment, choice):
    return moment is not None and choice.start_date <= moment.date() <= choice.end_date


def sold_lines(tables, choice):
    """Lines with product, category, header and warehouse that pass all filters."""
    products, categories, headers, warehouses = (
        by_id(tables[t]) for t in ("product", "category", "salestransaction", "warehouse"))
    for receipt, product, quantity, subtotal in tables["salestransactionitem"]:
        header = headers.get(receipt)
        warehouse = warehouses.get(header[1]) if header else None
        category = categories.get(products[product][2]) if product in products else None
        if (warehouse and category and chosen(warehouse[3], choice.region) and chosen(warehouse[1], choice.warehouse)
                and chosen(category[1], choice.category) and in_range(header[2], choice)):
            yield warehouse, category, receipt, quantity, subtotal


def revenue_by(key, tables, choice):
    groups = defaultdict(list)
    for warehouse, category, *line in sold_lines(tables, choice):
        groups[key(warehouse, category)].append(line)
    return [(*k, cents(total(s for _, _, s in g)), total(q for _, q, _ in g), len({r for r, _, _ in g}))
            for k, g in groups.items()]


def category_revenue(tables, choice):
    return revenue_by(lambda warehouse, category: category[1:3], tables, choice)


def warehouse_category_revenue(tables, choice):
    return revenue_by(lambda warehouse, category: (*warehouse[1:4], category[1]), tables, choice)


def warehouse_performance(tables, choice):
    left = []
    for warehouse in tables["warehouse"]:
        own = [h for h in tables["salestransaction"] if h[1] == warehouse[0]]
        kept = [h for h in own if h[2] is None or in_range(h[2], choice)]
        if chosen(warehouse[3], choice.region) and chosen(warehouse[1], choice.warehouse) and (kept or not own):
            left.append((warehouse, total(h[3] for h in kept) or Decimal(0), len(kept)))
    return [(*w, cents(revenue), count, 1 + sum(o[3] == w[3] and other > revenue for o, other, _ in left))
            for w, revenue, count in left]


def stock(tables, choice):
    """Stock rows with warehouse, product and category that pass the filters."""
    products, categories, warehouses = (by_id(tables[t]) for t in ("product", "category", "warehouse"))
    for place, item, units, level in tables["inventory"]:
        warehouse, product = warehouses.get(place), products.get(item)
        category = categories.get(product[2]) if product else None
        if (warehouse and category and chosen(warehouse[3], choice.region) and chosen(warehouse[1], choice.warehouse)
                and chosen(category[1], choice.category)):
            yield warehouse, product, category, units, level


def restock_alerts(tables, choice):
    suppliers = by_id(tables["supplier"])
    found = []
    for warehouse, product, category, units, level in stock(tables, choice):
        if units is None or level is None or units > level + 5:
            continue
        status = "Out of Stock" if units == 0 else "Restock Now" if units < level else "Monitor Closely"
        for _, supplier, days in [s for s in tables["productsupplier"] if s[0] == product[0]] or [(None, None, None)]:
            name = suppliers[supplier][1] if supplier in suppliers else None
            found.append((*warehouse[1:4], *product[:2], category[1], units, level, days, name, status))
    return found


def promotion_candidates(tables, choice):
    headers = by_id(tables["salestransaction"])
    sold = defaultdict(list)
    for warehouse, product, category, units, level in stock(tables, choice):
        lines = [line for line in tables["salestransactionitem"] if line[1] == product[0]]
        kept = [line for line in lines if line[0] not in headers or headers[line[0]][2] is None
                or in_range(headers[line[0]][2], choice)]
        if kept or not lines:
            sold[*warehouse[1:4], *product[:2], category[1], units, level, product[3]] += [line[2] for line in kept]
    found = []
    for (*position, units, level, details), quantities in sold.items():
        count = total(quantities) or 0
        spare = units is not None and level is not None and units > level
        words = (details or "").lower()
        label = ("Potential Dead Stock" if spare and count == 0
                 else "Seasonal Promotion Candidate" if spare and "winter" in words
                 else "Seasonal Inventory Review" if spare and "summer" in words
                 else "No Immediate Promotion Needed")
        found.append((*position, units, level, count, details, label))
    return found


MODELS = {model.__name__: model for model in (
    category_revenue, warehouse_performance, restock_alerts, warehouse_category_revenue, promotion_candidates)}
