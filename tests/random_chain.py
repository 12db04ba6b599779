"""A small retail chain with random rows, nulls, repeats and keys that point nowhere."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal


def random_chain(seed: int, warehouses: int = 8, products: int = 30, receipts: int = 60) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    maybe = lambda value: None if rng.random() < 0.06 else value
    stock = [(rng.randint(1, warehouses + 1), maybe(rng.randint(1, products + 1)), maybe(rng.randint(-2, 40)),
              maybe(rng.randint(5, 25))) for _ in range(warehouses * products // 2)]
    lines = [(rng.randint(1, receipts + 3), maybe(1 if rng.random() < 0.3 else rng.randint(1, products + 1)),
              maybe(rng.randint(-2, 6)), maybe(Decimal(rng.randint(-500, 5000)).scaleb(-2))) for _ in range(5 * receipts)]
    day = lambda: datetime(2024, 1, 1, 9) + timedelta(days=rng.randint(0, 60), seconds=rng.randint(0, 40_000))
    return {
        "warehouse": [(i, f"W{i % 5}", "Town", rng.choice(["North", "South", "north", None])) for i in range(1, warehouses + 1)],
        "category": [(i, rng.choice(["Tea", "Toys", None]), rng.choice(["D1", "D2"])) for i in range(1, 6)],
        "product": [(i, maybe(f"P{i % 7}"), maybe(rng.randint(1, 6)), None) for i in range(1, products + 1)],
        "supplier": [(i, f"S{i}") for i in range(1, 4)],
        "productsupplier": [(rng.randint(1, products + 1), maybe(rng.randint(1, 4)), maybe(rng.randint(0, 9)))
                            for _ in range(products)],
        "inventory": stock + stock[:3],
        "salestransaction": [(i, maybe(rng.randint(1, warehouses + 1)), maybe(day()),
                              Decimal(rng.randint(0, 9000)).scaleb(-2)) for i in range(1, receipts + 1)],
        "salestransactionitem": lines + lines[:3],
    }
