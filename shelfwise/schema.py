"""Declared schemas of the eight retail tables.

Ids are 64-bit, counts are 32-bit, money is decimal(18,2) in whole cents and
the receipt time is a timestamp without time zone, so the calendar day of a
receipt never depends on the session time zone.  Every column is nullable and
no foreign key is assumed to hold.  Keeping all type choices here means a
change of source DDL touches one file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WAREHOUSE = _struct(
    ("warehouseid", LongType()),
    ("name", StringType()),
    ("location", StringType()),
    ("region", StringType()),
)

CATEGORY = _struct(
    ("categoryid", LongType()),
    ("name", StringType()),
    ("deptcode", StringType()),
)

PRODUCT = _struct(
    ("productid", LongType()),
    ("name", StringType()),
    ("categoryid", LongType()),
    ("product_details", StringType()),
)

SUPPLIER = _struct(
    ("supplierid", LongType()),
    ("name", StringType()),
)

PRODUCTSUPPLIER = _struct(
    ("productid", LongType()),
    ("supplierid", LongType()),
    ("leadtimedays", IntegerType()),
)

INVENTORY = _struct(
    ("warehouseid", LongType()),
    ("productid", LongType()),
    ("stockquantity", IntegerType()),
    ("reorderlevel", IntegerType()),
)

SALESTRANSACTION = _struct(
    ("transactionid", LongType()),
    ("warehouseid", LongType()),
    ("transactiondate", TimestampNTZType()),
    ("totalamount", MONEY),
)

SALESTRANSACTIONITEM = _struct(
    ("transactionid", LongType()),
    ("productid", LongType()),
    ("quantity", IntegerType()),
    ("subtotal", MONEY),
)

# Logical table name -> declared schema.  The supplier table is exported
# under the name retail_supplier; the logical name stays "supplier".
SCHEMAS: dict[str, StructType] = {
    "warehouse": WAREHOUSE,
    "category": CATEGORY,
    "product": PRODUCT,
    "supplier": SUPPLIER,
    "productsupplier": PRODUCTSUPPLIER,
    "inventory": INVENTORY,
    "salestransaction": SALESTRANSACTION,
    "salestransactionitem": SALESTRANSACTIONITEM,
}

# Logical table name -> name of the exported table (file stem or view name).
EXPORTED_NAMES: dict[str, str] = {
    "warehouse": "warehouse",
    "category": "category",
    "product": "product",
    "supplier": "retail_supplier",
    "productsupplier": "productsupplier",
    "inventory": "inventory",
    "salestransaction": "salestransaction",
    "salestransactionitem": "salestransactionitem",
}

# First id column of each table: the key used for keyed audits and for
# splitting parallel reads into id ranges.
ID_COLUMNS: dict[str, str] = {
    "warehouse": "warehouseid",
    "category": "categoryid",
    "product": "productid",
    "supplier": "supplierid",
    "productsupplier": "productid",
    "inventory": "warehouseid",
    "salestransaction": "transactionid",
    "salestransactionitem": "transactionid",
}
