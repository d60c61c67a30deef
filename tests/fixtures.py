"""Small hand-made inputs with hand-derived results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.schema import CELLS, VALUE_ALIASES

# A 12-row dirty upload (made up for the tests): an exact repeat, an
# impossible date, alias and unknown spellings, padded and upper-case
# product names, junk and missing numbers, a zero and a missing quantity,
# negative stock and a row without product.
GOLDEN = [
    (1, "V1", "03/01/2025", "Store North", "leche 400g", "lactios", "10", "4.00", "999", "10", "efec."),
    (2, "V1", "03/01/2025", "Store North", "leche 400g", "lactios", "10", "4.00", "999", "10", "efec."),
    (3, "V2", "05/01/2025", "stor north", " LECHE  400G ", "Lácteos", "8", "4.25", "34", "20", "Tarjeta"),
    (4, "V3", "06/01/2025", "Store  South", "Leche 400g", "lct", "1", None, None, None, None),
    (5, "V4", "31/02/2025", "Store North", "Leche 400g", "Lácteos", "1", "100", "100", "500", "Yape"),
    (6, "V5", "01/02/2025", "Store South", "coca-cola", "bebs", "0", "6.00", "0", "30", "yp"),
    (7, "V6", "02/02/2025", "Store South", "Coca-Cola", "BEBIDAS", "2", "4.00", "8", "-5", "Yape"),
    (8, "V7", "03/02/2025", "Store North", "coca-cola", "Bebidas", "1", "abc", "5", "40", "trj"),
    (9, "V8", "04/02/2025", "Store North", "pan", "panadería", None, "1.00", "1", "50", "Efectivo"),
    (10, "V9", "12/02/2025", "Store South", "pan", "panadería", "4", "2.22", "8.88", "5", "Efectivo"),
    (11, "V10", "12/02/2025", "Store North", None, "Snacks", "3", "2.00", "6", "15", "Yape"),
    (12, "V11", "10/01/2025", "Store South", "sal", "abarr.", "2", None, None, "25", "Tarjeta"),
]

# Spellings made up for the tests.
_CATEGORY = {"Snacks": ["piqueo"], "Lácteos": ["lactios", "lct"], "Bebidas": ["bebs"], "Abarrotes": ["abarr."]}
_PAYMENT = {"Efectivo": ["efec."], "Tarjeta": ["trj"], "Yape": ["yp"]}
_BRANCH = {f"Store {b}": [f"stor {b.lower()}"] for b in ["North", "South", "East", "West", "Old Town"]}


def aliases(spark: SparkSession) -> DataFrame:
    rows = []
    for field, table in (("category", _CATEGORY), ("payment", _PAYMENT), ("branch", _BRANCH)):
        for canon, extra in table.items():
            for a in [canon.lower(), *extra]:
                rows.append((len(rows) + 1, field, a, canon))
    return spark.createDataFrame(rows, VALUE_ALIASES)


def raw(spark: SparkSession, rows=GOLDEN, file_id: int = 1) -> DataFrame:
    data = [(file_id, r[0], *r[1:], None) for r in rows]
    return spark.createDataFrame(
        data, "file_id long, row_pos long, " + ", ".join(f"{c} string" for c in CELLS))
