"""Small hand-built raw records for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from salestar.schemas import CLEAN_COLUMNS, LINEAGE_COLUMNS, RAW_COLUMNS, struct_type

RAW_LAYOUT = RAW_COLUMNS + LINEAGE_COLUMNS


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw records with every column not given set to NULL."""
    names = [name for name, _ in RAW_LAYOUT]
    data = [tuple(row.get(name) for name in names) for row in rows]
    return spark.createDataFrame(data, struct_type(RAW_LAYOUT))


def golden_rows() -> list[dict]:
    """Five sales: a padded repeat customer, a product at two rows, a NULL last name, a NULL sale date."""
    loaded = dt.datetime(2021, 5, 1, 12, 0, 0)

    def row(first, last, product, price, rating, reviews, store, supplier, sale_date, qty, total):
        return {
            "customer_first_name": first,
            "customer_last_name": last,
            "product_name": product,
            "product_price": Decimal(price),
            "product_rating": Decimal(rating),
            "product_reviews": reviews,
            "store_name": store,
            "supplier_name": supplier,
            "sale_date": sale_date,
            "sale_quantity": qty,
            "sale_total_price": Decimal(total),
            "source_file": "golden.csv",
            "ingested_at": loaded,
        }

    return [
        row("Ann", "Lee", "Bowl", "10.00", "4.5", 100, "North", "Acme", "1/3/2021", 1, "10.00"),
        row(" Ann ", "Lee", "Bowl", "10.00", "4.5", 100, "North", "Acme", "01/03/2021", 2, "20.00"),
        row("Ann", "Lee", "Cage", "40.00", "4.5", 7, "South", "Acme", "1/20/2021", 1, "40.00"),
        row("Bo", None, "Toy", "5.00", "2.0", 3, "South", "Best", "4/1/2021", 6, "30.00"),
        row("Cy", "Orr", "Leash", "8.00", "3.0", 1, "East", "Core", None, 1, "8.00"),
    ]


__all__ = ["CLEAN_COLUMNS", "golden_rows", "raw_frame"]
