"""Declared layouts of the raw record, the star schema and the report marts.

These column lists fix names, order and types; they must match what downstream
readers and the declared layout table (``ddl_columns``) expect.  ``conform``
projects any DataFrame onto a layout with one ``select`` of casts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw sale record as delivered: 50 columns in file order, with their types.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("id", "int"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "decimal(12,2)"),
    ("product_quantity", "int"),
    ("sale_date", "string"),
    ("sale_customer_id", "int"),
    ("sale_seller_id", "int"),
    ("sale_product_id", "int"),
    ("sale_quantity", "int"),
    ("sale_total_price", "decimal(14,2)"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "decimal(12,2)"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "decimal(4,1)"),
    ("product_reviews", "int"),
    ("product_release_date", "string"),
    ("product_expiry_date", "string"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
]

# Load lineage carried by stored raw records: delivered file and its load time.
LINEAGE_COLUMNS: list[tuple[str, str]] = [("source_file", "string"), ("ingested_at", "timestamp")]

# Parsed dates appended by the cleaning step: (output column, raw text column).
PARSED_DATES: list[tuple[str, str]] = [
    ("sale_date_parsed", "sale_date"),
    ("release_date_parsed", "product_release_date"),
    ("expiry_date_parsed", "product_expiry_date"),
]

STAR_TABLES: dict[str, list[tuple[str, str]]] = {
    "dim_customer": [
        ("customer_id", "int"), ("first_name", "string"), ("last_name", "string"), ("age", "int"),
        ("email", "string"), ("country", "string"), ("postal_code", "string"), ("pet_type", "string"),
        ("pet_name", "string"), ("pet_breed", "string"), ("pet_category", "string"),
    ],
    "dim_seller": [
        ("seller_id", "int"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
        ("country", "string"), ("postal_code", "string"),
    ],
    "dim_product": [
        ("product_id", "int"), ("name", "string"), ("category", "string"), ("price", "decimal(12,2)"),
        ("quantity", "int"), ("weight", "decimal(12,2)"), ("color", "string"), ("size", "string"),
        ("brand", "string"), ("material", "string"), ("description", "string"),
        ("rating", "decimal(4,1)"), ("reviews", "int"), ("release_date", "date"), ("expiry_date", "date"),
    ],
    "dim_store": [
        ("store_id", "int"), ("name", "string"), ("location", "string"), ("city", "string"),
        ("state", "string"), ("country", "string"), ("phone", "string"), ("email", "string"),
    ],
    "dim_supplier": [
        ("supplier_id", "int"), ("name", "string"), ("contact", "string"), ("email", "string"),
        ("phone", "string"), ("address", "string"), ("city", "string"), ("country", "string"),
    ],
    "dim_date": [
        ("date_id", "int"), ("full_date", "date"), ("day", "int"), ("month", "int"), ("year", "int"),
        ("quarter", "int"), ("day_of_week", "int"), ("month_name", "string"),
    ],
    "fact_sales": [
        ("sale_id", "int"), ("customer_id", "int"), ("seller_id", "int"), ("product_id", "int"),
        ("store_id", "int"), ("supplier_id", "int"), ("date_id", "int"), ("sale_quantity", "int"),
        ("sale_total_price", "decimal(14,2)"),
    ],
}

# Publishing order of the star: dimensions before the fact that references them.
STAR_ORDER = ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date", "fact_sales"]

MART_TABLES: dict[str, list[tuple[str, str]]] = {
    "mart_sales_by_product": [
        ("product_id", "int"), ("product_name", "string"), ("product_category", "string"),
        ("product_brand", "string"), ("total_quantity_sold", "bigint"), ("total_revenue", "double"),
        ("avg_price", "double"), ("avg_rating", "double"), ("avg_reviews", "double"), ("product_rank", "int"),
    ],
    "mart_sales_by_customer": [
        ("customer_id", "int"), ("customer_name", "string"), ("customer_email", "string"),
        ("customer_country", "string"), ("customer_age", "int"), ("total_purchases", "bigint"),
        ("total_spent", "double"), ("avg_check", "double"), ("customer_rank", "int"),
    ],
    "mart_sales_by_time": [
        ("year", "int"), ("month", "int"), ("month_name", "string"), ("quarter", "int"),
        ("total_sales", "bigint"), ("total_revenue", "double"), ("avg_order_size", "double"),
        ("avg_order_value", "double"),
    ],
    "mart_sales_by_store": [
        ("store_id", "int"), ("store_name", "string"), ("store_city", "string"), ("store_country", "string"),
        ("total_sales", "bigint"), ("total_revenue", "double"), ("avg_check", "double"), ("store_rank", "int"),
    ],
    "mart_sales_by_supplier": [
        ("supplier_id", "int"), ("supplier_name", "string"), ("supplier_country", "string"),
        ("total_products_sold", "bigint"), ("total_revenue", "double"), ("avg_product_price", "double"),
        ("supplier_rank", "int"),
    ],
    "mart_product_quality": [
        ("product_id", "int"), ("product_name", "string"), ("product_category", "string"),
        ("product_brand", "string"), ("avg_rating", "double"), ("total_reviews", "bigint"),
        ("total_sales_qty", "bigint"), ("total_revenue", "double"), ("rating_rank_best", "int"),
        ("rating_rank_worst", "int"), ("rating_sales_correlation", "double"),
    ],
}

# On-disk sort key of each mart, the order readers can skip data by.
MART_SORT_KEYS: dict[str, list[str]] = {
    "mart_sales_by_product": ["product_category", "total_revenue", "product_id"],
    "mart_sales_by_customer": ["customer_country", "total_spent", "customer_id"],
    "mart_sales_by_time": ["year", "month"],
    "mart_sales_by_store": ["store_country", "total_revenue", "store_id"],
    "mart_sales_by_supplier": ["supplier_country", "total_revenue", "supplier_id"],
    "mart_product_quality": ["product_category", "avg_rating", "product_id"],
}

MART_ORDER = list(MART_TABLES)

CLEAN_COLUMNS: list[tuple[str, str]] = (
    RAW_COLUMNS + LINEAGE_COLUMNS + [(name, "date") for name, _ in PARSED_DATES]
)


_SIMPLE_TYPES = {
    "binary": T.BinaryType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def data_type(kind: str) -> T.DataType:
    """The Spark type of a declared type name such as ``int`` or ``decimal(12,2)``."""
    match = _DECIMAL.fullmatch(kind.strip())
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    return _SIMPLE_TYPES[kind.strip()]


def struct_type(layout: list[tuple[str, str]], not_null: tuple[str, ...] = ()) -> T.StructType:
    """A ``StructType`` for a layout; columns in ``not_null`` are declared non-nullable."""
    return T.StructType([T.StructField(name, data_type(kind), name not in not_null) for name, kind in layout])


def conform(df: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Exactly the layout's columns, in its order, cast to its types; extra columns are dropped."""
    return df.select(*[F.col(name).cast(data_type(kind)).alias(name) for name, kind in layout])


class Declarations:
    """The declared layout table (one row per declared column, a fixed few hundred rows).

    It is collected once and every layout, sort key, length limit and
    not-null list is derived from that small local copy.
    """

    def __init__(self, rows: list) -> None:
        self.rows = sorted({(r["table_name"], r["column_name"]): r for r in rows}.values(), key=lambda r: (r["table_name"], r["position"]))

    @classmethod
    def read(cls, ddl: DataFrame) -> "Declarations":
        columns = ["table_name", "column_name", "position", "spark_type", "max_length", "nullable", "sort_position"]
        return cls(ddl.select(*columns).distinct().collect())

    def _of(self, table_name: str) -> list:
        return [r for r in self.rows if r["table_name"] == table_name]

    def layout(self, table_name: str) -> list[tuple[str, str]]:
        return [(r["column_name"], r["spark_type"]) for r in self._of(table_name)]

    def sort_key(self, table_name: str) -> list[str]:
        keyed = [r for r in self._of(table_name) if r["sort_position"] is not None]
        return [r["column_name"] for r in sorted(keyed, key=lambda r: r["sort_position"])]

    def length_limits(self, table_name: str) -> dict[str, int]:
        return {r["column_name"]: int(r["max_length"]) for r in self._of(table_name) if r["max_length"] is not None}

    def not_null_columns(self, table_name: str) -> list[str]:
        return [r["column_name"] for r in self._of(table_name) if not r["nullable"]]


def layout_from_ddl(ddl: DataFrame, table_name: str) -> list[tuple[str, str]]:
    """One table's declared columns, in position order."""
    return Declarations.read(ddl).layout(table_name)
