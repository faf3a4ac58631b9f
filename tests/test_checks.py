"""Checks find deliberately planted faults, and the star job refuses to publish a faulty star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salestar.operators import checks
from salestar.plans.star_job import check_star
from salestar.schemas import STAR_TABLES, struct_type


def _table(spark, name, rows):
    layout = STAR_TABLES[name]
    return spark.createDataFrame([tuple(r) + (None,) * (len(layout) - len(r)) for r in rows], struct_type(layout))


def broken_star(spark):
    # Made-up star tables with a duplicated and a NULL key and dangling foreign keys.
    day = dt.date(2021, 1, 1)
    return {
        "dim_customer": _table(spark, "dim_customer", [(1,), (1,), (None,)]),
        "dim_seller": _table(spark, "dim_seller", [(1,)]),
        "dim_product": _table(spark, "dim_product", [(1,), (2,)]),
        "dim_store": _table(spark, "dim_store", [(1,)]),
        "dim_supplier": _table(spark, "dim_supplier", [(1,)]),
        "dim_date": _table(spark, "dim_date", [(1, day), (2, day)]),
        "fact_sales": _table(
            spark,
            "fact_sales",
            [(1, 1, 1, 1, 1, 1, 1), (2, 1, 1, 3, 1, 1, 1), (3, 1, 1, 3, 1, 1, 9), (4, None, 1, 1, 1, 1, 1)],
        ),
    }


def test_key_check_finds_duplicates_and_nulls(spark):
    rows = {(r["table_name"], r["key_column"]): r for r in checks.key_check(broken_star(spark)).collect()}
    assert (rows[("dim_customer", "customer_id")]["null_keys"], rows[("dim_customer", "customer_id")]["duplicate_keys"]) == (1, 1)
    assert rows[("dim_date", "full_date")]["duplicate_keys"] == 1
    assert rows[("fact_sales", "sale_id")]["duplicate_keys"] == 0


def test_foreign_key_check_counts_orphan_rows(spark):
    rows = {r["fk_column"]: r["orphan_rows"] for r in checks.foreign_key_check(broken_star(spark)).collect()}
    assert rows == {"customer_id": 0, "seller_id": 0, "product_id": 2, "store_id": 0, "supplier_id": 0, "date_id": 1}


def test_star_with_faults_is_not_publishable(spark):
    findings = check_star(broken_star(spark))
    assert any("product_id" in f for f in findings) and any("customer_id" in f for f in findings)


def test_consecutive_check_detects_gaps_and_repeats(spark):
    df = spark.createDataFrame([(1,), (2,), (4,)], "n int")
    assert not checks.consecutive_check(df, "n", "t").collect()[0]["ok"]
    df = spark.createDataFrame([(1,), (2,), (2,)], "n int")
    assert not checks.consecutive_check(df, "n", "t").collect()[0]["ok"]
    df = spark.createDataFrame([(2,), (1,), (3,)], "n int")
    assert checks.consecutive_check(df, "n", "t").collect()[0]["ok"]


def test_length_check_counts_code_points(spark):
    # Accented letters are one code point each though two bytes in UTF-8.
    df = spark.createDataFrame([("ééééé",), ("abcdef",), (None,)], "s string")
    row = checks.length_violations(df, {"s": 5}, "t").collect()[0]
    assert row["violations"] == 1


def test_row_count_gate(spark):
    df = spark.range(3).select(F.col("id").cast("int").alias("id"))
    assert checks.row_count_gate(df, 3).collect()[0]["ok"] is True
    assert checks.row_count_gate(df, 4).collect()[0]["ok"] is False
