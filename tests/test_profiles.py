"""Profiles and checks against brute-force computations over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from salestar.plans import queries


def test_approx_profile_within_five_percent(spark, sf001):
    exact = {r["profile"]: r["distinct_count"] for r in queries.cardinality_profile(spark, sf001).collect()}
    approx = {r["profile"]: r["distinct_count"] for r in queries.approx_cardinality_profile(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for name, value in exact.items():
        if value < 100:
            assert approx[name] == value, name
        else:
            assert abs(approx[name] - value) <= 0.05 * value, name


def test_whitespace_residue_matches_python(spark, sf001):
    clean = queries.clean_sales(spark, sf001)
    strings = [f.name for f in clean.schema.fields if f.dataType.simpleString() == "string"]
    expected = {}
    for row in clean.select(*strings).collect():
        for name in strings:
            v = row[name]
            if v and (v[0].isspace() or v[-1].isspace()):
                expected[name] = expected.get(name, 0) + 1
    got = {r["column_name"]: r["values_left"] for r in queries.whitespace_residue(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["invalid_sale_date_rows", "source_file_audit"])
def test_audit_laws(spark, sf001, name):
    audit = queries.load_audit(spark, sf001).collect()[0]
    rows = getattr(queries, name)(spark, sf001).collect()
    if name == "invalid_sale_date_rows":
        assert len(rows) == audit["invalid_sale_dates"]
    else:
        assert sum(r["raw_rows"] for r in rows) == audit["raw_rows"]
        assert sum(r["invalid_sale_dates"] for r in rows) == audit["invalid_sale_dates"]


def test_null_profile_matches_duckdb(spark, sf001):
    got = [tuple(r) for r in queries.null_profile(spark, sf001).collect()]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sale_records AS SELECT * FROM read_parquet('{sf001}/sale_records.parquet')")
    columns = con.execute("DESCRIBE sale_records").fetchall()
    total = con.execute("SELECT count(*) FROM sale_records").fetchone()[0]
    expected = []
    for name, kind, *_ in columns:
        nulls = con.execute(f"SELECT count(*) FROM sale_records WHERE {name} IS NULL").fetchone()[0]
        empties = (
            con.execute(f"SELECT count(*) FROM sale_records WHERE trim({name}, ' ') = ''").fetchone()[0]
            if kind == "VARCHAR"
            else None
        )
        expected.append((name, nulls, empties, total))
    assert got == expected


def test_sales_wide_keeps_every_fact(spark, sf001):
    from pyspark.sql import functions as F

    wide = queries.sales_wide(spark, sf001)
    fact = queries.fact_sales(spark, sf001)
    assert len(wide.columns) == 59 and wide.columns[:9] == fact.columns
    totals = lambda df: df.agg(F.count(F.lit(1)), F.sum("sale_quantity"), F.sum("sale_total_price")).collect()[0]
    assert tuple(totals(wide)) == tuple(totals(fact))
    assert wide.where(F.col("full_date").isNull() | F.col("product_name").isNull() & F.col("product_id").isNull()).count() == 0
