"""Each query with DuckDB SQL returns the same bag of rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from bags import duckdb_rows, same_bag
from salestar.plans import queries
from salestar.plans.duckdb_sql import available, duckdb_sql

SOURCE_TABLES = ["sale_records", "ddl_columns", "csv_exports"]


@pytest.mark.parametrize("name", available())
def test_query_matches_duckdb_sql(spark, odd, name):
    """On the odd tables: NULLs, repeated rows and repeated keys."""
    result = getattr(queries, name)(spark, odd)
    got = [tuple(r) for r in result.collect()]
    columns, expected = duckdb_rows(duckdb_sql(name), odd, SOURCE_TABLES)
    assert result.columns == columns
    difference = same_bag(got, expected)
    assert difference is None, difference
