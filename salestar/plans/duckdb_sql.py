"""DuckDB SQL that states, independently of Spark, what several queries return.

Each ``sql/<query>.sql`` file reads the source tables as views named after
them (``sale_records``, ``ddl_columns``) and is used by the test suite to
check the Spark result of the query of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def duckdb_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return (SQL_FOLDER / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))
