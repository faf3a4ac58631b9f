"""Published tables: readers switch to a whole new set of tables at once.

A warehouse folder holds a log of releases.  A release names the folders that make
up each table, and it exists from the moment when the one file of its log entry is
committed.  So readers meet all tables of a release or none, a job that stops midway
changes nothing, and a table grows by one more folder without being rewritten.

An entry may name the load that it brought, so that a load arriving again is known.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.sources.tables import remove_own_folder, table_path

LOG = "_releases"
ENTRY = "release long, load string, table_name string, folder string"

# Folders for releases that this process has handed out, by warehouse; only these are ever removed.
_own_folders: dict[str, set[str]] = {}


def new_folder(warehouse: str) -> str:
    """A fresh folder inside the warehouse for tables that wait for their release."""
    name = f"tables-{uuid.uuid4().hex}"
    _own_folders.setdefault(warehouse, set()).add(name)
    return table_path(warehouse, name)


def _log(spark: SparkSession, warehouse: str) -> DataFrame:
    try:
        return spark.read.parquet(table_path(warehouse, LOG))
    except AnalysisException:
        return spark.createDataFrame([], ENTRY)


def _entries(spark: SparkSession, warehouse: str) -> list:
    """The log entries of the latest release."""
    log = _log(spark, warehouse)
    return log.join(log.agg(F.max("release").alias("release")), "release").collect()


def released(spark: SparkSession, warehouse: str) -> dict[str, list[str]]:
    """The folders of each table in the latest release; empty before the first."""
    tables: dict[str, list[str]] = {}
    for row in _entries(spark, warehouse):
        tables.setdefault(row["table_name"], []).append(table_path(warehouse, row["folder"]))
    return tables


def release(spark: SparkSession, warehouse: str, tables: dict[str, Iterable[str]], load: str | None = None) -> None:
    """Make ``tables`` (folders inside the warehouse, by table name) the latest release."""
    number = 1 + (_log(spark, warehouse).agg(F.max("release")).first()[0] or 0)
    rows = [(number, load, name, folder.removeprefix(warehouse.rstrip("/") + "/")) for name, folders in tables.items() for folder in folders]
    # One file: Spark moves it into the log when the write is complete, all at once.
    spark.createDataFrame(rows, ENTRY).coalesce(1).write.mode("append").parquet(table_path(warehouse, LOG))


def is_loaded(spark: SparkSession, warehouse: str, load: str) -> bool:
    """Whether some release brought this load."""
    return not _log(spark, warehouse).where(F.col("load") == load).isEmpty()


def read_released(spark: SparkSession, warehouse: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Tables of the latest release by name, all of the same release."""
    tables = released(spark, warehouse)
    return {name: spark.read.parquet(*tables[name]) for name in names}


def remove_superseded(spark: SparkSession, warehouse: str) -> None:
    """Remove the folders that this process made for earlier releases, or for releases that never came.

    Folders of other processes stay: their tables may still be waiting for release.
    Jobs that still read an earlier release should end first.
    """
    used = {row["folder"].split("/")[0] for row in _entries(spark, warehouse)}
    for name in _own_folders.get(warehouse, set()) - used:
        remove_own_folder(spark, table_path(warehouse, name))
        _own_folders[warehouse].discard(name)
