"""Parquet tables: sources, tables that replace each other, and copies that a job keeps for its own use.

A table is a folder of Parquet files.  ``overwrite`` removes the previous contents
first, so a crash while a table is being replaced leaves it missing; tables that
readers rely on are published by :mod:`salestar.sources.releases` instead.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from salestar.session import scratch_dir


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder.rstrip("/"), name)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, f"{name}.parquet"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by :func:`replace_table`."""
    return spark.read.parquet(table_path(folder, name))


def replace_table(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as table ``name`` under ``folder``, replacing any previous contents."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder of the session's shared scratch space, and read back."""
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As :func:`store`, for the length of a ``with`` block; the copy is removed after it."""
    folder = scratch_dir(df.sparkSession, name)
    try:
        df.write.parquet(folder)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)
    finally:
        remove_own_folder(df.sparkSession, folder)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job has made itself, on whatever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
