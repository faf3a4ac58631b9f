"""Tables that a job writes on its way and reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salestar.session import scratch_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to shared storage and read back, so that joins are planned by its true size."""
    folder = scratch_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
