"""Dimension lookups with a size-aware join strategy.

Entity dimensions can be as large as the fact (every sale may bring a new
customer), so they are joined without a hint: the planner broadcasts them only
when their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
adaptive execution re-plans from runtime sizes, splitting skewed keys (one hot
product can carry a tenth of all sales) when it falls back to a sort-merge join.

The date dimension holds one row per distinct calendar day, at most 366 per
year of four-digit years, i.e. a few thousand narrow rows in practice and a
hard ceiling of about 3.7 million; it is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(facts: DataFrame, lookup: DataFrame, key: str, bounded: bool = False) -> DataFrame:
    """Inner equi-join of facts to a dimension lookup on ``key``.

    ``bounded`` marks a lookup whose row count has a proven small ceiling (the
    calendar); only such lookups are broadcast explicitly.
    """
    return facts.join(F.broadcast(lookup) if bounded else lookup, key, "inner")
