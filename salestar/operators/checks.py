"""Data checks.  Each returns a DataFrame of findings; the calling job decides whether to stop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.functions.cleaning import leading_or_trailing_whitespace
from salestar.model import ENTITIES
from salestar.schemas import STAR_ORDER, STAR_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_audit(clean: DataFrame) -> DataFrame:
    """One row: records read and records without a usable sale date, in a single pass."""
    return clean.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("sale_date_parsed").isNull()).alias("invalid_sale_dates"),
    )


def layer_counts(raw: DataFrame, fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row: rows of the raw records, the fact and the date dimension.

    Three labelled one-row counts are unioned and pivoted into one row.
    """
    layers = {"raw_rows": raw, "fact_rows": fact, "date_rows": dim_date}
    counts = _union(
        [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("layer"), "n") for name, df in layers.items()]
    )
    return counts.groupBy().pivot("layer", list(layers)).agg(F.first("n")).select(
        *[F.col(name).cast("bigint") for name in layers]
    )


def row_count_gate(raw: DataFrame, expected: int) -> DataFrame:
    """One row: actual row count, the expected count, and whether they agree."""
    actual = raw.agg(F.count(F.lit(1)).alias("actual"))
    return actual.select(
        "actual", F.lit(expected).cast("bigint").alias("expected"), (F.col("actual") == F.lit(expected)).alias("ok")
    )


def key_check(star: dict[str, DataFrame]) -> DataFrame:
    """NULL and duplicated values of each star table's primary key and of ``dim_date.full_date``."""
    checked = [(table, STAR_TABLES[table][0][0]) for table in STAR_ORDER]
    checked.insert(6, ("dim_date", "full_date"))
    frames = []
    for table, column in checked:
        per_value = star[table].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_value.agg(
                F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
                F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("key_column"),
                F.col("null_keys").cast("bigint"),
                F.col("duplicate_keys").cast("bigint"),
            )
        )
    return _union(frames)


def foreign_key_check(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL dimension id has no parent row, per foreign key.

    The fact is first reduced to one row per id with its row count (partial
    aggregation absorbs hot ids), and only that table is anti-joined with the
    parent's ids.
    """
    fact = star["fact_sales"]
    parents = [(entity.id_column, entity.table) for entity in ENTITIES] + [("date_id", "dim_date")]
    frames = []
    for column, parent in parents:
        per_id = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_id.join(star[parent].select(column), column, "left_anti")
        frames.append(
            orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows")).select(
                F.lit(column).alias("fk_column"), F.lit(parent).alias("parent_table"), "orphan_rows"
            )
        )
    return _union(frames)


def length_violations(raw: DataFrame, limits: dict[str, int], table_name: str) -> DataFrame:
    """Per string column with a declared limit: values longer than it, in code points (one pass)."""
    columns = [c for c in raw.columns if c in limits]
    counts = raw.agg(*[F.count_if(F.char_length(c) > F.lit(limits[c])).alias(c) for c in columns])
    return _melt(counts, columns, table_name, "max_length")


def null_violations(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """Per column declared not nullable: the NULL values it holds (one pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _melt(counts, columns, table_name, "not_null")


def _melt(counts: DataFrame, columns: list[str], table_name: str, check_name: str) -> DataFrame:
    """Turn a one-row table of per-column counts into (table, column, check, violations) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations")) for c in columns])
    return counts.select(F.explode(pairs).alias("p")).select(
        F.lit(table_name).alias("table_name"),
        "p.column_name",
        F.lit(check_name).alias("check_name"),
        "p.violations",
    )


def consecutive_check(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """One row: whether ``column`` holds exactly the integers 1..row_count, each once.

    With n rows, the values are exactly 1..n iff they are all non-NULL, all
    distinct, the minimum is 1 and the maximum is n.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(column).alias("present"),
        F.count_distinct(column).alias("distinct"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    ok = (F.col("row_count") == 0) | (
        (F.col("present") == F.col("row_count"))
        & (F.col("distinct") == F.col("row_count"))
        & (F.col("low") == 1)
        & (F.col("high") == F.col("row_count"))
    )
    return stats.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "row_count", ok.alias("ok")
    )


def whitespace_residue(clean: DataFrame) -> DataFrame:
    """String columns whose cleaned values still start or end with Unicode white space."""
    columns = [f.name for f in clean.schema.fields if f.dataType.simpleString() == "string"]
    counts = clean.agg(*[F.count_if(leading_or_trailing_whitespace(F.col(c))).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values_left")) for c in columns])
    return counts.select(F.explode(pairs).alias("p")).select("p.column_name", "p.values_left").where(
        F.col("values_left") > 0
    )
