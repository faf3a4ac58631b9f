"""Whole jobs over a folder of source tables: publish the star, build the marts, prove refreshes.

Every function takes ``(spark, source_dir)`` like the queries, writes into
fresh folders under the session's checkpoint folder, and returns a small
DataFrame describing what was written.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from salestar.model import ENTITIES, Entity
from salestar.operators import analysis
from salestar.plans.concurrency import run_all
from salestar.plans.marts_job import is_stored_sorted, marts_build, read_marts, star_and_marts_build, write_marts
from salestar.plans.queries import layout_table, raw_records, staged_star
from salestar.plans.star_job import IncompleteLoad, read_star, star_build
from salestar.schemas import MART_ORDER, STAR_ORDER, Declarations, layout_from_ddl
from salestar.session import scratch_dir
from salestar.sources import jdbc, releases
from salestar.sources.tables import read_table, replace_table, table_path

log = logging.getLogger(__name__)


def fingerprint(table: DataFrame) -> tuple:
    """Row count and two sums of row hashes: equal for the same bag of rows, in whatever order (NULLs equal, repeats counted).

    Columns are of plain types.  Each task adds up its own rows, so none travel, however
    large the table.  Other rows give the same sums about once in 2**128 cases.
    """
    return tuple(_hash_sums(table.select("*", F.lit(1).alias("_side")), table.columns))


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two DataFrames hold the same bag of rows, by their fingerprints."""
    if left.columns != right.columns:
        return False
    # Each row counts for one side and against the other; the union gives both the same types.
    both = left.select("*", F.lit(1).alias("_side")).union(right.select("*", F.lit(-1).alias("_side")))
    return not any(_hash_sums(both, left.columns))


def _hash_sums(rows: DataFrame, columns: list[str]) -> Row:
    # The hash passes over NULLs, so where they stand is hashed as well.
    content = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    hashes = [F.xxhash64(F.lit(seed), *content).cast("decimal(20,0)") for seed in (1, 2)]
    return rows.agg(F.sum("_side"), *[F.sum(F.col("_side") * h) for h in hashes]).first()


def table_report(spark: SparkSession, tables: dict[str, DataFrame], expected: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, same) comparing each table with its expected contents."""
    rows = [(name, df.count(), same_rows(df, expected[name])) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, same boolean")


def declared_mart_layouts(ddl: DataFrame) -> tuple[dict[str, list[tuple[str, str]]], dict[str, list[str]]]:
    """Column layouts and sort keys of the six marts, read once from the declared layout table."""
    declared = Declarations.read(ddl)
    return {name: declared.layout(name) for name in MART_ORDER}, {name: declared.sort_key(name) for name in MART_ORDER}


def star_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, check and publish the seven star tables; rows written per table."""
    return star_build(raw_records(spark, source_dir), scratch_dir(spark, "warehouse"))


def marts_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star, then build the six marts in their declared layout and sort order."""
    warehouse = scratch_dir(spark, "warehouse")
    star_build(raw_records(spark, source_dir), warehouse)
    return marts_build(spark, warehouse, *declared_mart_layouts(layout_table(spark, source_dir)))


def business_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one mart per entity with sales by business key, all at once, and return their rows."""
    star, warehouse = staged_star(spark, source_dir), scratch_dir(spark, "warehouse")
    folder = releases.new_folder(warehouse)

    def build(entity: Entity) -> str:
        return replace_table(analysis.business_mart(star["fact_sales"], star[entity.table], entity), folder, f"business_{entity.name}")

    written = run_all({f"business_{entity.name}": (lambda e=entity: build(e)) for entity in ENTITIES})
    releases.release(spark, warehouse, releases.released(spark, warehouse) | {name: [path] for name, path in written.items()})
    releases.remove_superseded(spark, warehouse)
    return reduce(DataFrame.unionByName, releases.read_released(spark, warehouse, written).values())


def gated_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the star job behind its row-count gate: first expecting a record too many, then the true count.

    The first run must stop before it writes anything; ``written_early`` tells
    whether a table existed after it.
    """
    raw = raw_records(spark, source_dir)
    warehouse, rows = scratch_dir(spark, "warehouse"), raw.count()
    try:
        star_build(raw, warehouse, expected_rows=rows + 1)
    except IncompleteLoad as stopped:
        log.info("stopped as expected: %s", stopped)
    tables = releases.released(spark, warehouse)
    early = {name: name in tables for name in STAR_ORDER}
    built = star_build(raw, warehouse, expected_rows=rows)
    for row in built.collect():
        print(f"{row['table_name']}: {row['row_count']} rows")
    flags = spark.createDataFrame(list(early.items()), "table_name string, written_early boolean")
    return flags.join(built, "table_name").select("table_name", "written_early", "row_count")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the star job twice on the same input and location; compare with the first run's tables."""
    raw = raw_records(spark, source_dir)
    warehouse = scratch_dir(spark, "warehouse")
    star_build(raw, warehouse)
    first_copy = scratch_dir(spark, "first-run")
    for name, table in read_star(spark, warehouse).items():
        replace_table(table, first_copy, name)
    star_build(raw, warehouse)
    first = {name: read_table(spark, first_copy, name) for name in STAR_ORDER}
    return table_report(spark, read_star(spark, warehouse), first)


def mart_sorted_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each mart sorted by its declared key and verify the stored order when read back."""
    _, keys = declared_mart_layouts(layout_table(spark, source_dir))
    folder = scratch_dir(spark, "marts")
    write_marts(staged_star(spark, source_dir), folder, sort_keys=keys)
    frames = [
        is_stored_sorted(spark, table_path(folder, name), keys[name]).select(
            F.lit(name).alias("table_name"), "row_count", "sorted"
        )
        for name in MART_ORDER
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


class RowCountMismatch(RuntimeError):
    """The loaded record count differs from the expected count; nothing was written."""


def files_to_marts(spark: SparkSession, source_dir: str, expected_rows: int | None = None) -> DataFrame:
    """Delivered CSV files to published star and marts in one application.

    Files holding a malformed record are quarantined; when ``expected_rows`` is
    given and differs from the loaded count the job stops before any write.
    Returns (raw_rows, fact_rows, date_rows) and prints the five top products.
    """
    from salestar.operators.reports import top_products
    from salestar.sources import csv_files

    warehouse = scratch_dir(spark, "warehouse")
    ddl = layout_table(spark, source_dir)
    layout = layout_from_ddl(ddl, "mock_data")
    exports = spark.read.parquet(table_path(source_dir, "csv_exports.parquet"))
    records, rejected = csv_files.load(spark, exports, layout, scratch_dir(spark, "incoming"))
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw_rows = records.count()
        if expected_rows is not None and raw_rows != expected_rows:
            raise RowCountMismatch(f"loaded {raw_rows} records, expected {expected_rows}; nothing written")
        replace_table(rejected, warehouse, "csv_quarantine")
        built = star_and_marts_build(records, warehouse, *declared_mart_layouts(ddl))
        written = {row["table_name"]: row["row_count"] for row in built.collect()}
    finally:
        records.unpersist()
    for row in top_products(read_marts(spark, warehouse)["mart_sales_by_product"], 5).collect():
        print(f"top product {row['product_rank']}: {row['product_name']}, revenue {row['total_revenue']:.2f}")
    counts = [(raw_rows, written["fact_sales"], written["dim_date"])]
    return spark.createDataFrame(counts, "raw_rows bigint, fact_rows bigint, date_rows bigint")


def jdbc_roundtrip(spark: SparkSession, source_dir: str, connection=None, partitions: int | None = None) -> DataFrame:
    """Write the seven star tables over JDBC, dimensions before the fact, and read them back in ranges.

    Without a ``connection`` the target is an in-memory database inside this
    application's JVM.  ``partitions`` is the number of parallel reads, by default
    one for each core.
    """
    partitions = partitions or spark.sparkContext.defaultParallelism
    star = staged_star(spark, source_dir)
    connection = connection or jdbc.embedded_derby(f"star_{uuid.uuid4().hex[:8]}")
    for name in STAR_ORDER:
        jdbc.replace_table(star[name], connection, name)
    rows = []
    for name in STAR_ORDER:
        key = star[name].columns[0]
        back = jdbc.with_columns_of(jdbc.read_ranges(spark, connection, name, key, partitions), star[name])
        rows.append((name, star[name].count(), back.count(), same_rows(back, star[name])))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, same boolean")


def mart_jdbc_write(spark: SparkSession, source_dir: str, connection=None) -> DataFrame:
    """Write the six marts over JDBC, replacing earlier contents, and read every one back."""
    star = staged_star(spark, source_dir)
    built = write_marts(star, scratch_dir(spark, "marts"))
    connection = connection or jdbc.embedded_derby(f"marts_{uuid.uuid4().hex[:8]}")
    rows = []
    for name in MART_ORDER:
        jdbc.replace_table(built[name], connection, name)
        back = jdbc.with_columns_of(jdbc.read_table(spark, connection, name), built[name])
        rows.append((name, built[name].count(), back.count(), same_rows(back, built[name])))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, same boolean")


def jdbc_raw_read(spark: SparkSession, source_dir: str, connection=None, partitions: int | None = None) -> DataFrame:
    """Store the raw records in a database, then read them back in parallel ranges of ``id``.

    This is the star job's JDBC source: each task reads one ``id`` range (NULL
    ids go to the first range).
    """
    raw = raw_records(spark, source_dir)
    connection = connection or jdbc.embedded_derby(f"raw_{uuid.uuid4().hex[:8]}")
    jdbc.replace_table(raw, connection, "sale_records")
    back = jdbc.read_ranges(spark, connection, "sale_records", "id", partitions or spark.sparkContext.defaultParallelism)
    return jdbc.with_columns_of(back, raw)
