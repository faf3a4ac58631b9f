"""Incremental star load: add newly delivered records to a published star, keeping earlier ids.

A full refresh renumbers members whenever a new one sorts before them.  Here
members and dates already in the star keep their ids, and new ones follow the
current maximum: members in natural-key order, dates in date order, and facts in
the order of their eight columns.  Without a published star, the first load makes one.

Existing files are never rewritten: the new rows of each table are written to folders
of their own, checked, and released together with the folders that stood before.  A
load that names itself is added once, however often it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.model import ENTITIES, Entity
from salestar.operators.cleaning import clean_sales
from salestar.operators.numbering import as_number
from salestar.operators.reports import row_counts
from salestar.operators.star import FACT_MEASURES, date_dimension, entity_members, fact_rows, number_facts, number_members
from salestar.plans.concurrency import run_all
from salestar.plans.star_job import CheckFailed, check_star, read_star, stored_records
from salestar.schemas import STAR_ORDER, STAR_TABLES, struct_type
from salestar.sources import releases
from salestar.sources.tables import read_table, replace_table, stored, table_path


def _after(table: DataFrame, column: str, standing: DataFrame) -> DataFrame:
    """``table`` with the numbers in ``column`` moved past those of the standing table."""
    last = standing.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]
    return table.withColumn(column, as_number(F.col(column).cast("long") + last, "int"))


def keyed_star(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The published star with the natural key of each member; empty tables where nothing is published."""
    keys = {entity.table: [(entity.key_column, "binary")] for entity in ENTITIES}
    layouts = {name: struct_type(STAR_TABLES[name] + keys.get(name, [])) for name in STAR_ORDER}
    folders = releases.released(spark, warehouse)
    return {name: spark.read.schema(layout).parquet(*folders[name]) if name in folders else spark.createDataFrame([], layout) for name, layout in layouts.items()}


def incremental_star_load(new_raw: DataFrame, warehouse: str, load: str | None = None) -> DataFrame:
    """Add the star rows that ``new_raw`` brings to the star published under ``warehouse``.

    Returns (table_name, row_count): each table's rows afterwards.  With a name in
    ``load``, records that were added under this name before are not added again.
    Loads into one warehouse run one after another.
    """
    spark = new_raw.sparkSession
    if load is not None and releases.is_loaded(spark, warehouse, load):
        return row_counts(read_star(spark, warehouse))
    folder, standing = releases.new_folder(warehouse), keyed_star(spark, warehouse)
    with stored_records(clean_sales(new_raw)) as keyed:

        def add_members(entity: Entity) -> None:
            known = standing[entity.table]
            with stored(entity_members(keyed, entity).join(known.select(entity.key_column), entity.key_column, "left_anti"), entity.table) as fresh:
                replace_table(_after(number_members(fresh, entity, keep_key=True), entity.id_column, known), folder, entity.table)

        def add_dates() -> None:
            known = standing["dim_date"].select(F.col("full_date").alias("sale_date_parsed"))
            fresh = date_dimension(keyed.join(F.broadcast(known), "sale_date_parsed", "left_anti"))
            replace_table(_after(fresh, "date_id", standing["dim_date"]), folder, "dim_date")

        run_all({entity.table: (lambda e=entity: add_members(e)) for entity in ENTITIES} | {"dim_date": add_dates})
        added = {name: read_table(spark, folder, name) for name in STAR_ORDER[:-1]}
        whole = {name: standing[name].unionByName(table) for name, table in added.items()}
        facts = fact_rows(keyed, {entity.name: whole[entity.table] for entity in ENTITIES}, whole["dim_date"])
        replace_table(_after(number_facts(facts), "sale_id", standing["fact_sales"]), folder, "fact_sales")
    added["fact_sales"] = read_table(spark, folder, "fact_sales")
    findings = check_star(added, parents=whole)
    if findings:
        raise CheckFailed("star checks failed for the incremental load; nothing added: " + "; ".join(findings))
    before = releases.released(spark, warehouse)
    releases.release(spark, warehouse, before | {name: [*before.get(name, []), table_path(folder, name)] for name in STAR_ORDER}, load)
    return row_counts(read_star(spark, warehouse))


def facts_by_content(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each published fact with the natural keys of its members and its date instead of their ids.

    Ids depend on the order in which records arrived; these rows don't.
    """
    star = keyed_star(spark, warehouse)
    facts = star["fact_sales"]
    for entity in ENTITIES:
        facts = facts.join(star[entity.table].select(entity.id_column, entity.key_column), entity.id_column)
    facts = facts.join(F.broadcast(star["dim_date"].select("date_id", "full_date")), "date_id")
    return facts.select(*[F.lower(F.hex(entity.key_column)).alias(entity.key_column) for entity in ENTITIES], "full_date", *FACT_MEASURES)
