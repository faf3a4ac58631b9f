"""The star job: cleaned records to seven published star tables, checked before publishing.

Stages:

1. Clean (trim, parse dates), store the keyed records for the length of the build
   and print the load audit.
2. Write each entity dimension with its natural key, then the date dimension,
   then the fact, whose lookups read the written keys back (accurate sizes let
   the planner broadcast small dimensions).
3. Run the key and foreign-key checks on the written tables; any finding fails
   the job and leaves the published tables as they were.
4. Release all tables at once (see :mod:`salestar.sources.releases`).

Every table is written once, straight to its place, and rebuilt from the input, so a
rerun, or a restart after a stop, publishes the same tables as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.functions.keys import content_key
from salestar.model import ENTITIES, Entity
from salestar.operators.checks import foreign_key_check, key_check, load_audit
from salestar.operators.cleaning import clean_sales, with_natural_keys
from salestar.operators.reports import row_counts
from salestar.operators.star import FACT_MEASURES, RECORD, date_dimension, entity_members, fact_rows, number_facts, number_members
from salestar.plans.concurrency import run_all
from salestar.schemas import STAR_ORDER, STAR_TABLES, conform
from salestar.sources import releases
from salestar.sources.tables import read_table, replace_table, stored, table_path


#: The name under which a release lists the folders of facts that the marts' stored sums cover.
COVERED = "facts_in_marts"


class CheckFailed(RuntimeError):
    """A data check found violations; nothing was published."""


@contextmanager
def stored_records(clean: DataFrame) -> Iterator[DataFrame]:
    """Cleaned records with their natural keys and a number each, stored while a job builds tables from them.

    Trimming, date parsing and the five hashes thus run once per record; each table
    reads only the columns it needs, and a lost executor never forces a recomputation.
    """
    with stored(with_natural_keys(clean).withColumn(RECORD, F.monotonically_increasing_id()), "records") as keyed:
        yield keyed


def write_star(keyed: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the seven star tables under ``folder`` and return them read back in their declared layouts.

    The files of an entity dimension also hold its natural key, for the fact's
    lookups and for later incremental loads.
    """
    spark = keyed.sparkSession

    def build_entity(entity: Entity) -> None:
        with stored(entity_members(keyed, entity), entity.table) as members:
            replace_table(number_members(members, entity, keep_key=True), folder, entity.table)

    tasks = {entity.table: (lambda e=entity: build_entity(e)) for entity in ENTITIES}
    tasks["dim_date"] = lambda: replace_table(date_dimension(keyed), folder, "dim_date")
    run_all(tasks)
    tables = {name: read_table(spark, folder, name) for name in STAR_ORDER[:-1]}
    key_maps = {entity.name: tables[entity.table] for entity in ENTITIES}
    replace_table(number_facts(fact_rows(keyed, key_maps, tables["dim_date"])), folder, "fact_sales")
    tables["fact_sales"] = read_table(spark, folder, "fact_sales")
    return {name: conform(df, STAR_TABLES[name]) for name, df in tables.items()}


def check_star(star: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> list[str]:
    """Key and foreign-key findings on a star, as messages (empty when the star is sound).

    Where ``star`` holds only added rows, ``parents`` holds the whole dimensions that its facts may refer to.
    """
    referred = star | (parents or {})
    results = run_all({"keys": lambda: key_check(star).collect(), "references": lambda: foreign_key_check(referred).collect()})
    findings = []
    for row in results["keys"]:
        if row["null_keys"] or row["duplicate_keys"]:
            findings.append(
                f"{row['table_name']}.{row['key_column']}: {row['null_keys']} NULL, {row['duplicate_keys']} duplicated"
            )
    for row in results["references"]:
        if row["orphan_rows"]:
            findings.append(f"fact_sales.{row['fk_column']}: {row['orphan_rows']} rows without a {row['parent_table']} row")
    return findings


class IncompleteLoad(RuntimeError):
    """The raw load does not hold the expected number of records."""


def checked_star(raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Clean raw records, write their star under ``folder`` and check it; raises :class:`CheckFailed` on any finding."""
    with stored_records(clean_sales(raw)) as keyed:
        # The audit reads one column of the stored records, not the source again.
        audit = load_audit(keyed).first()
        print(f"loaded {audit['raw_rows']} raw rows, {audit['invalid_sale_dates']} without a usable sale date")
        star = write_star(keyed, folder)
    findings = check_star(star)
    if findings:
        raise CheckFailed("star checks failed: " + "; ".join(findings))
    return star


def star_build(raw: DataFrame, warehouse: str, expected_rows: int | None = None) -> DataFrame:
    """Build, check and publish the star from raw records; one row per table written.

    Returns (table_name, row_count).  Other tables of the warehouse, such as marts,
    stay published as they are.  With ``expected_rows``, a raw load of any other size
    raises :class:`IncompleteLoad` before anything is written.
    """
    spark = raw.sparkSession
    if expected_rows is not None and (rows := raw.count()) != expected_rows:
        raise IncompleteLoad(f"the raw load holds {rows} records, not {expected_rows}")
    folder = releases.new_folder(warehouse)
    star = checked_star(raw, folder)
    others = {name: folders for name, folders in releases.released(spark, warehouse).items() if name != COVERED}
    releases.release(spark, warehouse, others | {name: [table_path(folder, name)] for name in STAR_ORDER})
    releases.remove_superseded(spark, warehouse)
    return published_counts(spark, star)


def published_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of tables, counted in one job and returned as a small local table."""
    rows = [tuple(r) for r in row_counts(tables).collect()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def materialize_part(raw: DataFrame, folder: str, entities: Sequence[Entity] = (), dates: bool = False) -> dict[str, DataFrame]:
    """Only the named dimensions and an unnumbered fact that refers to them, staged in ``folder``.

    Reports on one or two dimensions need neither the others nor ``sale_id``,
    the most expensive parts of a whole star.
    """
    spark = raw.sparkSession
    clean = clean_sales(raw)
    columns = dict.fromkeys([c for entity in entities for c in entity.raw_columns] + ["sale_date_parsed", *FACT_MEASURES])
    keys = [content_key(entity.raw_columns).alias(entity.key_column) for entity in entities]
    with stored(clean.select(*columns, *keys), "records") as keyed:
        tables = {}
        for entity in entities:
            with stored(entity_members(keyed, entity), entity.table) as members:
                replace_table(number_members(members, entity, keep_key=True), folder, entity.table)
            tables[entity.table] = read_table(spark, folder, entity.table)
        if dates:
            replace_table(date_dimension(keyed), folder, "dim_date")
            tables["dim_date"] = read_table(spark, folder, "dim_date")
        maps = {entity.name: tables[entity.table] for entity in entities}
        replace_table(fact_rows(keyed, maps, tables.get("dim_date")), folder, "fact_sales")
    return {name: conform(df, STAR_TABLES[name]) for name, df in tables.items()} | {"fact_sales": read_table(spark, folder, "fact_sales")}


def read_star(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The seven published star tables under ``warehouse``, in their declared layouts."""
    return {name: conform(df, STAR_TABLES[name]) for name, df in releases.read_released(spark, warehouse, STAR_ORDER).items()}


def materialize_star(raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the star of raw records to ``folder`` (no checks, no publishing) for reports to read."""
    with stored_records(clean_sales(raw)) as keyed:
        return write_star(keyed, folder)
