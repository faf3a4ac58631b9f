"""Star-schema operators: entity dimensions, the date dimension and the sales fact.

Surrogate ids follow the ascending natural-key hash (entities) or the calendar
(dates), so they are repeatable for the same input.  All numbering is
distributed (see :mod:`salestar.operators.numbering`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.functions.keys import content_key
from salestar.operators.cleaning import with_natural_keys
from salestar.model import ENTITIES, Entity
from salestar.operators.joins import join_dimension
from salestar.operators.numbering import number_by_hash, number_by_order
from salestar.schemas import STAR_TABLES, conform
from salestar.sources.tables import store

#: A number stored with each cleaned record; it tells identical sales apart.
RECORD = "record_number"


def entity_members(keyed: DataFrame, entity: Entity) -> DataFrame:
    """Distinct attribute tuples of one entity with their natural key, not yet numbered.

    A hash aggregation: each task first reduces its records to its distinct tuples,
    so a hot tuple costs one row per task, and nothing is sorted.  Differing tuples
    can share a key (NULL versus the text ``<NULL>``, or ``||`` inside a value); the
    numbering keeps the smallest of them.
    """
    attributes = [F.col(raw).alias(dim) for raw, dim in entity.attributes]
    key = F.col(entity.key_column) if entity.key_column in keyed.columns else content_key(entity.raw_columns)
    return keyed.select(key.alias(entity.key_column), *attributes).distinct()


def entity_dimension(keyed: DataFrame, entity: Entity, keep_key: bool = False) -> DataFrame:
    """One row per distinct natural key, ``<entity>_id`` numbering them 1..N in key order.

    The records are read once: their distinct members are stored in the session's
    scratch space, and counted and numbered from there.
    """
    return number_members(store(entity_members(keyed, entity), entity.table), entity, keep_key)


def number_members(members: DataFrame, entity: Entity, keep_key: bool = False) -> DataFrame:
    """Number stored members 1..N in ascending natural-key order.

    The key is a binary digest; its first two bytes give 65,536 uniform buckets.
    """
    numbered = number_by_hash(members, entity.key_column, entity.id_column, prefix_length=2, ties=entity.columns)
    layout = STAR_TABLES[entity.table] + ([(entity.key_column, "binary")] if keep_key else [])
    return conform(numbered, layout)


def date_dimension(clean: DataFrame) -> DataFrame:
    """One row per distinct valid sale date with calendar parts; ``date_id`` in date order.

    Sunday is day 1 of the week.  The month name is the full English name.
    Distinct dates are bounded by the calendar (366 a year, a few thousand in
    practice) whatever the number of records, so after the partial-aggregated
    ``distinct`` a single ordered window numbers them.
    """
    dates = clean.where(F.col("sale_date_parsed").isNotNull()).select(
        F.col("sale_date_parsed").alias("full_date")
    ).distinct()
    numbered = dates.withColumn("date_id", F.row_number().over(Window.orderBy("full_date")))
    parts = numbered.select(
        "date_id",
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.dayofweek("full_date").alias("day_of_week"),
        F.date_format("full_date", "MMMM").alias("month_name"),
    )
    return conform(parts, STAR_TABLES["dim_date"])


FACT_MEASURES = ["sale_quantity", "sale_total_price"]
#: Bytes of a natural key's digest that lookups compare: half of it tells all members apart and halves what large lookups shuffle.
LOOKUP_BYTES = 16
FACT_KEYS = ["customer_id", "seller_id", "product_id", "store_id", "supplier_id", "date_id"]


def fact_rows(keyed: DataFrame, key_maps: dict[str, DataFrame], dim_date: DataFrame | None) -> DataFrame:
    """Swap each entity's natural key and the sale date for surrogate ids; not yet numbered.

    ``key_maps`` maps an entity name to a DataFrame of (``<entity>_nk``, ``<entity>_id``).
    Only records with a valid sale date become facts; every lookup is an inner
    equi-join that cannot drop a record, since every key has a member.  Entities
    without a map and a missing ``dim_date`` are left out of the fact.
    """
    entities = [entity for entity in ENTITIES if entity.name in key_maps]
    short_key = {entity.name: F.substring(entity.key_column, 1, LOOKUP_BYTES).alias(entity.key_column) for entity in entities}
    facts = keyed.where(F.col("sale_date_parsed").isNotNull()).select(
        *short_key.values(),
        F.col("sale_date_parsed").alias("full_date"),
        F.col("sale_quantity").cast("int").alias("sale_quantity"),
        F.col("sale_total_price").cast("decimal(14,2)").alias("sale_total_price"),
        *[F.col(c) for c in keyed.columns if c == RECORD],
    )
    for entity in entities:
        lookup = key_maps[entity.name].select(short_key[entity.name], entity.id_column)
        facts = join_dimension(facts, lookup, entity.key_column).drop(entity.key_column)
    if dim_date is not None:
        facts = join_dimension(facts, dim_date.select("full_date", "date_id"), "full_date", bounded=True)
    return facts.select(*[key for key in FACT_KEYS if key in facts.columns], *FACT_MEASURES, *[c for c in facts.columns if c == RECORD])


def number_facts(facts: DataFrame) -> DataFrame:
    """``sale_id`` 1..N in ascending order of the eight fact columns, NULL first.

    Repeated sales are identical facts and take consecutive ids in any order;
    their record numbers, where stored, spread a large group of copies over tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in [*FACT_KEYS, *FACT_MEASURES, RECORD] if c in facts.columns]
    numbered = number_by_order(facts, order, "sale_id")
    return conform(numbered, STAR_TABLES["fact_sales"])


def build_star(clean: DataFrame) -> dict[str, DataFrame]:
    """All seven star tables from cleaned records, as DataFrames sharing one keyed input."""
    keyed = with_natural_keys(clean)
    keyed_dims = {entity.name: entity_dimension(keyed, entity, keep_key=True) for entity in ENTITIES}
    tables = {
        entity.table: conform(keyed_dims[entity.name], STAR_TABLES[entity.table]) for entity in ENTITIES
    }
    dim_date = date_dimension(clean)
    tables["dim_date"] = dim_date
    tables["fact_sales"] = number_facts(fact_rows(keyed, keyed_dims, dim_date))
    return tables
