"""Incremental load: appending later deliveries keeps earlier ids and reaches the full-build sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from salestar.plans import queries
from salestar.model import ENTITIES
from salestar.operators.cleaning import with_natural_keys
from salestar.plans.incremental import facts_by_content, incremental_star_load
from salestar.plans.jobs import same_rows
from salestar.plans.star_job import read_star, star_build
from salestar.schemas import STAR_ORDER
from salestar.session import scratch_dir
from salestar.sources.tables import read_table, replace_table


def test_a_load_is_added_once_and_can_start_a_star(spark, sf0001):
    raw = queries.raw_records(spark, sf0001)
    warehouse = scratch_dir(spark, "loads")
    first, second = raw.where("id % 2 = 0"), raw.where("id % 2 = 1 or id is null")
    for part, load in ((first, "first"), (second, "second"), (first, "first")):
        counts = {r["table_name"]: r["row_count"] for r in incremental_star_load(part, warehouse, load).collect()}
    assert counts == {r["table_name"]: r["row_count"] for r in queries.star_row_counts(spark, sf0001).collect()}
    clean = queries.clean_sales(spark, sf0001).where("sale_date_parsed is not null")
    expected = with_natural_keys(clean).select(
        *[F.lower(F.hex(e.key_column)).alias(e.key_column) for e in ENTITIES], F.col("sale_date_parsed").alias("full_date"), "sale_quantity", "sale_total_price"
    )
    assert same_rows(facts_by_content(spark, warehouse), expected)


def test_append_keeps_ids_and_sizes(spark, sf0001):
    raw = queries.raw_records(spark, sf0001)
    files = sorted(r["source_file"] for r in raw.select("source_file").distinct().collect())
    later = files[-1:]
    earlier_raw = raw.where(~F.col("source_file").isin(later))
    later_raw = raw.where(F.col("source_file").isin(later))
    warehouse = scratch_dir(spark, "incremental")
    star_build(earlier_raw, warehouse)
    before = scratch_dir(spark, "incremental-before")
    for name, table in read_star(spark, warehouse).items():
        replace_table(table, before, name)
    counts = {r["table_name"]: r["row_count"] for r in incremental_star_load(later_raw, warehouse).collect()}
    full = {r["table_name"]: r["row_count"] for r in queries.star_row_counts(spark, sf0001).collect()}
    assert counts == full
    after = read_star(spark, warehouse)
    for name in STAR_ORDER:
        assert read_table(spark, before, name).exceptAll(after[name]).isEmpty(), name
