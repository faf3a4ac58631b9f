"""Ready-made queries over a folder of source tables.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds the
Parquet tables ``sale_records`` and ``ddl_columns`` (``<name>.parquet``), and
returns a DataFrame.  Queries over the star or the marts first stage the star
from the raw records in a fresh folder under the session's checkpoint folder,
exactly as the star job builds it, and read it back; nothing is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.model import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER, Entity
from salestar.operators import analysis, checks, marts, profiles, reports
from salestar.operators.cleaning import clean_sales as clean_records
from salestar.operators.cleaning import natural_keys as natural_key_columns
from salestar.operators.cleaning import with_natural_keys
from salestar.operators.star import date_dimension, entity_dimension
from salestar.plans.star_job import materialize_part, materialize_star
from salestar.schemas import (
    MART_ORDER,
    STAR_ORDER,
    STAR_TABLES,
    conform,
    Declarations,
    layout_from_ddl,
)
from salestar.session import scratch_dir
from salestar.sources.tables import read_source


def raw_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "sale_records")


def layout_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "ddl_columns")


def staged_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The star built from the raw records, staged in a fresh scratch folder."""
    return materialize_star(raw_records(spark, source_dir), scratch_dir(spark, "star"))


def star_part(spark: SparkSession, source_dir: str, *entities: Entity, dates: bool = False) -> dict[str, DataFrame]:
    """The fact with only the dimensions that a report reads."""
    return materialize_part(raw_records(spark, source_dir), scratch_dir(spark, "star-part"), entities, dates)


# Cleaning


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed raw records with the three dates parsed leniently."""
    return clean_records(raw_records(spark, source_dir))


def clean_sales_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed raw records; any malformed date text fails the job."""
    return clean_records(raw_records(spark, source_dir), strict=True)


def natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five entity natural keys of every cleaned record."""
    return natural_key_columns(clean_sales(spark, source_dir))


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records projected onto the declared raw table: its columns, order and types."""
    layout = layout_from_ddl(layout_table(spark, source_dir), "mock_data")
    return conform(raw_records(spark, source_dir), layout)


# Star tables


def _dimension(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    return entity_dimension(with_natural_keys(clean_sales(spark, source_dir)), entity)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer members numbered by natural key."""
    return _dimension(spark, source_dir, CUSTOMER)


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller members numbered by natural key."""
    return _dimension(spark, source_dir, SELLER)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product members numbered by natural key."""
    return _dimension(spark, source_dir, PRODUCT)


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store members numbered by natural key."""
    return _dimension(spark, source_dir, STORE)


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier members numbered by natural key."""
    return _dimension(spark, source_dir, SUPPLIER)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct valid sale dates with calendar parts, numbered in date order."""
    return date_dimension(clean_sales(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fact per record with a valid sale date, carrying six surrogate ids and two measures.

    The fact needs every dimension's ids, so the star is staged first.
    """
    return staged_star(spark, source_dir)["fact_sales"]


# Marts


def mart_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product with sales: units, revenue, its price, rating and reviews, and a unique revenue rank."""
    star = star_part(spark, source_dir, PRODUCT)
    return marts.sales_by_product(star["fact_sales"], star["dim_product"])


def mart_sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer with sales: purchases, spend, mean check and a unique spend rank."""
    star = star_part(spark, source_dir, CUSTOMER)
    return marts.sales_by_customer(star["fact_sales"], star["dim_customer"])


def mart_sales_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar month with sales: sale count, revenue, mean units and mean value, in date order."""
    star = star_part(spark, source_dir, dates=True)
    return marts.sales_by_time(star["fact_sales"], star["dim_date"])


def mart_sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store with sales: sale count, revenue, mean check and a unique revenue rank."""
    star = star_part(spark, source_dir, STORE)
    return marts.sales_by_store(star["fact_sales"], star["dim_store"])


def mart_sales_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier with sales: units, revenue, fact-weighted mean product price and a revenue rank."""
    star = star_part(spark, source_dir, SUPPLIER, PRODUCT)
    return marts.sales_by_supplier(star["fact_sales"], star["dim_supplier"], star["dim_product"])


def mart_product_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product with sales: rating, reviews times facts, units, revenue, best and worst rating ranks, global correlation."""
    star = star_part(spark, source_dir, PRODUCT)
    return marts.product_quality(star["fact_sales"], star["dim_product"])


def rating_sales_corr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of product rating with units sold over individual sales."""
    star = star_part(spark, source_dir, PRODUCT)
    return marts.rating_sales_correlation(star["fact_sales"], star["dim_product"])


def entry_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly sales summary straight from cleaned raw records, without building the star.

    It needs neither hashing nor numbering: valid records are grouped by the
    year and month of their parsed sale date.
    """
    valid = clean_sales(spark, source_dir).where(F.col("sale_date_parsed").isNotNull())
    return marts.monthly_summary(valid, "sale_date_parsed")


# Reports


def monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month, month name, revenue and mean order value of the monthly mart, in date order."""
    return reports.monthly_report(mart_sales_by_time(spark, source_dir))


def top10_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue products by their unique rank: name, revenue, rank."""
    star = star_part(spark, source_dir, PRODUCT)
    return marts.best_products(star["fact_sales"], star["dim_product"], 10)


def top5_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-revenue products by their unique rank: name and revenue."""
    star = star_part(spark, source_dir, PRODUCT)
    return marts.best_products(star["fact_sales"], star["dim_product"], 5).drop("product_rank")


def peak_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month with the highest exact revenue, ties to the earliest; no row without sales."""
    star = star_part(spark, source_dir, dates=True)
    return reports.peak_month(marts.sales_by_time(star["fact_sales"], star["dim_date"], keep_exact=True))


def star_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled row counts of the seven star tables."""
    return reports.row_counts(staged_star(spark, source_dir))


def cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct counts of the eight profiled raw columns or column sets (NULL is a value)."""
    return profiles.cardinality_profile(raw_records(spark, source_dir))


def approx_cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct counts of the same profiles, exact for small counts."""
    return profiles.approx_cardinality_profile(raw_records(spark, source_dir))


# Checks and audits


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records read and records without a usable sale date."""
    return checks.load_audit(clean_sales(spark, source_dir))


def layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records, fact rows and date rows after the star load."""
    star = staged_star(spark, source_dir)
    return checks.layer_counts(raw_records(spark, source_dir), star["fact_sales"], star["dim_date"])


def row_count_gate(spark: SparkSession, source_dir: str, expected: int = 10000) -> DataFrame:
    """Actual record count against an expected count, and whether they agree."""
    return checks.row_count_gate(raw_records(spark, source_dir), expected)


def key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and duplicated primary keys of the seven star tables and of the calendar date."""
    return checks.key_check(staged_star(spark, source_dir))


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose dimension id has no parent row, per foreign key."""
    return checks.foreign_key_check(staged_star(spark, source_dir))


# Numbered columns checked for 1..N: the first column of each star table and the mart ranks.
RANK_COLUMNS = [
    ("mart_sales_by_product", "product_rank"),
    ("mart_sales_by_customer", "customer_rank"),
    ("mart_sales_by_store", "store_rank"),
    ("mart_sales_by_supplier", "supplier_rank"),
    ("mart_product_quality", "rating_rank_best"),
    ("mart_product_quality", "rating_rank_worst"),
]


def invalid_sale_date_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records left out of the fact: file, line number and sale date as stored."""
    return profiles.invalid_sale_date_rows(raw_records(spark, source_dir))


def whitespace_residue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text columns whose cleaned values still start or end with non-space white space."""
    return checks.whitespace_residue(clean_sales(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and empty-after-trim counts of every raw column, in declared order."""
    return profiles.null_profile(raw_records(spark, source_dir))


def source_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: load time, records, records without a usable sale date."""
    return profiles.source_file_audit(clean_sales(spark, source_dir))


def late_sale_rows(spark: SparkSession, source_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Records loaded more than ``max_lag_days`` days after their sale date."""
    return profiles.late_sale_rows(clean_sales(spark, source_dir), max_lag_days)


def duplicate_sale_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales delivered more than once: fingerprints of identical cleaned records, copies and files."""
    return profiles.duplicate_sale_rows(clean_sales(spark, source_dir))


def customer_email_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned e-mails that map to several customer members, with member and record counts."""
    clean = clean_sales(spark, source_dir)
    return profiles.customer_email_variants(entity_dimension(with_natural_keys(clean), CUSTOMER), clean)


def product_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names held by several product members, with member and fact counts."""
    star = staged_star(spark, source_dir)
    return profiles.product_name_variants(star["dim_product"], star["fact_sales"])


def members_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity dimension: members, and members no fact references."""
    return profiles.members_without_sales(staged_star(spark, source_dir))


def sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact with all attributes of its members and its date."""
    return profiles.sales_wide(staged_star(spark, source_dir))



# Delivered CSV files


# Reports across dimensions


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by product category, store country and quarter, with every subtotal."""
    star = star_part(spark, source_dir, PRODUCT, STORE, CUSTOMER, dates=True)
    return analysis.sales_cube(star["fact_sales"], star["dim_product"], star["dim_store"], star["dim_customer"], star["dim_date"])


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and for how much."""
    star = star_part(spark, source_dir, CUSTOMER, dates=True)
    return analysis.customer_cohorts(star["fact_sales"], star["dim_customer"], star["dim_date"])


def member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The members behind each customer e-mail in order of first sale, and what changed between them."""
    star = star_part(spark, source_dir, CUSTOMER, dates=True)
    return analysis.member_history(star["fact_sales"], star["dim_customer"], star["dim_date"])


def store_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores and their sales by country and state, by country, and in total."""
    star = star_part(spark, source_dir, STORE)
    return analysis.store_sales_by_region(star["fact_sales"], star["dim_store"])


def late_data_by_month(spark: SparkSession, source_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Per month of sale: the sales loaded more than ``max_lag_days`` days later and their share of revenue."""
    return analysis.late_data_by_month(clean_sales(spark, source_dir), max_lag_days)
