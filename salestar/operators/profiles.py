"""Profiles and audits of the raw records and the star: what the load saw and what it produced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.functions.cleaning import parse_us_date, trim_spaces
from salestar.functions.keys import content_hash
from salestar.model import ENTITIES, WIDE_DATE_COLUMNS
from salestar.schemas import RAW_COLUMNS

# Column sets profiled for candidate entity keys, as (profile name, raw columns).
CARDINALITY_PROFILES: list[tuple[str, list[str]]] = [
    ("customer_email", ["customer_email"]),
    ("seller_email", ["seller_email"]),
    ("store_name", ["store_name"]),
    ("store_name_city_country", ["store_name", "store_city", "store_country"]),
    ("supplier_name_country", ["supplier_name", "supplier_country"]),
    ("product_name", ["product_name"]),
    ("product_name_category_brand", ["product_name", "product_category", "product_brand"]),
    ("sale_date", ["sale_date"]),
]


def _profile_value(columns: list[str]):
    """One comparable value per row for a column set; a NULL column counts as a value of its own."""
    if len(columns) == 1:
        return F.col(columns[0])
    return F.struct(*[F.col(c) for c in columns])


def cardinality_profile(raw: DataFrame) -> DataFrame:
    """Exact distinct counts of each profiled column set, NULL counted as one value.

    Each profile is a separate grouping (``distinct`` then ``count``), so every
    one is a partial-aggregated shuffle of distinct values only.
    """
    frames = []
    for name, columns in CARDINALITY_PROFILES:
        distinct = raw.select(_profile_value(columns).alias("v")).distinct()
        frames.append(distinct.agg(F.count(F.lit(1)).alias("distinct_count")).select(F.lit(name).alias("profile"), "distinct_count"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def approx_cardinality_profile(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimates of the profiled distinct counts, in one pass over the records.

    Each column set is hashed to one 64-bit value that also encodes which
    columns are NULL, so a NULL counts as a value; one DataSketches HLL sketch
    per set (``2 ** lg_config_k`` buckets, about 0.8% standard error at 14) is
    built with partial aggregation, so the cost is one scan and tiny buffers at
    any scale.  Such a sketch holds small counts exactly.
    """
    sketches = raw.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(_profile_hash(columns), lg_config_k)).alias(name) for name, columns in CARDINALITY_PROFILES]
    )
    pairs = [F.struct(F.lit(name).alias("profile"), F.col(name).cast("bigint").alias("distinct_count")) for name, _ in CARDINALITY_PROFILES]
    return sketches.select(F.inline(F.array(*pairs)))


def _profile_hash(columns: list[str]):
    values = [F.coalesce(F.col(c), F.lit("")) for c in columns]
    flags = [F.col(c).isNull() for c in columns]
    return F.xxhash64(*values, *flags)


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column, in declared order: NULLs, empty-after-trim strings (NULL for non-strings) and rows."""
    aggregates = [F.count(F.lit(1)).alias("__rows")]
    for field in raw.schema.fields:
        aggregates.append(F.count_if(F.col(field.name).isNull()).alias(f"{field.name}__nulls"))
        if isinstance(field.dataType, T.StringType):
            aggregates.append(F.count_if(trim_spaces(F.col(field.name)) == "").alias(f"{field.name}__empties"))
    counts = raw.agg(*aggregates)
    entries = []
    for position, field in enumerate(raw.schema.fields):
        empties = (
            F.col(f"{field.name}__empties") if isinstance(field.dataType, T.StringType) else F.lit(None).cast("bigint")
        )
        entries.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.col(f"{field.name}__nulls").alias("nulls"),
                empties.alias("empties"),
                F.col("__rows").alias("rows"),
            )
        )
    return (
        counts.select(F.explode(F.array(*entries)).alias("p"))
        .select("p.position", "p.column_name", "p.nulls", "p.empties", "p.rows")
        .orderBy("position")
        .drop("position")
    )


def invalid_sale_date_rows(raw: DataFrame) -> DataFrame:
    """Records without a usable sale date: file, line number and the sale date as stored, untrimmed."""
    parsed = parse_us_date(trim_spaces(F.col("sale_date")))
    return raw.where(parsed.isNull()).select("source_file", "id", "sale_date")


def source_file_audit(clean: DataFrame) -> DataFrame:
    """Per delivered file: earliest load time, records, records without a usable sale date."""
    return clean.groupBy("source_file").agg(
        F.min("ingested_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("sale_date_parsed").isNull()).alias("invalid_sale_dates"),
    )


def late_sale_rows(clean: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Records loaded more than ``max_lag_days`` after their sale date (UTC calendar days)."""
    load_day = F.floor(F.unix_seconds(F.col("ingested_at")) / 86400)
    lag = load_day - F.unix_date(F.col("sale_date_parsed"))
    return (
        clean.where(F.col("sale_date_parsed").isNotNull())
        .select("source_file", "id", "sale_date_parsed", "ingested_at", lag.cast("int").alias("lag_days"))
        .where(F.col("lag_days") > max_lag_days)
    )


def duplicate_sale_rows(clean: DataFrame) -> DataFrame:
    """Fingerprints of cleaned records delivered more than once, with copies and distinct files."""
    fields = [name for name, _ in RAW_COLUMNS if name != "id"]
    hashed = clean.select(content_hash(fields).alias("row_hash"), "source_file")
    return (
        hashed.groupBy("row_hash")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .where(F.col("copies") > 1)
    )


def customer_email_variants(dim_customer: DataFrame, clean: DataFrame) -> DataFrame:
    """Cleaned e-mails carried by more than one customer member, with member and record counts."""
    members = (
        dim_customer.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
    )
    records = clean.where(F.col("customer_email").isNotNull()).groupBy(F.col("customer_email").alias("email")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return members.join(records, "email", "inner").select("email", "members", "records")


def product_name_variants(dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Product names held by more than one product member, with member and fact counts."""
    named = dim_product.where(F.col("name").isNotNull()).select("product_id", F.col("name").alias("product_name"))
    shared = named.groupBy("product_name").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > 1)
    facts_per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("facts"))
    facts = (
        named.join(shared.select("product_name"), "product_name", "left_semi")
        .join(facts_per_product, "product_id", "left")
        .groupBy("product_name")
        .agg(F.coalesce(F.sum("facts"), F.lit(0)).cast("bigint").alias("facts"))
    )
    return shared.join(facts, "product_name", "inner").select("product_name", "products", "facts")


def members_without_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Per entity dimension: members, and members no fact references (left anti join)."""
    fact = star["fact_sales"]
    frames = []
    for entity in ENTITIES:
        used = fact.select(entity.id_column).distinct().withColumn("_used", F.lit(True))
        flagged = star[entity.table].select(entity.id_column).join(used, entity.id_column, "left")
        frames.append(
            flagged.agg(
                F.count(F.lit(1)).alias("members"), F.count_if(F.col("_used").isNull()).alias("without_sales")
            ).select(F.lit(entity.name).alias("dimension"), "members", "without_sales")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def sales_wide(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact with all attributes of its five members and its date, named as in the raw record."""
    wide = star["fact_sales"]
    for entity in ENTITIES:
        renamed = [F.col(dim).alias(_wide_name(raw)) for raw, dim in entity.attributes]
        wide = wide.join(star[entity.table].select(entity.id_column, *renamed), entity.id_column, "left")
    dates = star["dim_date"].select("date_id", *[F.col(src).alias(dst) for src, dst in WIDE_DATE_COLUMNS])
    wide = wide.join(F.broadcast(dates), "date_id", "left")
    fact_columns = star["fact_sales"].columns
    attribute_columns = [_wide_name(raw) for entity in ENTITIES for raw, _ in entity.attributes]
    return wide.select(*fact_columns, *attribute_columns, *[dst for _, dst in WIDE_DATE_COLUMNS])


def _wide_name(raw: str) -> str:
    """Raw column name of a dimension attribute; parsed dates drop their suffix."""
    return {"release_date_parsed": "product_release_date", "expiry_date_parsed": "product_expiry_date"}.get(raw, raw)


def revenue_reconciliation(valid: DataFrame, fact: DataFrame, built: dict[str, DataFrame]) -> DataFrame:
    """Sales, units and revenue (as double) per layer, from one-row aggregates of each layer.

    ``valid`` holds the cleaned records with a valid sale date; ``built`` the six
    marts by name.  A mart without a sale count or unit column reports NULL.
    """
    def layer(name: str, df: DataFrame, sales, units, revenue) -> DataFrame:
        return df.agg(
            (sales if sales is not None else F.lit(None)).cast("bigint").alias("sales"),
            (units if units is not None else F.lit(None)).cast("bigint").alias("units"),
            revenue.cast("double").alias("revenue"),
        ).select(F.lit(name).alias("layer"), "sales", "units", "revenue")

    rows = F.count(F.lit(1))
    frames = [
        layer("valid_raw", valid, rows, F.sum("sale_quantity"), F.sum("sale_total_price")),
        layer("fact_sales", fact, rows, F.sum("sale_quantity"), F.sum("sale_total_price")),
        layer("mart_sales_by_product", built["mart_sales_by_product"], None, F.sum("total_quantity_sold"), F.sum("total_revenue")),
        layer("mart_sales_by_customer", built["mart_sales_by_customer"], F.sum("total_purchases"), None, F.sum("total_spent")),
        layer("mart_sales_by_time", built["mart_sales_by_time"], F.sum("total_sales"), None, F.sum("total_revenue")),
        layer("mart_sales_by_store", built["mart_sales_by_store"], F.sum("total_sales"), None, F.sum("total_revenue")),
        layer("mart_sales_by_supplier", built["mart_sales_by_supplier"], None, F.sum("total_products_sold"), F.sum("total_revenue")),
        layer("mart_product_quality", built["mart_product_quality"], None, F.sum("total_sales_qty"), F.sum("total_revenue")),
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
