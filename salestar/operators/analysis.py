"""Reports across the star: business keys, the sales cube, customer cohorts and histories, regions and late data.

All take tables of the star and reduce the fact before they join it wherever they can.
Revenue is summed exactly and cast to double at the end; text is compared exactly, except
e-mails, whose case doesn't matter.  NULL is a value of its own in every grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.functions.measures import money_mean
from salestar.model import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER, Entity
from salestar.operators.joins import join_dimension
from salestar.operators.numbering import number_by_order

#: What a business means by one customer, seller, product, store or supplier.
BUSINESS_KEYS: dict[Entity, tuple[str, ...]] = {
    CUSTOMER: ("email",),
    SELLER: ("email",),
    PRODUCT: ("name", "category", "brand"),
    STORE: ("name", "city", "country"),
    SUPPLIER: ("name", "country"),
}


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Sales, units, revenue and priced sales of facts per key, to be added up further."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("sales"), F.sum("sale_quantity").alias("units"), F.sum("sale_total_price").alias("revenue"), F.count("sale_total_price").alias("priced")
    )


def _totals() -> list[Column]:
    """The sums of several keys added up."""
    return [F.sum("sales").alias("total_sales"), F.sum("units").alias("total_units"), F.sum("revenue").alias("revenue"), F.sum("priced").alias("priced")]


def _revenue() -> list[Column]:
    return [F.col("revenue").cast("double").alias("total_revenue"), money_mean(F.col("revenue"), F.col("priced")).cast("double").alias("avg_check")]


def _email(column: str = "email") -> Column:
    """An e-mail in lower case; NULL where there is none."""
    return F.when(F.col(column) != "", F.lower(column))


def business_mart(fact: DataFrame, dimension: DataFrame, entity: Entity) -> DataFrame:
    """Sales per business key of one entity, with a revenue rank that equal revenues share.

    ``members`` counts the dimension's members behind a key that have sales.
    """
    key = F.array(*[F.lower(c) if c == "email" else F.col(c) for c in BUSINESS_KEYS[entity]]).alias("business_key")
    members = _sums(fact, entity.id_column).join(dimension.select(entity.id_column, key), entity.id_column)
    totals = members.groupBy("business_key").agg(F.count("*").alias("members"), *_totals())
    # Distinct revenues are few rows per amount; each starts at the first place that its keys take.
    placed = number_by_order(totals, [F.col("revenue").desc_nulls_last(), F.col("business_key").asc()], "place", kind="bigint")
    ranks = placed.groupBy(F.col("revenue").alias("amount")).agg(F.min("place").alias("revenue_rank"))
    ranked = placed.join(ranks, F.col("revenue").eqNullSafe(F.col("amount")))
    return ranked.select(F.lit(entity.name).alias("entity"), "business_key", "members", "total_sales", "total_units", *_revenue(), "revenue_rank")


def sales_cube(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales by product category, store country and quarter, with every subtotal, in one plan.

    ``customers`` counts distinct e-mails exactly.  Facts shrink to one row per
    customer, category, country and quarter before the eight groupings multiply them.
    """
    rows = join_dimension(fact, dim_product.select("product_id", F.col("category").alias("product_category")), "product_id")
    rows = join_dimension(rows, dim_store.select("store_id", F.col("country").alias("store_country")), "store_id")
    rows = join_dimension(rows, dim_customer.select("customer_id", _email().alias("email")), "customer_id")
    rows = join_dimension(rows, dim_date.select("date_id", F.struct("year", "quarter").alias("period")), "date_id", bounded=True)
    axes = {"by_category": "product_category", "by_country": "store_country", "by_quarter": "period"}
    cube = _sums(rows, *axes.values(), "email").cube(*axes.values())
    split = [(F.grouping(axis) == 0).alias(name) for name, axis in axes.items()]
    totals = cube.agg(*split, *_totals(), F.count_distinct("email").alias("customers"))
    return totals.select(*axes, "product_category", "store_country", "period.year", "period.quarter", "total_sales", "total_units", *_revenue(), "customers")


def customer_cohorts(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and for how much.

    A customer is an e-mail; sales without one are left out.
    """
    emails = dim_customer.select("customer_id", _email().alias("email")).where("email is not null")
    months = dim_date.select("date_id", F.trunc("full_date", "month").alias("month"))
    bought = join_dimension(join_dimension(fact, emails, "customer_id"), months, "date_id", bounded=True)
    # From here on a customer has at most one row per calendar month.
    monthly = bought.groupBy("email", "month").agg(F.sum("sale_total_price").alias("revenue"))
    started = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("email")))
    active = started.groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers"), F.sum("revenue").cast("double").alias("revenue"))
    # Every customer of a cohort is active in its first month.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
    )


def member_history(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The members behind each customer e-mail in order of first sale, and what changed from one to the next.

    Members without sales come last.  ``changed`` compares attributes exactly and NULL
    with NULL as equal; it is empty for the first member.
    """
    daily = fact.groupBy("customer_id", "date_id").agg(F.count("*").alias("sales"))
    dated = join_dimension(daily, dim_date.select("date_id", "full_date"), "date_id", bounded=True)
    sales = dated.groupBy("customer_id").agg(F.min("full_date").alias("first_sale_date"), F.max("full_date").alias("last_sale_date"), F.sum("sales").alias("sales"))
    members = dim_customer.withColumn("address", _email()).where("address is not null").join(sales, "customer_id", "left")
    order = Window.partitionBy("address").orderBy(F.col("first_sale_date").asc_nulls_last(), "customer_id")
    versions = members.select("*", F.row_number().over(order).alias("position"), F.lag(F.struct(*CUSTOMER.columns)).over(order).alias("before"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CUSTOMER.columns]
    changed = F.when(F.col("position") > 1, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return versions.select(F.col("address").alias("email"), "position", "customer_id", "first_sale_date", "last_sale_date", F.coalesce("sales", F.lit(0)).alias("sales"), changed.alias("changed"))


def store_sales_by_region(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Stores and their sales by country and state, by country, and in total; stores without sales count too."""
    stores = dim_store.select("store_id", "country", "state").join(_sums(fact, "store_id"), "store_id", "left")
    level = F.element_at(F.array(*map(F.lit, ("state", "country", "total"))), F.grouping("country").cast("int") + F.grouping("state").cast("int") + 1)
    regions = stores.rollup("country", "state").agg(level.alias("level"), F.count("*").alias("stores"), F.count("sales").alias("selling_stores"), *_totals())
    return regions.select("level", "country", "state", "stores", "selling_stores", F.coalesce("total_sales", F.lit(0)).alias("total_sales"), *_revenue())


def late_data_by_month(clean: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Per month of sale: its sales, those loaded more than ``max_lag_days`` days later, and their share of revenue."""
    lag = F.floor(F.unix_seconds("ingested_at") / 86400) - F.unix_date("sale_date_parsed")
    sales = clean.where("sale_date_parsed is not null").select(
        F.year("sale_date_parsed").alias("year"), F.month("sale_date_parsed").alias("month"), lag.cast("int").alias("lag"), F.col("sale_total_price").alias("price")
    )
    late = F.col("lag") > max_lag_days
    months = sales.groupBy("year", "month").agg(
        F.count("*").alias("total_sales"), F.count_if(late).alias("late_sales"), F.coalesce(F.sum(F.when(late, F.col("price"))), F.lit(0)).cast("double").alias("late_revenue"),
        F.sum("price").cast("double").alias("revenue"), F.max("lag").alias("longest_lag_days"),
    )
    share = F.when(F.col("revenue") != 0, F.col("late_revenue") / F.col("revenue"))
    return months.select("year", "month", "total_sales", "late_sales", "late_revenue", share.alias("late_revenue_share"), "longest_lag_days")
