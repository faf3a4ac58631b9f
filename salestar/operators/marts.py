"""The six report marts, built from the published star.

Each mart aggregates the fact by the dimension id *before* joining the
dimension (the join then touches one row per member rather than one per sale),
except where a mean must be recombined: there the partial sums are kept exact
and divided once.  Sums and means are exact decimals until the final cast to
double; ranks are computed on the exact values, ties going to the lower id.

All a mart needs of the fact are sums per id.  So every builder takes either the fact
or sums of it that were stored before (see :func:`fact_sums`), at the grain in
``SUM_KEYS`` or finer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.functions.measures import money_mean, pearson
from salestar.operators.joins import join_dimension
from salestar.operators.numbering import number_by_order
from salestar.schemas import MART_TABLES, conform


def _rank(df: DataFrame, metric: str, id_column: str, out: str, descending: bool = True) -> DataFrame:
    """Unique rank 1..N by ``metric`` (descending NULL last, or ascending NULL first), ties to lower id."""
    first = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_first()
    return number_by_order(df, [first, F.col(id_column).asc()], out)


def fact_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key: fact count, unit and revenue sums with the facts that have them, and squared quantities.

    ``rows`` are facts or such sums, which add up.
    """
    sums = ["facts", "units", "revenue", "priced", "quantity_count", "quantity_squares"]
    if "facts" in rows.columns:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("sale_quantity").alias("units"),
        F.sum("sale_total_price").alias("revenue"),
        F.count("sale_total_price").alias("priced"),
        F.count("sale_quantity").alias("quantity_count"),
        F.sum(F.col("sale_quantity").cast("decimal(20,0)") * F.col("sale_quantity")).alias("quantity_squares"),
    )


def sales_by_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, revenue, the product's own price, rating and reviews, and a revenue rank per product.

    The three averages are means over the product's facts of constant values, so
    they equal the product's attributes (NULL when the attribute is NULL).
    """
    totals = fact_sums(fact, "product_id")
    product = dim_product.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("brand").alias("product_brand"),
        "price",
        "rating",
        "reviews",
    )
    joined = totals.join(product, "product_id", "inner").select(
        "product_id",
        "product_name",
        "product_category",
        "product_brand",
        F.col("units").alias("total_quantity_sold"),
        F.col("revenue").alias("total_revenue"),
        F.col("price").alias("avg_price"),
        F.col("rating").alias("avg_rating"),
        F.col("reviews").alias("avg_reviews"),
    )
    ranked = _rank(joined, "total_revenue", "product_id", "product_rank")
    return conform(ranked, MART_TABLES["mart_sales_by_product"])


def best_products(fact: DataFrame, dim_product: DataFrame, k: int) -> DataFrame:
    """The ``k`` products with the highest revenue, as :func:`sales_by_product` ranks them, without ranking the others."""
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    best = fact_sums(fact, "product_id").orderBy(*order).limit(k)
    ranked = best.withColumn("product_rank", F.row_number().over(Window.orderBy(*order)))
    named = dim_product.select("product_id", F.col("name").alias("product_name")).join(F.broadcast(ranked), "product_id")
    return named.select("product_name", F.col("revenue").cast("double").alias("total_revenue"), "product_rank").orderBy("product_rank")


def sales_by_customer(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Purchases, spend, mean check and a spend rank per customer.

    ``customer_name`` joins first and last name with one space, skipping a NULL
    part; two NULL parts give the empty string.
    """
    totals = fact_sums(fact, "customer_id").withColumnsRenamed({"facts": "total_purchases", "revenue": "total_spent"})
    customer = dim_customer.select(
        "customer_id",
        F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("country").alias("customer_country"),
        F.col("age").alias("customer_age"),
    )
    joined = totals.join(customer, "customer_id", "inner").select(
        "customer_id",
        "customer_name",
        "customer_email",
        "customer_country",
        "customer_age",
        "total_purchases",
        "total_spent",
        money_mean(F.col("total_spent"), F.col("priced")).alias("avg_check"),
    )
    ranked = _rank(joined, "total_spent", "customer_id", "customer_rank")
    return conform(ranked, MART_TABLES["mart_sales_by_customer"])


def _monthly(rows: DataFrame, keep_exact: bool) -> DataFrame:
    """Aggregate rows carrying year, month, month_name, quarter and the two measures, per month."""
    monthly = fact_sums(rows, "year", "month", "month_name", "quarter")
    result = monthly.select(
        "*",
        F.col("facts").alias("total_sales"),
        F.col("revenue").alias("revenue_exact"),
        F.col("revenue").alias("total_revenue"),
        (F.col("units").cast("double") / F.when(F.col("quantity_count") > 0, F.col("quantity_count"))).alias("avg_order_size"),
        money_mean(F.col("revenue"), F.col("priced")).alias("avg_order_value"),
    )
    layout = MART_TABLES["mart_sales_by_time"]
    conformed = conform(result, layout + ([("revenue_exact", "decimal(38,2)")] if keep_exact else []))
    return conformed.orderBy("year", "month")


def sales_by_time(fact: DataFrame, dim_date: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Sale count, revenue, mean units and mean value per calendar month with sales, in date order.

    The date dimension is bounded by the calendar and is broadcast; partial
    aggregation then reduces the fact map-side to one row per month and task.
    ``keep_exact`` adds the exact decimal revenue as ``revenue_exact``.
    """
    dates = dim_date.select("date_id", "year", "month", "month_name", "quarter")
    joined = join_dimension(fact, dates, "date_id", True)
    return _monthly(joined, keep_exact)


def monthly_summary(records: DataFrame, date_column: str) -> DataFrame:
    """The monthly sales summary of records that carry a valid date in ``date_column``."""
    d = F.col(date_column)
    rows = records.select(
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.col("sale_quantity"),
        F.col("sale_total_price"),
    )
    return _monthly(rows, keep_exact=False)


def sales_by_store(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Sale count, revenue, mean check and a revenue rank per store."""
    totals = fact_sums(fact, "store_id").withColumnsRenamed({"facts": "total_sales", "revenue": "total_revenue"})
    store = dim_store.select(
        "store_id",
        F.col("name").alias("store_name"),
        F.col("city").alias("store_city"),
        F.col("country").alias("store_country"),
    )
    joined = totals.join(store, "store_id", "inner").select(
        "store_id",
        "store_name",
        "store_city",
        "store_country",
        "total_sales",
        "total_revenue",
        money_mean(F.col("total_revenue"), F.col("priced")).alias("avg_check"),
    )
    ranked = _rank(joined, "total_revenue", "store_id", "store_rank")
    return conform(ranked, MART_TABLES["mart_sales_by_store"])


def sales_by_supplier(fact: DataFrame, dim_supplier: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, revenue, fact-weighted mean price of products sold and a revenue rank per supplier.

    The fact is first reduced to one row per (supplier, product); the price
    weighted by fact count is summed exactly and divided once.
    """
    pairs = fact_sums(fact, "supplier_id", "product_id")
    priced = pairs.join(dim_product.select("product_id", "price"), "product_id", "inner")
    totals = priced.groupBy("supplier_id").agg(
        F.sum("units").alias("total_products_sold"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.col("price") * F.col("facts").cast("decimal(20,0)")).alias("_price_sum"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("facts"))).alias("_price_count"),
    )
    supplier = dim_supplier.select(
        "supplier_id", F.col("name").alias("supplier_name"), F.col("country").alias("supplier_country")
    )
    joined = totals.join(supplier, "supplier_id", "inner").select(
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "total_products_sold",
        "total_revenue",
        money_mean(F.col("_price_sum"), F.col("_price_count")).alias("avg_product_price"),
    )
    ranked = _rank(joined, "total_revenue", "supplier_id", "supplier_rank")
    return conform(ranked, MART_TABLES["mart_sales_by_supplier"])


def rating_moments(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Exact global moment sums of (rating, quantity) over facts where both are present.

    The fact is reduced per product first; a product's rating is constant over
    its facts, so its contributions are rating times the product's sums.
    """
    per_product = fact_sums(fact, "product_id").select(
        "product_id",
        F.col("quantity_count").alias("n"),
        F.col("units").cast("decimal(30,0)").alias("sy"),
        F.col("quantity_squares").alias("syy"),
    )
    rated = per_product.join(
        dim_product.where(F.col("rating").isNotNull()).select("product_id", "rating"), "product_id", "inner"
    )
    r = F.col("rating")
    return rated.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("decimal(38,0)").alias("n"),
        F.coalesce(F.sum(r * F.col("n")), F.lit(0)).cast("decimal(38,1)").alias("sx"),
        F.coalesce(F.sum("sy"), F.lit(0)).cast("decimal(38,0)").alias("sy"),
        F.coalesce(F.sum(r * r * F.col("n")), F.lit(0)).cast("decimal(38,2)").alias("sxx"),
        F.coalesce(F.sum("syy"), F.lit(0)).cast("decimal(38,0)").alias("syy"),
        F.coalesce(F.sum(r * F.col("sy")), F.lit(0)).cast("decimal(38,1)").alias("sxy"),
    )


def rating_sales_correlation(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row: Pearson correlation of product rating with units sold, one pair per fact."""
    m = rating_moments(fact, dim_product)
    value = pearson(F.col("n"), F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    return m.select(value.alias("correlation"))


def product_quality(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rating, reviews, units, revenue, best and worst rating ranks, and the global correlation.

    ``total_reviews`` sums the product's review count over its facts, i.e.
    reviews times facts.  Both rating ranks break ties by the lower id, so the
    worst rank is not ``N + 1 - best``.
    """
    totals = fact_sums(fact, "product_id")
    product = dim_product.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("brand").alias("product_brand"),
        "rating",
        "reviews",
    )
    joined = totals.join(product, "product_id", "inner").select(
        "product_id",
        "product_name",
        "product_category",
        "product_brand",
        F.col("rating").alias("avg_rating"),
        (F.col("reviews").cast("bigint") * F.col("facts")).alias("total_reviews"),
        F.col("units").alias("total_sales_qty"),
        F.col("revenue").alias("total_revenue"),
    )
    best = _rank(joined, "avg_rating", "product_id", "rating_rank_best")
    both = _rank(best, "avg_rating", "product_id", "rating_rank_worst", descending=False)
    # One global scalar: computed once (a one-row aggregate) and attached as a literal.
    correlation = rating_sales_correlation(fact, dim_product).collect()[0]["correlation"]
    attached = both.withColumn("rating_sales_correlation", F.lit(float(correlation)))
    return conform(attached, MART_TABLES["mart_product_quality"])


# The ids that the sums behind each mart are kept for.
SUM_KEYS = {
    "mart_sales_by_product": ("product_id",),
    "mart_sales_by_customer": ("customer_id",),
    "mart_sales_by_time": ("date_id",),
    "mart_sales_by_store": ("store_id",),
    "mart_sales_by_supplier": ("supplier_id", "product_id"),
    "mart_product_quality": ("product_id",),
}

# How each mart is built from the star tables (the seller dimension feeds none).
MART_BUILDERS = {
    "mart_sales_by_product": lambda s: sales_by_product(s["fact_sales"], s["dim_product"]),
    "mart_sales_by_customer": lambda s: sales_by_customer(s["fact_sales"], s["dim_customer"]),
    "mart_sales_by_time": lambda s: sales_by_time(s["fact_sales"], s["dim_date"]),
    "mart_sales_by_store": lambda s: sales_by_store(s["fact_sales"], s["dim_store"]),
    "mart_sales_by_supplier": lambda s: sales_by_supplier(s["fact_sales"], s["dim_supplier"], s["dim_product"]),
    "mart_product_quality": lambda s: product_quality(s["fact_sales"], s["dim_product"]),
}


def build_marts(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six marts from star tables keyed by table name."""
    return {name: build(star) for name, build in MART_BUILDERS.items()}
