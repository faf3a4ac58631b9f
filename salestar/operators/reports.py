"""Reports read from the marts and star: monthly revenue, top products, peak month, row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_report(by_time: DataFrame) -> DataFrame:
    """Year, month, month name, revenue and mean order value per month with sales, in date order."""
    return by_time.select("year", "month", "month_name", "total_revenue", "avg_order_value").orderBy("year", "month")


def top_products(by_product: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-revenue products of a product mart by their unique revenue rank (a top-k report)."""
    return by_product.where(F.col("product_rank") <= k).select("product_name", "total_revenue", "product_rank").orderBy("product_rank")


def peak_month(by_time: DataFrame) -> DataFrame:
    """The month with the highest revenue, ties to the earliest month; no row without sales.

    ``by_time`` carries the exact decimal revenue in ``revenue_exact`` when
    available, so near-equal double totals cannot reorder the months.
    """
    metric = "revenue_exact" if "revenue_exact" in by_time.columns else "total_revenue"
    best = by_time.orderBy(F.col(metric).desc_nulls_last(), F.col("year").asc(), F.col("month").asc()).limit(1)
    return best.select("year", "month_name", "total_revenue")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts, one row per table, as a union of one-row aggregates."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
