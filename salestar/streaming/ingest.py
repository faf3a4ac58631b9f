"""Structured Streaming over delivered sale records.

Records arrive as files in a landing folder, one file per delivery; the file
source hands whole files to micro-batches (``max_files_per_trigger``), so a
delivery is never split.  Every query keeps its progress in a checkpoint folder
and can be stopped and restarted from it:

* :func:`land_clean_records` appends cleaned records to a Parquet landing table.
  The file sink commits each micro-batch atomically in its own log, so after a
  restart no record is lost or landed twice.
* :func:`running_load_audit` and :func:`running_monthly_sales` keep running
  aggregates in the state store.  Each micro-batch replaces a small result
  table (the full current aggregate), which makes replays idempotent.  Monthly
  sales take no watermark: a late record still updates its own month.
* :func:`daily_revenue` uses an event-time watermark on the sale date, closing
  days and dropping records that arrive too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salestar.operators.cleaning import clean_sales
from salestar.operators.marts import monthly_summary


def raw_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw sale records arriving as Parquet files under ``folder`` (one level of subfolders)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder.rstrip("/") + "/*")
    )


def land_clean_records(stream: DataFrame, landing: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean each arriving record and append it to the Parquet landing table."""
    writer = (
        clean_sales(stream)
        .writeStream.format("parquet")
        .option("path", landing)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def _replace_each_batch(result: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    return write


def running_load_audit(stream: DataFrame, result: str, checkpoint: str) -> StreamingQuery:
    """Running totals of records seen and records without a usable sale date."""
    totals = clean_sales(stream).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("sale_date_parsed").isNull()).alias("invalid_sale_dates"),
    )
    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(result))
        .trigger(availableNow=True)
        .start()
    )


def running_monthly_sales(stream: DataFrame, result: str, checkpoint: str) -> StreamingQuery:
    """Monthly sales summary kept up to date; late records update the month of their sale date."""
    valid = clean_sales(stream).where(F.col("sale_date_parsed").isNotNull())
    d = F.col("sale_date_parsed")
    monthly = valid.groupBy(
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
    ).agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("sale_total_price").alias("revenue_exact"),
        F.sum("sale_quantity").alias("units"),
        F.count("sale_quantity").alias("quantities"),
        F.count("sale_total_price").alias("priced"),
    )
    return (
        monthly.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_each_batch(result))
        .trigger(availableNow=True)
        .start()
    )


def monthly_sales_result(spark: SparkSession, result: str) -> DataFrame:
    """The monthly summary from the running state table, with means taken from exact sums."""
    from salestar.functions.measures import money_mean
    from salestar.schemas import MART_TABLES, conform

    state = spark.read.parquet(result)
    summary = state.select(
        "year",
        "month",
        "month_name",
        "quarter",
        "total_sales",
        F.col("revenue_exact").alias("total_revenue"),
        (F.col("units").cast("double") / F.when(F.col("quantities") > 0, F.col("quantities"))).alias("avg_order_size"),
        money_mean(F.col("revenue_exact"), F.col("priced")).alias("avg_order_value"),
    )
    return conform(summary, MART_TABLES["mart_sales_by_time"]).orderBy("year", "month")


def daily_revenue(
    stream: DataFrame, result: str, checkpoint: str, delay: str = "30 days"
) -> StreamingQuery:
    """Revenue and sales per sale day, closed by an event-time watermark of ``delay``.

    A day's row is emitted once the watermark (latest sale date seen minus
    ``delay``) passes its end; records for days already closed are dropped.
    A sale dated after the day its file was loaded is a typing error; it is left out,
    since it would close every day before it.
    """
    possible = F.coalesce(F.col("sale_date_parsed") <= F.to_date("ingested_at"), F.lit(True))
    valid = clean_sales(stream).where(F.col("sale_date_parsed").isNotNull() & possible)
    # The event time is the start of the sale day; grouping on it directly (one
    # value per day) keeps days intact whatever the session time zone.
    timed = valid.withColumn("sale_time", F.col("sale_date_parsed").cast("timestamp"))
    daily = (
        timed.withWatermark("sale_time", delay)
        .groupBy("sale_time")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("sale_quantity").alias("units"),
            F.sum("sale_total_price").alias("revenue"),
        )
        .select(
            F.to_date(F.col("sale_time")).alias("sale_date"),
            "sales",
            "units",
            F.col("revenue").cast("double").alias("revenue"),
        )
    )
    return (
        daily.writeStream.format("parquet")
        .option("path", result)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def monthly_summary_of_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The monthly summary recomputed in batch from a landing table (for reconciliation)."""
    clean = spark.read.parquet(landing)
    return monthly_summary(clean.where(F.col("sale_date_parsed").isNotNull()), "sale_date_parsed")
