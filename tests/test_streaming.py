"""Streaming landing and running aggregates over made-up deliveries, with a restart."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from bags import same_bag
from fixtures import RAW_LAYOUT, raw_frame
from salestar.operators.cleaning import clean_sales
from salestar.plans.incremental import facts_by_content, incremental_star_load
from salestar.plans.jobs import same_rows
from salestar.plans.star_job import read_star
from salestar.schemas import struct_type
from salestar.session import scratch_dir
from salestar.streaming import ingest, star_ingest


def _deliveries(spark, folder):
    """Three made-up delivered files, written one after another."""
    frames = []
    for index in range(3):
        rows = [
            {
                "id": i,
                "customer_first_name": f" Name{i} ",
                "sale_date": f"{index + 1}/{i + 1}/2022",
                "sale_quantity": i,
                "sale_total_price": Decimal(f"{i}.50"),
                "source_file": f"file_{index}.csv",
                "ingested_at": dt.datetime(2022, 6, 1 + index),
            }
            for i in range(1, 6)
        ]
        frame = raw_frame(spark, rows)
        frame.coalesce(1).write.parquet(os.path.join(folder, f"{index:06d}"))
        frames.append(frame)
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union


def test_landing_survives_a_restart(spark):
    incoming = scratch_dir(spark, "stream-in")
    raw = _deliveries(spark, incoming)
    stream = ingest.raw_stream(spark, incoming, struct_type(RAW_LAYOUT))
    landing, checkpoint = scratch_dir(spark, "stream-landing"), scratch_dir(spark, "stream-checkpoint")
    first = ingest.land_clean_records(stream, landing, checkpoint)
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < 0):
        time.sleep(0.05)
    first.stop()
    ingest.land_clean_records(stream, landing, checkpoint).awaitTermination()
    landed = [tuple(r) for r in spark.read.parquet(landing).collect()]
    assert same_bag(landed, [tuple(r) for r in clean_sales(raw).collect()]) is None


def test_running_aggregates_match_batch(spark):
    incoming = scratch_dir(spark, "stream-in")
    raw = _deliveries(spark, incoming)
    stream = ingest.raw_stream(spark, incoming, struct_type(RAW_LAYOUT))
    audit, monthly = scratch_dir(spark, "audit"), scratch_dir(spark, "monthly")
    ingest.running_load_audit(stream, audit, scratch_dir(spark, "audit-cp")).awaitTermination()
    ingest.running_monthly_sales(stream, monthly, scratch_dir(spark, "monthly-cp")).awaitTermination()
    row = spark.read.parquet(audit).collect()[0]
    assert (row["raw_rows"], row["invalid_sale_dates"]) == (15, 0)
    months = {(r["year"], r["month"]): r for r in ingest.monthly_sales_result(spark, monthly).collect()}
    assert sorted(months) == [(2022, 1), (2022, 2), (2022, 3)]
    assert all(r["total_sales"] == 5 and r["total_revenue"] == 17.5 and r["avg_order_value"] == 3.5 for r in months.values())


def test_streamed_star_holds_every_fact_once_over_a_restart(spark):
    incoming = scratch_dir(spark, "stream-in")
    raw = _deliveries(spark, incoming)
    stream = ingest.raw_stream(spark, incoming, struct_type(RAW_LAYOUT))
    warehouse, checkpoint = scratch_dir(spark, "stream-star"), scratch_dir(spark, "star-checkpoint")
    first = star_ingest.keep_star(stream, warehouse, checkpoint)
    while first.isActive and first.lastProgress is None:
        time.sleep(0.05)
    first.stop()
    star_ingest.keep_star(stream, warehouse, checkpoint).awaitTermination()
    # The last batch runs again, as after a stop before its progress was noted.
    incremental_star_load(raw.where("source_file = 'file_2.csv'"), warehouse, load=f"{checkpoint}#2")
    star = read_star(spark, warehouse)
    assert {name: table.count() for name, table in star.items()} == {"dim_customer": 5, "dim_seller": 1, "dim_product": 1, "dim_store": 1, "dim_supplier": 1, "dim_date": 15, "fact_sales": 15}
    facts = facts_by_content(spark, warehouse).select("full_date", "sale_quantity", "sale_total_price")
    assert same_rows(facts, clean_sales(raw).select(F.col("sale_date_parsed").alias("full_date"), "sale_quantity", "sale_total_price"))
