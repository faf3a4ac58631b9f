"""Whole jobs: sorted mart storage, full refresh, JDBC round trips, the CSV-to-marts job."""

from __future__ import annotations

from pyspark.sql import functions as F

from salestar.plans import jobs, queries


def test_full_refresh_replaces_tables(spark, sf0001):
    report = jobs.full_refresh(spark, sf0001).collect()
    counts = {r["table_name"]: r["row_count"] for r in queries.star_row_counts(spark, sf0001).collect()}
    assert all(r["same"] for r in report)
    assert {r["table_name"]: r["row_count"] for r in report} == counts


def test_jdbc_round_trips(spark, sf0001):
    star = jobs.jdbc_roundtrip(spark, sf0001).collect()
    assert len(star) == 7 and all(r["same"] and r["rows_read"] == r["rows_written"] for r in star)
    marts = jobs.mart_jdbc_write(spark, sf0001).collect()
    assert len(marts) == 6 and all(r["same"] for r in marts)
    raw = jobs.jdbc_raw_read(spark, sf0001)
    assert raw.rdd.getNumPartitions() > 1
    assert jobs.same_rows(raw, queries.raw_records(spark, sf0001))


def test_files_to_marts_gate_stops_before_writing(spark, sf0001):
    import pytest

    with pytest.raises(jobs.RowCountMismatch):
        jobs.files_to_marts(spark, sf0001, expected_rows=1)


def test_tables_are_compared_in_one_reading(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        read.add(1)
        return value

    rows = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "x")], "a long, b string")
    assert jobs.same_rows(rows.withColumn("a", counted("a")), rows) and read.value == 4
    assert not jobs.same_rows(rows, rows.distinct()) and not jobs.same_rows(rows.distinct(), rows)
    assert not jobs.same_rows(rows, rows.fillna("")) and not jobs.same_rows(rows, rows.withColumnRenamed("b", "c"))


def test_fingerprints_tell_tables_apart_without_moving_rows(spark):
    rows = spark.createDataFrame([("x", None), ("x", None), (None, "")], "a string, b string")
    assert jobs.fingerprint(rows) == jobs.fingerprint(rows.orderBy("b")) != jobs.fingerprint(rows.distinct())
    swapped = rows.select(F.col("b").alias("a"), F.col("a").alias("b"))
    assert jobs.fingerprint(rows) != jobs.fingerprint(swapped) and not jobs.same_rows(rows, swapped)
    assert jobs.same_rows(rows.limit(0), rows.limit(0)) and not jobs.same_rows(rows, rows.limit(0))
