"""Distributed numbering equals a plain global row_number, with ties, NULLs and empty input."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salestar.operators.numbering import as_number, number_by_hash, number_by_order


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    # Many ties on the metric, some NULL metrics, unique ids.
    return [(i, None if rng.random() < 0.1 else rng.choice([1, 2, 3, 5, 8])) for i in range(1, n + 1)]


@pytest.mark.parametrize("n", [0, 1, 7, 500])
def test_order_numbering_matches_row_number(spark, n):
    df = spark.createDataFrame(_rows(n, n), "id int, metric int").repartition(5)
    order = [F.col("metric").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["rank"] for r in number_by_order(df, order, "rank").collect()}
    expected = {r["id"]: r["rank"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rank")).collect()}
    assert got == expected


@pytest.mark.parametrize("n", [0, 1, 300])
def test_hash_numbering_matches_sorted_keys(spark, n):
    keys = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(n)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    got = {r["k"]: r["n"] for r in number_by_hash(df, "k", "n", prefix_length=2).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_rows_that_share_a_key_count_once_and_the_smallest_stays(spark):
    keys = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(40)]
    rows = [(k, text) for k in keys for text in ("b", None, "a")]
    got = sorted((r["n"], r["k"], r["text"]) for r in number_by_hash(spark.createDataFrame(rows, "k string, text string"), "k", "n", prefix_length=1, ties=["text"]).collect())
    assert got == [(i, k, None) for i, k in enumerate(sorted(keys), 1)]


def test_numbering_ignores_input_partitioning(spark):
    df = spark.createDataFrame(_rows(200, 3), "id int, metric int")
    order = [F.col("metric").asc_nulls_first(), F.col("id").asc()]
    one = {r["id"]: r["n"] for r in number_by_order(df.coalesce(1), order, "n").collect()}
    many = {r["id"]: r["n"] for r in number_by_order(df.repartition(7), order, "n").collect()}
    assert one == many and sorted(one.values()) == list(range(1, 201))


def test_numbers_beyond_int_fail_instead_of_wrapping(spark):
    last = spark.range(2**31 - 1, 2**31)
    assert last.select(as_number(F.col("id"), "int").alias("n")).first()["n"] == 2**31 - 1
    beyond = spark.range(2**31, 2**31 + 1)
    assert beyond.select(as_number(F.col("id"), "bigint").alias("n")).first()["n"] == 2**31
    with pytest.raises(Exception, match="more rows than an int can number"):
        beyond.select(as_number(F.col("id"), "int").alias("n")).collect()
