"""Trimming and date parsing rules, including the lenient and strict variants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fixtures import raw_frame
from salestar.functions.cleaning import parse_us_date, trim_spaces
from salestar.functions.keys import content_hash
from salestar.operators.cleaning import clean_sales

DATES = [
    ("1/3/2021", dt.date(2021, 1, 3)),
    ("01/03/2021", dt.date(2021, 1, 3)),
    ("12/31/2023", dt.date(2023, 12, 31)),
    ("2/29/2024", dt.date(2024, 2, 29)),
    ("2/29/2021", None),
    ("2/30/2021", None),
    ("13/1/2022", None),
    ("1/5/21", None),
    ("2021-01-05", None),
    ("", None),
    ("1/5/20211", None),
    ("1/ 5/2021", None),
    (None, None),
]


def test_parse_us_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(parse_us_date(F.col("t"))).collect()]
    assert got == [d for _, d in DATES]


def test_trim_removes_plain_spaces_only(spark):
    # A tab, a no-break space and a line break must survive trimming.
    values = ["  a b  ", "\tx ", " y", " z\n", "   ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(trim_spaces(F.col("v"))).collect()]
    assert got == ["a b", "\tx", " y", "z\n", "", None]


def test_lenient_cleaning_turns_bad_dates_into_null(spark):
    raw = raw_frame(spark, [{"sale_date": " 2/30/2021 "}, {"sale_date": " 3/1/2021 "}])
    got = [r["sale_date_parsed"] for r in clean_sales(raw).collect()]
    assert got == [None, dt.date(2021, 3, 1)]


def test_strict_cleaning_fails_on_malformed_text(spark):
    raw = raw_frame(spark, [{"sale_date": "2/30/2021"}])
    with pytest.raises(PySparkException):
        clean_sales(raw, strict=True).collect()


def test_strict_cleaning_allows_null_dates(spark):
    raw = raw_frame(spark, [{"sale_date": None, "product_release_date": "1/2/2020"}])
    row = clean_sales(raw, strict=True).collect()[0]
    assert row["sale_date_parsed"] is None and row["release_date_parsed"] == dt.date(2020, 1, 2)


def test_natural_key_encoding(spark):
    from decimal import Decimal
    import hashlib

    df = spark.createDataFrame([("a", None, Decimal("10.50"), dt.date(2021, 1, 5))], "s string, n string, d decimal(12,2), t date")
    got = df.select(content_hash(["s", "n", "d", "t"])).collect()[0][0]
    assert got == hashlib.sha256("a||<NULL>||10.50||2021-01-05".encode()).hexdigest()


def test_parse_us_date_against_python_calendar(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts: list[str] = []

    @settings(max_examples=400, deadline=None)
    @given(
        st.integers(0, 14), st.integers(0, 33), st.integers(0, 12000), st.booleans(), st.booleans(),
    )
    def collect(month, day, year, pad_month, short_year):
        m = f"{month:02d}" if pad_month else str(month)
        y = str(year % 100) if short_year else str(year)
        texts.append(f"{m}/{day}/{y}")

    collect()

    def expected(text: str):
        m, d, y = text.split("/")
        if not (1 <= len(m) <= 2 and 1 <= len(d) <= 2 and len(y) == 4):
            return None
        try:
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_us_date(F.col("t"))).collect()}
    assert all(got[t] == expected(t) for t in texts)


def test_dates_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("3/4/2022\n",), ("3/4/2022",)], "t string")
    assert [r[0] is None for r in texts.select(parse_us_date(F.col("t"))).collect()] == [True, False]


def test_strict_cleaning_cannot_be_skipped(spark, sf0001):
    from salestar.plans.queries import clean_sales_strict

    with pytest.raises(Exception, match="malformed date"):
        clean_sales_strict(spark, sf0001).count()
