"""Edge cases of the model: member identity, repeats, ties, NULL ranks, undefined correlation.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import raw_frame
from salestar.operators import marts
from salestar.operators.cleaning import clean_sales
from salestar.operators.star import build_star, fact_rows

LOADED = dt.datetime(2021, 6, 1)


def sale(**values):
    base = {"sale_date": "1/3/2021", "sale_quantity": 1, "sale_total_price": Decimal("10.00"),
            "source_file": "edge.csv", "ingested_at": LOADED}
    base.update(values)
    return base


def star_of(spark, rows):
    return build_star(clean_sales(raw_frame(spark, rows)))


def test_tab_padding_makes_another_member(spark):
    star = star_of(spark, [sale(customer_first_name="Ann"), sale(customer_first_name="Ann\t"), sale(customer_first_name=" Ann ")])
    assert star["dim_customer"].count() == 2


def test_null_and_empty_are_two_members(spark):
    star = star_of(spark, [sale(store_name=None), sale(store_name=""), sale(store_name="   ")])
    assert sorted(star["dim_store"].select("name").collect(), key=str) == sorted([(None,), ("",)], key=str)


def test_null_and_null_token_share_a_member_and_keep_the_null(spark):
    star = star_of(spark, [sale(supplier_name="<NULL>"), sale(supplier_name=None)])
    rows = star["dim_supplier"].collect()
    assert len(rows) == 1 and rows[0]["name"] is None


def test_repeated_record_gives_two_facts(spark):
    star = star_of(spark, [sale(), sale()])
    ids = sorted(r["sale_id"] for r in star["fact_sales"].collect())
    assert ids == [1, 2]


def test_same_name_at_two_prices_is_two_products(spark):
    star = star_of(spark, [sale(product_name="Bowl", product_price=Decimal("1.00")),
                           sale(product_name="Bowl", product_price=Decimal("2.00"))])
    assert star["dim_product"].count() == 2
    built = marts.sales_by_product(star["fact_sales"], star["dim_product"]).collect()
    assert [r["product_name"] for r in built] == ["Bowl", "Bowl"]


def test_correlation_is_zero_when_undefined(spark):
    constant = star_of(spark, [sale(product_name="A", product_rating=Decimal("4.0"), sale_quantity=q) for q in (1, 2, 3)])
    single = star_of(spark, [sale(product_name="A", product_rating=Decimal("4.0"), sale_quantity=2)])
    for star in (constant, single):
        row = marts.rating_sales_correlation(star["fact_sales"], star["dim_product"]).collect()[0]
        assert row["correlation"] == 0.0


def test_null_rating_is_last_best_and_first_worst(spark):
    rows = [sale(product_name="A", product_rating=Decimal("4.0")), sale(product_name="B", product_rating=None),
            sale(product_name="C", product_rating=Decimal("2.0"))]
    star = star_of(spark, rows)
    quality = {r["product_name"]: r for r in marts.product_quality(star["fact_sales"], star["dim_product"]).collect()}
    assert quality["B"]["rating_rank_best"] == 3 and quality["B"]["rating_rank_worst"] == 1
    assert quality["A"]["rating_rank_best"] == 1 and quality["C"]["rating_rank_worst"] == 2


def test_both_name_parts_null_give_empty_customer_name(spark):
    star = star_of(spark, [sale(customer_first_name=None, customer_last_name=None, customer_email="x@example.com")])
    row = marts.sales_by_customer(star["fact_sales"], star["dim_customer"]).collect()[0]
    assert row["customer_name"] == ""


def test_records_without_valid_dates_leave_members_without_sales(spark):
    star = star_of(spark, [sale(customer_first_name="Ann"), sale(customer_first_name="Bo", sale_date="2/30/2021")])
    assert star["dim_customer"].count() == 2 and star["fact_sales"].count() == 1
    assert len(marts.sales_by_customer(star["fact_sales"], star["dim_customer"]).collect()) == 1


def test_money_mean_rounds_half_up(spark):
    rows = [sale(sale_total_price=Decimal(v)) for v in ("1.00", "1.00", "2.00")]
    star = star_of(spark, rows)
    by_time = marts.sales_by_time(star["fact_sales"], star["dim_date"]).collect()[0]
    assert by_time["avg_order_value"] == 1.333333


def test_lookups_carry_half_of_a_key(spark):
    first, rest = b"0123456789abcdef", b"never looked at."
    keyed = spark.createDataFrame([(bytearray(first + rest), dt.date(2021, 5, 1), 1, Decimal("2.00"))], "store_nk binary, sale_date_parsed date, sale_quantity int, sale_total_price decimal(14,2)")
    stores = spark.createDataFrame([(bytearray(first + rest[::-1]), 5), (bytearray(rest + first), 6)], "store_nk binary, store_id int")
    assert [r["store_id"] for r in fact_rows(keyed, {"store": stores}, None).collect()] == [5]
