"""The five-row golden fixture through cleaning, the star and all six marts."""

from __future__ import annotations

import pytest

from fixtures import golden_rows, raw_frame
from salestar.operators import checks, marts
from salestar.operators.cleaning import clean_sales
from salestar.operators.star import build_star


@pytest.fixture(scope="module")
def star(spark):
    return build_star(clean_sales(raw_frame(spark, golden_rows())))


@pytest.fixture(scope="module")
def built(star):
    return {name: df.collect() for name, df in marts.build_marts(star).items()}


def test_audit(spark):
    row = checks.load_audit(clean_sales(raw_frame(spark, golden_rows()))).collect()[0]
    assert (row["raw_rows"], row["invalid_sale_dates"]) == (5, 1)


def test_dimension_sizes(star):
    sizes = {name: df.count() for name, df in star.items()}
    assert sizes == {
        "dim_customer": 3,
        "dim_seller": 1,
        "dim_product": 4,
        "dim_store": 3,
        "dim_supplier": 3,
        "dim_date": 3,
        "fact_sales": 4,
    }


def test_product_ids_follow_key_order(star):
    ids = {r["name"]: r["product_id"] for r in star["dim_product"].collect()}
    assert ids == {"Leash": 1, "Cage": 2, "Bowl": 3, "Toy": 4}


def test_first_date(star):
    first = star["dim_date"].orderBy("date_id").first()
    assert str(first["full_date"]) == "2021-01-03" and first["date_id"] == 1 and first["day_of_week"] == 1


def test_sales_by_product(built):
    rows = sorted(built["mart_sales_by_product"], key=lambda r: r["product_rank"])
    assert [(r["product_name"], r["total_revenue"]) for r in rows] == [("Cage", 40.0), ("Bowl", 30.0), ("Toy", 30.0)]


def test_sales_by_customer(built):
    rows = {r["customer_name"]: r for r in built["mart_sales_by_customer"]}
    ann, bo = rows["Ann Lee"], rows["Bo"]
    assert (ann["total_purchases"], ann["total_spent"], ann["avg_check"]) == (3, 70.0, 23.333333)
    assert (bo["total_purchases"], bo["total_spent"], bo["avg_check"]) == (1, 30.0, 30.0)


def test_sales_by_time(built):
    rows = {r["month"]: r for r in built["mart_sales_by_time"]}
    jan, apr = rows[1], rows[4]
    assert (jan["total_sales"], jan["total_revenue"], jan["avg_order_value"]) == (3, 70.0, 23.333333)
    assert jan["avg_order_size"] == pytest.approx(4 / 3, rel=1e-15)
    assert (apr["total_sales"], apr["total_revenue"], apr["avg_order_size"], apr["avg_order_value"]) == (1, 30.0, 6.0, 30.0)


def test_sales_by_store(built):
    rows = {r["store_name"]: r for r in built["mart_sales_by_store"]}
    assert (rows["South"]["total_sales"], rows["South"]["total_revenue"], rows["South"]["avg_check"], rows["South"]["store_rank"]) == (2, 70.0, 35.0, 1)
    assert (rows["North"]["total_sales"], rows["North"]["total_revenue"], rows["North"]["avg_check"], rows["North"]["store_rank"]) == (2, 30.0, 15.0, 2)


def test_sales_by_supplier(built):
    rows = {r["supplier_name"]: r for r in built["mart_sales_by_supplier"]}
    acme, best = rows["Acme"], rows["Best"]
    assert (acme["total_products_sold"], acme["total_revenue"], acme["avg_product_price"], acme["supplier_rank"]) == (4, 70.0, 20.0, 1)
    assert (best["total_products_sold"], best["total_revenue"], best["avg_product_price"], best["supplier_rank"]) == (6, 30.0, 5.0, 2)


def test_product_quality(built):
    rows = built["mart_product_quality"]
    by_name = {r["product_name"]: r for r in rows}
    assert by_name["Bowl"]["total_reviews"] == 200
    best = [r["product_name"] for r in sorted(rows, key=lambda r: r["rating_rank_best"])]
    worst = [r["product_name"] for r in sorted(rows, key=lambda r: r["rating_rank_worst"])]
    assert best == ["Cage", "Bowl", "Toy"]
    assert worst == ["Toy", "Cage", "Bowl"]
    assert {round(r["rating_sales_correlation"], 6) for r in rows} == {-0.980196}
