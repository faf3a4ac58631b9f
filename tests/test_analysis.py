"""Reports across the star on a few sales with expected results written by hand (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import raw_frame
from salestar.model import CUSTOMER, PRODUCT, SELLER
from salestar.operators import analysis
from salestar.operators.cleaning import clean_sales
from salestar.operators.star import build_star

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    def sale(email, first_name, country, date, price, product="Bowl"):
        loaded = dt.datetime(2021, 5, 1, 12)
        return {"customer_email": email, "customer_first_name": first_name, "customer_country": country, "sale_date": date, "sale_quantity": 1, "sale_total_price": price and Decimal(price), "product_name": product, "ingested_at": loaded}

    rows = [
        sale("ann@mail.example", "Ann", None, "1/5/2021", "10.00"),
        sale("ANN@mail.example", "Ann", None, "2/5/2021", "5.00", "Toy"),
        sale("ann@mail.example", "Anna", "Peru", "2/9/2021", None),
        sale("ann@mail.example", "Anna", "Peru", "2/9/2021", None),
        sale("ann@mail.example", None, None, "no date", "99.00"),
        sale("bo@mail.example", "Bo", None, "1/31/2021", "5.00", "Toy"),
        sale(" ", "Nobody", None, "3/1/2021", "7.00"),
        sale(None, "Nobody", None, "3/1/2021", "8.00", "Cage"),
    ]
    return build_star(clean_sales(raw_frame(spark, rows)))


def test_history_lists_members_and_their_changes(star):
    rows = analysis.member_history(star["fact_sales"], star["dim_customer"], star["dim_date"]).orderBy("email", "position").collect()
    assert [(r["email"], r["position"], r["first_sale_date"], r["last_sale_date"], r["sales"], r["changed"]) for r in rows] == [
        ("ann@mail.example", 1, D(2021, 1, 5), D(2021, 1, 5), 1, []),
        ("ann@mail.example", 2, D(2021, 2, 5), D(2021, 2, 5), 1, ["email"]),
        ("ann@mail.example", 3, D(2021, 2, 9), D(2021, 2, 9), 2, ["first_name", "email", "country"]),
        ("ann@mail.example", 4, None, None, 0, ["first_name", "country"]),
        ("bo@mail.example", 1, D(2021, 1, 31), D(2021, 1, 31), 1, []),
    ]


def test_cohorts_follow_customers_by_email(star):
    rows = analysis.customer_cohorts(star["fact_sales"], star["dim_customer"], star["dim_date"]).collect()
    assert sorted(map(tuple, rows)) == [(D(2021, 1, 1), 0, 2, 2, 1.0, 15.0), (D(2021, 1, 1), 1, 2, 1, 0.5, 5.0)]


def test_business_marts_merge_members_and_share_ranks(star):
    def mart(entity):
        rows = analysis.business_mart(star["fact_sales"], star[entity.table], entity).collect()
        return {tuple(r["business_key"]): (r["members"], r["total_sales"], r["total_units"], r["total_revenue"], r["avg_check"], r["revenue_rank"]) for r in rows}

    assert mart(CUSTOMER) == {
        ("ann@mail.example",): (3, 4, 4, 15.0, 7.5, 1),
        (None,): (1, 1, 1, 8.0, 8.0, 2),
        ("",): (1, 1, 1, 7.0, 7.0, 3),
        ("bo@mail.example",): (1, 1, 1, 5.0, 5.0, 4),
    }
    products = mart(PRODUCT)
    assert products["Bowl", None, None][3:] == (17.0, 8.5, 1) and products["Toy", None, None][5] == 2 and products["Cage", None, None][5] == 3
    assert mart(SELLER) == {(None,): (1, 7, 7, 35.0, 7.0, 1)}


def test_equal_revenues_share_a_rank(star):
    fact = star["fact_sales"].where("sale_total_price <= 7.00")
    ranks = [r["revenue_rank"] for r in analysis.business_mart(fact, star["dim_customer"], CUSTOMER).collect()]
    assert sorted(ranks) == [1, 2, 2]


def test_cube_holds_every_subtotal(star):
    cube = analysis.sales_cube(star["fact_sales"], star["dim_product"], star["dim_store"], star["dim_customer"], star["dim_date"])
    whole = cube.where("not (by_category or by_country or by_quarter)").collect()
    assert [tuple(r) for r in whole] == [(False, False, False, None, None, None, None, 7, 7, 35.0, 7.0, 2)]
    assert {r[0] for r in cube.groupBy("by_category", "by_country", "by_quarter").sum("total_sales").select("sum(total_sales)").collect()} == {7} and cube.count() == 8
