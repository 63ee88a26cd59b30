"""Analyses of two small warehouses, with every expected row worked out by hand from ``tests/shop.py``."""

import math
from decimal import Decimal

import pytest

from ledgerline.plans import (
    baskets, cohorts, demographics, fulfilment, growth, hierarchies,
    rankings, stock, traffic,
)
from tests.shop import AUTUMN, MARRIED_SINCE, SPRING, write_shop

NOVEMBER = 1210  # months since 1900 of November 2000
ANN = ("Ash", "Ann")
WOMAN = ("F", "M", "College")

SPRING_CASES = [
    (growth.county_web_growth, dict(year=2000), [("Adair", 2000, 2, 1, 3, 1)]),
    # Tea sold five times in a day; Bob spends too little to count.
    (cohorts.best_customer_total, dict(year=2000, month=2), [(26,)]),
    (cohorts.best_customer_detail, dict(year=2000, month=2), [(*ANN, 12), (*ANN, 14)]),
    (cohorts.cross_channel_week, dict(year=2000), [("store", 1, 1, 1, 200, 1, "store", 1, 1, 1, 100, 1)]),
    (demographics.state_shopper_profile, dict(year=2000), [
        ("GA", "M", "S", 3, 0, 1, 1, None, 3, 3, None, 0, 0, None, 1, 1), ("TN", "F", "M", 2, 1, 0, 1, None, 2, 2, None, 1, 1, None, 0, 0),
    ]),
    (demographics.store_only_profile, dict(states=("GA",), year=2000, month=5), [("M", "S", "Primary", 1, 1000, 1, "Low", 1)]),
    (baskets.small_baskets, dict(year=2000, potentials=("0-500",), counties=("Adair",)),
     [(*ANN, None, "Y", 1, 5), (*ANN, None, "Y", 2, 1), (*ANN, None, "Y", 3, 1), (*ANN, None, "Y", 5, 1)]),
    (baskets.large_baskets, dict(year=2000, potentials=("0-500",), counties=("Adair",)), [(*ANN, None, "Y", 4, 15)]),
    (baskets.weekend_travellers, dict(dependants=3, year=2000, cities=("Dale",)), [(*ANN, "Dale", "Hill", 5, 1, 0)]),
    (baskets.month_start_travellers, dict(dependants=3, vehicles=9, year=2000, cities=("Dale",)), [(*ANN, "Dale", "Hill", 5, 2, 1, 3)]),
    (rankings.return_ratio_ranks, dict(year=2001, month=11), [("store", 2, 0.1, 1, 2), ("store", 1, 0.5, 2, 1)]),
    (stock.volatile_inventory, dict(year=2000), [(1, 1, 1, 5, math.sqrt(2), 1, 1, 2, 5, math.sqrt(2))]),
    (stock.volatile_inventory, dict(year=2000, first_month_cov=1.5), []),
    (stock.inventory_shift, dict(date="2000-02-01", low=40, high=40), [("depot", "I1", 10, 10)]),
    (fulfilment.catalog_split_orders, dict(start="2001-06-01", state="TN", counties=("Adair",)), [(1, 6, -2)]),
    (fulfilment.web_split_orders, dict(start="2001-06-01", state="TN"), [(1, 6, -2)]),
    (fulfilment.returned_split_orders, dict(start="2001-06-01", state="TN"), [(1, 6, -2)]),
    # Two returned sales (1 and 3 pieces) times three catalog lines (1, 4 and 7 pieces).
    (fulfilment.repurchase_quantities, dict(year=2000), [("I3", "cocoa", "S1", "North", 3, 2, 7)]),
    (fulfilment.repurchase_quantities, dict(year=2000, aggregate="sum"), [("I3", "cocoa", "S1", "North", 12, 9, 24)]),
    (fulfilment.repurchase_profit, dict(year=2000), [("I3", "cocoa", "S1", "North", -3, 1, -7)]),
    (fulfilment.repurchase_statistics, dict(quarter="2000Q2"), [
        ("I3", "cocoa", "TN", 6, 2, math.sqrt(1.2), math.sqrt(1.2) / 2, 6, 1.5, math.sqrt(0.3), math.sqrt(0.3) / 1.5, 6, 4, math.sqrt(7.2), math.sqrt(7.2) / 4),
    ]),
]


@pytest.fixture(scope="module")
def autumn(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("autumn")), AUTUMN, (2000, 2001))


@pytest.fixture(scope="module")
def spring(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("spring")), SPRING, (2000, 2001))


def rows_of(frame) -> list[tuple]:
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in frame.collect()]


def check(rows: list[tuple], expected: list[tuple]) -> None:
    assert [len(row) for row in rows] == [len(row) for row in expected], rows
    for row, wanted in zip(rows, expected, strict=True):
        assert row == tuple(pytest.approx(v, abs=1e-5) if isinstance(v, (int, float)) else v for v in wanted), rows


@pytest.mark.parametrize(("job", "parameters", "expected"), SPRING_CASES, ids=lambda v: getattr(v, "__name__", ""))
def test_spring(spark, spring, job, parameters, expected):
    check(rows_of(job(spark, spring, **parameters)), expected)


def test_cross_channel_subtotals(spark, autumn):
    """Only ice's store (72) and catalog (48) values exceed the mean line value, 233 / 7."""
    rows = cohorts.cross_channel_rollup(spark, autumn, year=1998).filter("i_brand_id is null")
    check(rows_of(rows.select("channel", "sum_sales", "sum_number_sales")), [("catalog", 48, 1), ("store", 72, 1), (None, 120, 2)])


def test_category_ranks_cover_every_level(spark, autumn):
    """Seven rows of 60 for ice rank second together; hot drinks (50) follow in ninth place."""
    rows = hierarchies.category_top_sellers(spark, autumn, month_seq=NOVEMBER)
    assert rows.count() == 22
    top = rows.filter("i_brand is null").select("i_category", "i_class", "sumsales", "rk")
    check(rows_of(top), [("Drinks", "cold", 60, 2), ("Drinks", "hot", 50, 9), ("Drinks", None, 110, 1), (None, None, 110, 1)])


def test_store_weeks_meet_the_week_a_year_later(spark, autumn):
    """Monday's 30 against 15; one row for each of 7 times 7 pairs of days."""
    rows = growth.store_weekday_growth(spark, autumn, month_seq=NOVEMBER)
    assert rows.count() == 49
    assert {(r.s_store_name1, r.s_store_id1, r.sun_ratio, r.mon_ratio, r.tue_ratio) for r in rows.collect()} == {("North", "S1", None, 2.0, None)}


def test_warehouse_months_by_carrier_and_hour(spark, autumn):
    """November's morning lines sent by UPS: one web line at 11, a catalog line at 9 and one of two pieces at 42."""
    rows = traffic.warehouse_months(spark, autumn, year=2000, start_second=30000, carriers=("UPS", "DHL"), web_measures=("ws_sales_price", "ws_net_paid"))
    columns = ["w_warehouse_name", "ship_carriers", "year", "oct_sales", "nov_sales", "nov_sales_per_sq_foot", "nov_net"]
    check(rows_of(rows.select(columns)), [("depot", "UPS,DHL", 2000, 0, 104, 10.4, 104)])


def test_orders_beyond_the_stock_of_their_week(spark, autumn):
    """Two pieces of ice were ordered when one was left."""
    rows = traffic.stock_shortfalls(spark, autumn, year=2000, buy_potential=">10000", marital="S")
    check(rows_of(rows.drop("d_week_seq")), [("ice", "depot", 0, 1, 1)])


def test_returned_purchases_before_a_marriage(spark, tmp_path):
    source = write_shop(spark, str(tmp_path), MARRIED_SINCE, (2000, 2001))
    rows = traffic.repeat_cross_sales(spark, source, colours=("red",), price=30, year=2000)
    columns = ["product_name", "store_name", "store_zip", "b_city", "c_city", "syear1", "cnt1", "s11", "s21", "s31", "syear2", "cnt2"]
    check(rows_of(rows.select(columns)), [("Tea", "North", "11111", "Dale", "Dale", 2000, 1, 4, 12, 1, 2001, 1)])
