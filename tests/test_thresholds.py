"""Values exactly at a threshold, and just beyond it, on a small hand-built warehouse."""

from decimal import Decimal

import pytest
from ledgerline.plans import comparisons, outliers
from tests.builders import calendar, date_key, write_warehouse

DAY = date_key("2000-02-10")
PROFILE = ((("Cat",), ("cls",), None),)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Peers 1 and 2 have 3.60 and 2.40, so 3.60 is 1.2 times their mean; of 3 and 4, the first exceeds that by a cent."""
    amounts = {1: "3.60", 2: "2.40", 3: "3.61", 4: "2.40"}
    place = lambda key: 1 if key < 3 else 2
    money = {key: Decimal(amount) for key, amount in amounts.items()}
    items = [
        {"i_item_sk": key, "i_item_id": f"I{key}", "i_category": f"P{place(key)}", "i_current_price": price, "i_manufact_id": 7}
        for key, price in money.items()
    ]
    items += [
        {"i_item_sk": 10 + n, "i_item_id": f"M{n}", "i_category": "Cat", "i_class": "cls", "i_brand": f"b{n}", "i_manufact_id": n, "i_manager_id": n}
        for n in (1, 2)
    ]
    months = ("1999-12-15", "2000-01-15", "2000-04-15", "2001-01-15")
    monthly = {11: ("1.00", "2.20", "1.80", "1.00"), 12: ("1.00", "2.21", "1.79", "1.00")}
    sales = [
        {"ss_sold_date_sk": date_key(day), "ss_item_sk": item, "ss_store_sk": 1, "ss_ticket_number": 1, "ss_sales_price": Decimal(price)}
        for item, prices in monthly.items()
        for day, price in zip(months, prices, strict=True)
    ]
    sales += [
        {"ss_sold_date_sk": DAY, "ss_item_sk": item, "ss_customer_sk": 1, "ss_ticket_number": n}
        for item in (1, 3)
        for n in range(10, 20)
    ]
    slow = {1: "0.10", 2: "1.90", 3: "0.11", 4: "1.89"}
    sales += [
        {"ss_sold_date_sk": date_key("2000-12-01"), "ss_item_sk": item, "ss_store_sk": 2 + place(item), "ss_ticket_number": 90, "ss_sales_price": Decimal(price)}
        for item, price in slow.items()
    ]
    week = date_key("2000-03-08")
    for name, price in ((1, "1.00"), (3, "1.00")):
        sales.append({"ss_sold_date_sk": week, "ss_item_sk": name, "ss_ticket_number": 70, "ss_ext_sales_price": Decimal(price)})
    online = {"cs": [], "ws": []}
    discounts = {1: ("1.30", "0.70"), 3: ("1.31", "0.70")}
    for prefix, lines in online.items():
        for item, pair in discounts.items():
            lines += [{f"{prefix}_sold_date_sk": DAY, f"{prefix}_item_sk": item, f"{prefix}_order_number": n, f"{prefix}_ext_discount_amt": Decimal(x)} for n, x in enumerate(pair)]
        lines += [{f"{prefix}_sold_date_sk": week, f"{prefix}_item_sk": item, f"{prefix}_order_number": 9, f"{prefix}_ext_sales_price": Decimal(x)} for item, x in ((1, "1.10"), (3, "1.11"))]
    returned = lambda prefix, amount: [
        {f"{prefix}_returned_date_sk": DAY, f"{prefix}_item_sk": 1, f"{prefix}_order_number": key, f"{prefix}_returning_customer_sk": key, f"{prefix}_returning_addr_sk": place(key), amount: value}
        for key, value in money.items()
    ]
    rows = {
        "date_dim": calendar("1999-12-01", "2001-01-31"),
        "item": items,
        "store": [{"s_store_sk": n, "s_store_name": f"S{n}", "s_company_name": "C", "s_state": "TN"} for n in (1, 2, 3, 4)],
        "customer_dim": [{"c_customer_sk": key, "c_customer_id": f"C{key}", "c_current_addr_sk": place(key)} for key in money],
        "customer_address": [{"ca_address_sk": 1, "ca_state": "TN"}, {"ca_address_sk": 2, "ca_state": "OH"}],
        "store_sales": sales,
        "catalog_sales": online["cs"],
        "web_sales": online["ws"],
        "store_returns": [
            {"sr_returned_date_sk": DAY, "sr_item_sk": 1, "sr_ticket_number": key, "sr_customer_sk": key, "sr_store_sk": place(key), "sr_return_tax": value}
            for key, value in money.items()
        ],
        "web_returns": returned("wr", "wr_return_amt"),
        "catalog_returns": returned("cr", "cr_return_amt_inc_tax"),
    }
    return write_warehouse(spark, str(tmp_path_factory.mktemp("thresholds")), rows)


def test_periods_stray_by_more_than_a_tenth(spark, source):
    found = outliers.store_monthly_outliers(spark, source, year=2000).collect()
    beyond = [Decimal("1.79"), Decimal("2.21")]
    assert sorted(row["sum_sales"] for row in found) == beyond
    for job in (outliers.manufacturer_outliers, outliers.manager_outliers):
        rows = job(spark, source, month_seq=1200, profiles=PROFILE).collect()
        assert [(row[0], row["sum_sales"]) for row in rows] == [(2, value) for value in beyond]
    rows = outliers.class_outliers(spark, source, year=2000, profiles=PROFILE).collect()
    assert [(row["i_brand"], row["sum_sales"]) for row in rows] == [("b2", value) for value in beyond]


def test_balanced_items_may_differ_by_exactly_a_tenth(spark, source):
    assert [row["item_id"] for row in comparisons.balanced_items(spark, source, date="2000-03-08").collect()] == ["I1"]
