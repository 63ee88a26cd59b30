"""Equal growth and values exactly at a share of a mean never count as more, whatever their binary fractions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import bands, cohorts, growth, outliers, rankings
from ledgerline.sources import Warehouse
from tests.builders import calendar, date_key, write_warehouse

#: Customers 1 and 2 have equal growth in all channels; the web and catalog amounts of customer 3 grow by a cent more.
GROWTH = {1: (("0.10", "0.30"), ("0.30", "0.90")), 2: (("0.30", "0.90"), ("0.10", "0.30")), 3: (("0.30", "0.91"), ("0.10", "0.30"))}


@pytest.fixture(scope="module")
def growing(spark, tmp_path_factory):
    """Each amount is one line of a year and a quarter, beside a line of zero that gives the pair a deviation."""
    sales = {"ss": [], "cs": [], "ws": []}
    for customer, (leading, store) in GROWTH.items():
        for prefix, amounts in (("ss", store), ("cs", leading), ("ws", leading)):
            buyer = f"{prefix}_{'' if prefix == 'ss' else 'bill_'}"
            third = str(Decimal(amounts[1]) * Decimal(amounts[1]) / Decimal(amounts[0]))[:6]
            days = [("2000-02-01", amounts[0]), ("2000-05-01", amounts[1]), ("2000-08-01", third), ("2003-02-01", amounts[0]), ("2004-02-01", amounts[1])]
            for day, amount in days:
                for value in (Decimal(amount), Decimal(0)):
                    line = {f"{prefix}_{name}": value for name in ("ext_list_price", "ext_sales_price", "net_paid")}
                    line |= {f"{prefix}_{name}": Decimal(0) for name in ("ext_discount_amt", "ext_wholesale_cost")}
                    sales[prefix].append(line | {f"{prefix}_sold_date_sk": date_key(day), f"{buyer}customer_sk": customer, f"{buyer}addr_sk": customer})
    rows = {
        "date_dim": calendar("2000-01-01", "2000-12-31") + calendar("2003-01-01", "2004-12-31"),
        "store_sales": sales["ss"], "catalog_sales": sales["cs"], "web_sales": sales["ws"],
        "customer_dim": [{"c_customer_sk": n, "c_customer_id": f"C{n}"} for n in GROWTH],
        "customer_address": [{"ca_address_sk": n, "ca_county": f"County {n}"} for n in GROWTH],
    }
    return write_warehouse(spark, str(tmp_path_factory.mktemp("growth")), rows)


def test_equal_growth_leads_nowhere(spark, growing):
    jobs = [(growth.web_growth_leaders, {})] + [(growth.web_payment_growth, {"aggregate": name}) for name in ("sum", "avg", "max", "stddev_samp")]
    for job, parameters in jobs:
        assert [row["customer_id"] for row in job(spark, growing, year=2003, **parameters).collect()] == ["C3"]
    assert [row["ca_county"] for row in growth.county_web_growth(spark, growing, year=2000).collect()] == ["County 3"]


def test_catalog_growth_must_beat_both_channels(spark, growing):
    assert growth.catalog_growth_leaders(spark, growing, year=2003).count() == 0  # the web grows as the catalog does
    wh = Warehouse(spark, growing)
    slower = {name: F.when(F.col(name) == Decimal("0.91"), Decimal("0.90")).otherwise(F.col(name)) for name in ("ws_ext_list_price", "ws_ext_sales_price")}
    found = growth.catalog_growth_leaders(spark, wh.with_tables(web_sales=wh["web_sales"].withColumns(slower)), year=2003)
    assert [row["customer_id"] for row in found.collect()] == ["C3"]


def spend(spark, folder, other):
    """One buyer's returned purchases: 0.07 for an item of the wanted colour and ``other`` for another item."""
    money = {1: Decimal("0.07"), 2: Decimal(other)}
    return write_warehouse(
        spark, folder,
        {
            "store_sales": [{"ss_item_sk": n, "ss_ticket_number": n, "ss_store_sk": 1, "ss_customer_sk": 1, "ss_net_paid_inc_tax": paid} for n, paid in money.items()],
            "store_returns": [{"sr_item_sk": n, "sr_ticket_number": n} for n in money],
            "item": [{"i_item_sk": 1, "i_color": "dim"}, {"i_item_sk": 2, "i_color": "red"}],
            "store": [{"s_store_sk": 1, "s_store_name": "S", "s_market_id": 8, "s_zip": "1"}],
            "customer_dim": [{"c_customer_sk": 1, "c_last_name": "L", "c_first_name": "F", "c_current_addr_sk": 1, "c_birth_country": "PERU"}],
            "customer_address": [{"ca_address_sk": 1, "ca_zip": "1", "ca_country": "Chile"}],
        },
    )


@pytest.mark.parametrize("baseline", range(10, 400, 30))
def test_ranked_items_exceed_nine_tenths_of_the_baseline(spark, scratch, baseline):
    base = Decimal(baseline) / 100
    profits = {1: base, 2: base * 9 / 10, 3: base * 9 / 10 + Decimal("0.01")}
    source = write_warehouse(
        spark, scratch,
        {
            "store_sales": [{"ss_item_sk": n, "ss_store_sk": 201, "ss_net_profit": profit, "ss_cdemo_sk": None if n == 1 else 5} for n, profit in profits.items()],
            "item": [{"i_item_sk": n, "i_product_name": f"P{n}"} for n in profits],
        },
        tables=("store_sales", "item"),
    )
    names = {row["best_performing"] for row in rankings.best_and_worst_items(spark, source).collect()}
    assert names == {"P1", "P3"}


def test_a_line_is_in_one_quantity_band(spark, scratch):
    lines = [{"ss_quantity": quantity, "ss_list_price": Decimal(quantity), "ss_wholesale_cost": Decimal(0)} for quantity in range(0, 32)]
    source = write_warehouse(spark, scratch, {"store_sales": lines}, tables=("store_sales",))
    row = bands.list_price_bands(spark, source, bounds=((0, 0, 0),) * 6).first()
    assert [row[f"B{k}_CNT"] for k in range(1, 7)] == [6, 5, 5, 5, 5, 5]


def test_empty_lists_admit_everything(spark, data_root):
    for job in (outliers.manufacturer_outliers, outliers.manager_outliers, cohorts.preferred_zip_profit):
        assert job(spark, f"{data_root}/sf0.1").count() > 0


def test_catalog_months_stray_by_more_than_a_tenth(spark, scratch):
    months = {"1999-12-15": "1.00", "2000-01-15": "2.21", "2000-04-15": "1.79", "2000-06-15": "2.00", "2001-01-15": "3.00"}
    lines = [{"cs_sold_date_sk": date_key(day), "cs_item_sk": 1, "cs_call_center_sk": 1, "cs_sales_price": Decimal(price)} for day, price in months.items()]
    source = write_warehouse(
        spark, scratch,
        {
            "catalog_sales": lines, "date_dim": calendar("1999-12-01", "2001-01-31"), "item": [{"i_item_sk": 1, "i_category": "Cat", "i_brand": "b"}],
            "call_center": [{"cc_call_center_sk": 1, "cc_name": "North"}],
        },
        tables=("catalog_sales", "date_dim", "item", "call_center"),
    )
    rows = outliers.catalog_monthly_outliers(spark, source, year=2000).collect()
    assert sorted((row["sum_sales"], row["psum"], row["nsum"]) for row in rows) == [
        tuple(map(Decimal, prices)) for prices in (("1.79", "2.21", "2.00"), ("2.21", "1.00", "1.79"))
    ]
