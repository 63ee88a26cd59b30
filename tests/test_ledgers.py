"""The channel ledger and store loyalty on hand-built warehouses."""

from decimal import Decimal

from ledgerline.plans import comparisons, ledgers
from ledgerline.schema import CORE_TABLES
from tests.builders import calendar, date_key, write_warehouse

IN, OUT = date_key("1999-09-01"), date_key("1999-08-01")


def test_returns_count_by_their_own_date_and_take_the_site_of_their_sale(spark, scratch):
    money = Decimal
    rows = {
        "date_dim": calendar("1999-08-01", "1999-09-30"),
        "store": [{"s_store_sk": 1, "s_store_id": "S1"}],
        "web_site": [{"web_site_sk": 5, "web_site_id": "W1"}],
        "store_sales": [
            {"ss_sold_date_sk": day, "ss_store_sk": 1, "ss_item_sk": 1, "ss_ticket_number": day, "ss_ext_sales_price": money("10.00"), "ss_net_profit": money("2.00")}
            for day in (IN, OUT)
        ],
        "store_returns": [{"sr_returned_date_sk": IN, "sr_store_sk": 1, "sr_item_sk": 1, "sr_ticket_number": OUT, "sr_return_amt": money("3.00"), "sr_net_loss": money("1.00")}],
        "web_sales": [
            {"ws_sold_date_sk": OUT, "ws_web_site_sk": 5, "ws_item_sk": item, "ws_order_number": 1, "ws_ext_sales_price": money("9.00"), "ws_net_profit": money("9.00")}
            for item in (1, 2)
        ],
        "web_returns": [
            {"wr_returned_date_sk": day, "wr_item_sk": item, "wr_order_number": 1, "wr_return_amt": money("4.00"), "wr_net_loss": money("0.50")}
            for item, day in ((1, IN), (2, OUT))
        ],
    }
    source = write_warehouse(spark, scratch, rows, (*CORE_TABLES, "web_site", "catalog_page"))
    found = [tuple(row) for row in ledgers.channel_profit_ledger(spark, source).collect()]
    store, web = (money("10.00"), money("3.00"), money("1.00")), (money("0.00"), money("4.00"), money("-0.50"))
    assert sorted(found, key=str) == sorted(
        [
            ("store channel", "storeS1", *store), ("store channel", None, *store), ("web channel", "web_siteW1", *web), ("web channel", None, *web),
            (None, None, money("10.00"), money("7.00"), money("0.50")),
        ],
        key=str,
    )


def test_loyalty_counts_unreturned_lines_of_one_year(spark, scratch):
    day, later = date_key("1998-03-01"), date_key("1999-03-01")

    def line(prefix, customer, order, number, date, quantity, cost, price):
        values = {"sold_date_sk": date, "item_sk": 1, customer: 1, order: number, "quantity": quantity, "wholesale_cost": Decimal(cost), "sales_price": Decimal(price)}
        return {f"{prefix}_{name}": value for name, value in values.items()}

    rows = {
        "date_dim": calendar("1998-01-01", "1999-12-31"),
        "store_sales": [
            line("ss", "customer_sk", "ticket_number", number, date, quantity, "1.00", "2.00")
            for number, date, quantity in ((1, day, 10), (2, day, 7), (3, later, 5))
        ],
        "store_returns": [{"sr_item_sk": 1, "sr_ticket_number": 2}],
        "web_sales": [line("ws", "bill_customer_sk", "order_number", number, day, quantity, "3.00", "4.00") for number, quantity in ((1, 4), (2, 9))],
        "web_returns": [{"wr_item_sk": 1, "wr_order_number": 2}],
    }
    found = comparisons.store_loyalty(spark, write_warehouse(spark, scratch, rows), year=1998).collect()
    assert [tuple(row) for row in found] == [(1, 2.5, 10, Decimal("1.00"), Decimal("2.00"), 4, Decimal("3.00"), Decimal("4.00"))]
