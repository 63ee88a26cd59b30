"""A warehouse small enough to work out every analysis by hand: two stores, three items, two buyers."""

from __future__ import annotations

from decimal import Decimal

from ledgerline.schema import TABLE_DDL
from tests.builders import calendar, date_key, write_warehouse

MORNING, LATE_MORNING, EVENING = 30600, 31500, 72900  # 8:30, 8:45 and 20:15

DIMENSIONS = {
    "item": [
        {"i_item_sk": 1, "i_item_id": "I1", "i_item_desc": "tea", "i_product_name": "Tea", "i_current_price": Decimal(40), "i_brand_id": 1, "i_brand": "b1",
         "i_class_id": 1, "i_class": "hot", "i_category_id": 1, "i_category": "Drinks", "i_manufact_id": 1, "i_manufact": "m1", "i_manager_id": 1,
         "i_color": "red", "i_units": "Oz", "i_size": "small"},
        {"i_item_sk": 2, "i_item_id": "I2", "i_item_desc": "ice", "i_product_name": "Ice", "i_current_price": Decimal(60), "i_brand_id": 2, "i_brand": "b2",
         "i_class_id": 2, "i_class": "cold", "i_category_id": 1, "i_category": "Drinks", "i_manufact_id": 2, "i_manufact": "m2", "i_manager_id": 2,
         "i_color": "blue", "i_units": "Lb", "i_size": "large"},
        {"i_item_sk": 3, "i_item_id": "I3", "i_item_desc": "cocoa", "i_product_name": "Cocoa", "i_current_price": Decimal(90), "i_brand_id": 3, "i_brand": "b3",
         "i_class_id": 1, "i_class": "hot", "i_category_id": 1, "i_category": "Drinks", "i_manufact_id": 1, "i_manufact": "m1", "i_manager_id": 1,
         "i_color": "blue", "i_units": "Lb", "i_size": "large"},
    ],
    "store": [
        {"s_store_sk": 1, "s_store_id": "S1", "s_store_name": "North", "s_state": "TN", "s_county": "Adair", "s_city": "Dale", "s_zip": "11111",
         "s_gmt_offset": Decimal(-5), "s_number_employees": 250, "s_market_id": 8},
        {"s_store_sk": 2, "s_store_id": "S2", "s_store_name": "South", "s_state": "GA", "s_county": "Bibb", "s_city": "Hill", "s_zip": "22222",
         "s_gmt_offset": Decimal(-6), "s_number_employees": 100, "s_market_id": 8},
    ],
    "customer_dim": [
        {"c_customer_sk": 1, "c_customer_id": "C1", "c_first_name": "Ann", "c_last_name": "Ash", "c_current_addr_sk": 1, "c_current_cdemo_sk": 1,
         "c_current_hdemo_sk": 1, "c_birth_country": "FRANCE", "c_birth_month": 6, "c_birth_year": 1970, "c_preferred_cust_flag": "Y"},
        {"c_customer_sk": 2, "c_customer_id": "C2", "c_first_name": "Bob", "c_last_name": "Birch", "c_current_addr_sk": 2, "c_current_cdemo_sk": 2,
         "c_current_hdemo_sk": 2, "c_birth_country": "UNITED STATES", "c_birth_month": 3, "c_birth_year": 1980},
        {"c_customer_sk": 3, "c_customer_id": "C3", "c_current_addr_sk": 3, "c_preferred_cust_flag": "Y"},
    ],
    "customer_address": [
        {"ca_address_sk": 1, "ca_city": "Dale", "ca_county": "Adair", "ca_state": "TN", "ca_zip": "11111", "ca_country": "United States", "ca_gmt_offset": Decimal(-5)},
        {"ca_address_sk": 2, "ca_city": "Hill", "ca_county": "Bibb", "ca_state": "GA", "ca_zip": "22222", "ca_country": "United States", "ca_gmt_offset": Decimal(-6)},
        {"ca_address_sk": 3, "ca_zip": "11999"},
    ],
    "customer_demographics": [
        {"cd_demo_sk": 1, "cd_gender": "F", "cd_marital_status": "M", "cd_education_status": "College", "cd_purchase_estimate": 500, "cd_credit_rating": "Good",
         "cd_dep_count": 2, "cd_dep_employed_count": 1, "cd_dep_college_count": 0},
        {"cd_demo_sk": 2, "cd_gender": "M", "cd_marital_status": "S", "cd_education_status": "Primary", "cd_purchase_estimate": 1000, "cd_credit_rating": "Low",
         "cd_dep_count": 3, "cd_dep_employed_count": 0, "cd_dep_college_count": 1},
    ],
    "household_demographics": [
        {"hd_demo_sk": 1, "hd_income_band_sk": 1, "hd_buy_potential": "0-500", "hd_dep_count": 3, "hd_vehicle_count": 2},
        {"hd_demo_sk": 2, "hd_income_band_sk": 2, "hd_buy_potential": ">10000", "hd_dep_count": 1, "hd_vehicle_count": 0},
    ],
    "income_band": [
        {"ib_income_band_sk": 1, "ib_lower_bound": 0, "ib_upper_bound": 10000},
        {"ib_income_band_sk": 2, "ib_lower_bound": 60001, "ib_upper_bound": 70000},
    ],
    "time_dim": [
        {"t_time_sk": key, "t_time": key, "t_hour": key // 3600, "t_minute": key // 60 % 60, "t_meal_time": meal}
        for key, meal in ((MORNING, "breakfast"), (LATE_MORNING, "breakfast"), (EVENING, "dinner"))
    ],
    "promotion": [
        {"p_promo_sk": 1, "p_channel_dmail": "Y", "p_channel_email": "N", "p_channel_tv": "N", "p_channel_event": "N"},
        {"p_promo_sk": 2, "p_channel_dmail": "N", "p_channel_email": "Y", "p_channel_tv": "Y", "p_channel_event": "Y"},
    ],
    "web_page": [{"wp_web_page_sk": 1, "wp_char_count": 50}],
    "web_site": [{"web_site_sk": 1, "web_site_id": "W1", "web_name": "site", "web_company_name": "pri"}],
    "catalog_page": [{"cp_catalog_page_sk": 1, "cp_catalog_page_id": "P1"}],
    "call_center": [{"cc_call_center_sk": 1, "cc_call_center_id": "CC1", "cc_name": "centre", "cc_manager": "Cy", "cc_county": "Adair"}],
    "reason": [{"r_reason_sk": 1, "r_reason_desc": "Broken"}],
    "warehouse": [{"w_warehouse_sk": 1, "w_warehouse_name": "depot", "w_warehouse_sq_ft": 10, "w_state": "TN"}],
    "ship_mode": [{"sm_ship_mode_sk": 1, "sm_type": "AIR", "sm_carrier": "UPS"}],
}


def _amounts(prefix: str, quantity: int, cost: int, listed: int, price: int, coupon: int = 0, tax: int = 0) -> dict:
    paid = quantity * price - coupon
    values = {
        "wholesale_cost": cost, "list_price": listed, "sales_price": price, "ext_discount_amt": quantity * (listed - price),
        "ext_sales_price": quantity * price, "ext_wholesale_cost": quantity * cost, "ext_list_price": quantity * listed, "ext_tax": tax,
        "coupon_amt": coupon, "net_paid": paid, "net_paid_inc_tax": paid + tax, "net_profit": paid - quantity * cost,
    }
    return {f"{prefix}_quantity": quantity} | {f"{prefix}_{name}": Decimal(value) for name, value in values.items()}


def store_line(day: str, ticket: int, item: int, customer: int, amounts: tuple, store: int = 1, time: int = MORNING, promo: int | None = 1, address: int | None = None) -> dict:
    """A till line; demographics are the customer's own, as is the address unless given."""
    return {
        "ss_sold_date_sk": date_key(day), "ss_sold_time_sk": time, "ss_item_sk": item, "ss_customer_sk": customer, "ss_cdemo_sk": customer, "ss_hdemo_sk": customer,
        "ss_addr_sk": address or customer, "ss_store_sk": store, "ss_promo_sk": promo, "ss_ticket_number": ticket,
    } | _amounts("ss", *amounts)


def remote_line(prefix: str, day: str, order: int, item: int, customer: int, amounts: tuple, time: int = MORNING, promo: int | None = 1) -> dict:
    """A catalog (``cs``) or web (``ws``) line, sent ten days later to the customer who pays."""
    own = {f"{prefix}_{role}_{key}_sk": customer for role in ("bill", "ship") for key in ("customer", "cdemo", "hdemo", "addr")}
    outlet = {"cs_call_center_sk": 1, "cs_catalog_page_sk": 1} if prefix == "cs" else {"ws_web_site_sk": 1, "ws_web_page_sk": 1}
    return own | outlet | {
        f"{prefix}_sold_date_sk": date_key(day), f"{prefix}_sold_time_sk": time, f"{prefix}_ship_date_sk": date_key(day) + 10, f"{prefix}_item_sk": item,
        f"{prefix}_order_number": order, f"{prefix}_promo_sk": promo, f"{prefix}_warehouse_sk": 1, f"{prefix}_ship_mode_sk": 1,
    } | _amounts(prefix, *amounts)


def store_return(day: str, ticket: int, item: int, customer: int, quantity: int, amount: int, loss: int = 0) -> dict:
    return {
        "sr_returned_date_sk": date_key(day), "sr_item_sk": item, "sr_customer_sk": customer, "sr_cdemo_sk": customer, "sr_ticket_number": ticket, "sr_store_sk": 1,
        "sr_reason_sk": 1, "sr_return_quantity": quantity, "sr_return_amt": Decimal(amount), "sr_net_loss": Decimal(loss),
    }


def write_shop(spark, folder: str, facts: dict[str, list[dict]], years: tuple[int, int]) -> str:
    days = {"date_dim": calendar(f"{years[0]}-01-01", f"{years[1]}-12-31")}
    return write_warehouse(spark, folder, DIMENSIONS | days | facts, tables=tuple(TABLE_DDL))


AUTUMN = {
    "store_sales": [
        store_line("2000-11-06", 1, 1, 1, (2, 4, 12, 10, 1, 1)),
        store_line("2000-11-06", 2, 2, 2, (3, 5, 24, 20, 0, 3), time=EVENING, promo=2),
        store_line("2000-11-07", 3, 3, 1, (1, 10, 35, 30, 2, 1), store=2, time=LATE_MORNING),
        store_line("2001-11-05", 4, 1, 1, (4, 4, 16, 15, 0, 2), time=LATE_MORNING, promo=None, address=2),
    ],
    "web_sales": [
        remote_line("ws", "2000-11-06", 1, 1, 1, (1, 4, 12, 11), promo=None),
        remote_line("ws", "2001-11-05", 2, 1, 1, (2, 4, 25, 22), time=EVENING),
        remote_line("ws", "2000-11-07", 3, 2, 2, (1, 5, 30, 25), time=EVENING),
    ],
    "catalog_sales": [
        remote_line("cs", "2000-11-06", 1, 1, 1, (1, 4, 12, 9)),
        remote_line("cs", "2001-11-05", 2, 1, 1, (5, 4, 12, 10)),
        remote_line("cs", "2000-11-07", 3, 2, 2, (2, 5, 24, 21)) | {"cs_ship_customer_sk": None},
    ],
    "store_returns": [store_return("2000-11-20", 1, 1, 1, 2, 20, 2), store_return("2000-11-20", 2, 2, 2, 1, 20, 3)],
    "catalog_returns": [
        {"cr_returned_date_sk": date_key("2000-11-21"), "cr_item_sk": 1, "cr_order_number": 1, "cr_returning_customer_sk": 1, "cr_call_center_sk": 1,
         "cr_catalog_page_sk": 1, "cr_return_quantity": 1, "cr_return_amount": Decimal(9), "cr_net_loss": Decimal(4)},
    ],
    "web_returns": [
        {"wr_returned_date_sk": date_key("2000-11-22"), "wr_item_sk": 1, "wr_order_number": 1, "wr_refunded_cdemo_sk": 1, "wr_returning_cdemo_sk": 1, "wr_refunded_addr_sk": 1,
         "wr_reason_sk": 1, "wr_return_quantity": 1, "wr_return_amt": Decimal(11), "wr_refunded_cash": Decimal(11), "wr_fee": Decimal(2), "wr_net_loss": Decimal(1)},
    ],
    "inventory": [
        {"inv_date_sk": date_key(day), "inv_item_sk": item, "inv_warehouse_sk": 1, "inv_quantity_on_hand": stock}
        for day, item, stock in (("2000-11-09", 1, 200), ("2000-11-09", 2, 1), ("2000-11-09", 3, 300), ("2000-11-16", 3, 100))
    ],
}

CHEAP, FREE = (1, 1, 2, 2), (1, 1, 2, 0)


def split_order(prefix: str, order: int) -> list[dict]:
    """Tea and ice of one order, sent to Ann from two warehouses for 3 each."""
    return [
        remote_line(prefix, "2001-06-01", order, item, 1, FREE) | {f"{prefix}_warehouse_sk": item, f"{prefix}_ext_ship_cost": Decimal(3)}
        for item in (1, 2)
    ]


SPRING = {
    "store_sales": [store_line("2000-02-01", 1, 1, 1, CHEAP) for _ in range(5)]
    + [store_line("2000-03-02", 4, 2, 1, FREE) for _ in range(15)]
    + [
        store_line("2000-05-01", 2, 1, 1, (1, 1, 10, 10)),
        store_line("2000-08-01", 3, 1, 1, (1, 1, 10, 10)),
        store_line("2000-04-01", 5, 1, 1, (1, 1, 3, 2, 1, 1), address=2),
        store_line("2000-06-10", 6, 1, 2, (1, 1, 5, 5), store=2),
        store_line("2000-12-07", 7, 1, 2, (10, 1, 10, 0)),
        store_line("2001-12-07", 8, 1, 2, (20, 1, 10, 0)),
        store_line("2001-11-05", 20, 1, None, (10, 1, 0, 4000)),
        store_line("2001-11-05", 21, 2, None, (10, 1, 0, 4000)),
        store_line("2000-04-10", 30, 3, 1, (1, 1, 0, 0)),
        store_line("2000-04-10", 31, 3, 1, (3, 1, 0, 0)),
    ],
    "store_returns": [
        store_return("2001-12-01", 20, 1, None, 5, 20000),
        store_return("2001-12-01", 21, 2, None, 1, 30000),
        store_return("2000-05-10", 30, 3, 1, 1, 0, 1),
        store_return("2000-05-10", 31, 3, 1, 2, 0, 2),
    ],
    "web_sales": [
        remote_line("ws", "2000-02-03", 1, 1, 1, (1, 1, 12, 10)),
        remote_line("ws", "2000-05-03", 2, 1, 1, (1, 1, 12, 20)),
        remote_line("ws", "2000-08-03", 3, 1, 1, (1, 1, 12, 60)),
        *split_order("ws", 50),
        *split_order("ws", 51),
    ],
    "web_returns": [{"wr_item_sk": 1, "wr_order_number": 51}],
    "catalog_sales": [
        remote_line("cs", "2000-02-03", 1, 1, 1, (2, 1, 7, 7)),
        remote_line("cs", "2000-02-04", 2, 1, 2, (1, 1, 7, 7)),
        *[remote_line("cs", "2000-06-01", 2 + quantity, 3, 1, (quantity, 1, 0, 0)) for quantity in (1, 4, 7)],
        *split_order("cs", 50),
    ],
    "inventory": [
        {"inv_date_sk": date_key(day), "inv_item_sk": 1, "inv_warehouse_sk": 1, "inv_quantity_on_hand": stock}
        for day, stock in (("2000-01-06", 0), ("2000-01-13", 10), ("2000-02-03", 0), ("2000-02-10", 10))
    ],
}

# Ann was single when she bought tea in both years, and brought it back each time.
MARRIED_SINCE = {
    "customer_dim": [DIMENSIONS["customer_dim"][0] | {"c_first_sales_date_sk": date_key("2000-01-01"), "c_first_shipto_date_sk": date_key("2000-01-01")}],
    "store_sales": [store_line(day, ticket, 1, 1, (1, 4, 12, 10, 1)) | {"ss_cdemo_sk": 2} for ticket, day in enumerate(("2000-11-06", "2001-11-05"))],
    "store_returns": [store_return("2001-12-01", ticket, 1, 1, 1, 10) for ticket in (0, 1)],
    "catalog_sales": AUTUMN["catalog_sales"],
    "catalog_returns": [AUTUMN["catalog_returns"][0] | {"cr_refunded_cash": Decimal(1), "cr_reversed_charge": Decimal(2), "cr_store_credit": Decimal(2)}],
}
