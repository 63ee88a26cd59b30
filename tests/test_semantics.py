"""Hand-built cases for behaviour a tidy rewrite would get wrong."""

import datetime
from decimal import Decimal

from ledgerline.plans import cohorts, comparisons, fulfilment, growth, outliers
from ledgerline.plans.bands import return_delay
from tests.builders import calendar, date_key, write_warehouse


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_weekday_ratios_repeat_once_per_pair_of_calendar_days(spark, scratch):
    days = calendar("2000-01-01", "2001-12-31")
    first_week = [d for d in days if d["d_year"] == 2000][10]["d_week_seq"]
    sales = [
        {"ws_sold_date_sk": d["d_date_sk"], "ws_item_sk": 1, "ws_order_number": i, "ws_ext_sales_price": money(10)}
        for i, d in enumerate(days)
        if d["d_week_seq"] in (first_week, first_week + 53)
    ]
    root = write_warehouse(spark, scratch, {"web_sales": sales, "date_dim": days})
    rows = growth.weekday_growth(spark, root).filter(f"d_week_seq1 = {first_week}").collect()
    assert len(rows) == 49
    assert all(r.sun_ratio == 1.0 for r in rows)


def _named_sale(channel: str, day: int, customer: int, n: int) -> tuple[str, dict]:
    if channel == "store":
        return "store_sales", {"ss_sold_date_sk": day, "ss_customer_sk": customer, "ss_item_sk": 1, "ss_ticket_number": n}
    prefix = "cs" if channel == "catalog" else "ws"
    return f"{channel}_sales", {f"{prefix}_sold_date_sk": day, f"{prefix}_bill_customer_sk": customer, f"{prefix}_item_sk": 1, f"{prefix}_order_number": n}


def test_shoppers_with_null_names_match_across_channels(spark, scratch):
    days = calendar("2001-06-01", "2001-06-01")
    rows = {"date_dim": days, "customer_dim": [{"c_customer_sk": 1, "c_customer_id": "X"}]}
    for n, channel in enumerate(("store", "catalog", "web")):
        table, row = _named_sale(channel, days[0]["d_date_sk"], 1, n)
        rows.setdefault(table, []).append(row)
    root = write_warehouse(spark, scratch, rows)
    month_seq = days[0]["d_month_seq"]
    assert cohorts.all_channel_shoppers(spark, root, month_seq=month_seq).first().cnt == 1
    assert cohorts.store_only_shoppers(spark, root, month_seq=month_seq).first().cnt == 0


def test_monthly_outlier_needs_both_observed_neighbours(spark, scratch):
    days = calendar("2000-01-01", "2000-12-31")
    first_of = {d["d_moy"]: d["d_date_sk"] for d in days if d["d_dom"] == 1}
    sales = [
        {"ss_sold_date_sk": first_of[m], "ss_item_sk": 1, "ss_store_sk": 1, "ss_ticket_number": m, "ss_sales_price": money(v)}
        for m, v in ((1, 10), (3, 100), (6, 10))
    ]
    root = write_warehouse(
        spark,
        scratch,
        {
            "store_sales": sales,
            "date_dim": days,
            "item": [{"i_item_sk": 1, "i_item_id": "I", "i_category": "C", "i_brand": "B", "i_rec_start_date": datetime.date(1990, 1, 1)}],
            "store": [{"s_store_sk": 1, "s_store_id": "S", "s_store_name": "n", "s_company_name": "c", "s_rec_start_date": datetime.date(1990, 1, 1)}],
        },
    )
    rows = outliers.store_monthly_outliers(spark, root, year=2000).collect()
    assert [(r.d_moy, r.psum, r.nsum) for r in rows] == [(3, money(10), money(10))]


def test_return_delay_band_edges(spark, scratch):
    days = calendar("2001-01-01", "2001-08-31")
    returned = date_key("2001-08-20")
    sales, returns = [], []
    for n, delay in enumerate((30, 31, 60, 61, 120, 121)):
        sales.append({"ss_sold_date_sk": returned - delay, "ss_item_sk": 1, "ss_ticket_number": n, "ss_customer_sk": 1, "ss_store_sk": 1})
        returns.append({"sr_returned_date_sk": returned, "sr_item_sk": 1, "sr_ticket_number": n, "sr_customer_sk": 1})
    root = write_warehouse(
        spark,
        scratch,
        {
            "store_sales": sales,
            "store_returns": returns,
            "date_dim": days,
            "store": [{"s_store_sk": 1, "s_store_id": "S", "s_store_name": "n", "s_rec_start_date": datetime.date(1990, 1, 1)}],
        },
    )
    r = return_delay(spark, root).first()
    assert (r.days_30, r.days_31_60, r.days_61_90, r.days_91_120, r.days_over_120) == (1, 2, 1, 1, 1)


def test_cumulative_web_sales_carry_across_days_without_sales(spark, scratch):
    days = calendar("2001-01-01", "2001-01-02")
    root = write_warehouse(
        spark,
        scratch,
        {
            "date_dim": days,
            "web_sales": [{"ws_sold_date_sk": days[0]["d_date_sk"], "ws_item_sk": 7, "ws_order_number": 1, "ws_sales_price": money(10)}],
            "store_sales": [{"ss_sold_date_sk": days[1]["d_date_sk"], "ss_item_sk": 7, "ss_ticket_number": 1, "ss_sales_price": money(5)}],
        },
    )
    rows = comparisons.web_overtakes_store(spark, root, month_seq=days[0]["d_month_seq"]).collect()
    assert [(r.d_date, r.web_sales, r.store_sales, r.web_cumulative, r.store_cumulative) for r in rows] == [
        (days[1]["d_date"], None, money(5), money(10), money(5))
    ]


def _segment_case(spark, folder, stores: int):
    days = calendar("2000-04-01", "2000-05-31")
    april, may = days[0]["d_date_sk"], days[40]["d_date_sk"]
    return write_warehouse(
        spark,
        folder,
        {
            "date_dim": days,
            "item": [{"i_item_sk": 1, "i_item_id": "I", "i_category": "Music", "i_class": "country", "i_rec_start_date": datetime.date(1990, 1, 1)}],
            "customer_dim": [{"c_customer_sk": 1, "c_customer_id": "C", "c_current_addr_sk": 1}],
            "customer_address": [{"ca_address_sk": 1, "ca_address_id": "A", "ca_county": "K", "ca_state": "TN"}],
            "store": [
                {"s_store_sk": s, "s_store_id": f"S{s}", "s_county": "K", "s_state": "TN", "s_rec_start_date": datetime.date(1990, 1, 1)}
                for s in range(1, stores + 1)
            ],
            "web_sales": [{"ws_sold_date_sk": april, "ws_item_sk": 1, "ws_order_number": 1, "ws_bill_customer_sk": 1}],
            "store_sales": [{"ss_sold_date_sk": may, "ss_item_sk": 2, "ss_ticket_number": 1, "ss_customer_sk": 1, "ss_store_sk": 1, "ss_ext_sales_price": money(135)}],
        },
    )


def test_spend_segment_truncates_and_counts_every_store_in_the_county(spark, scratch):
    one = cohorts.follow_on_segments(spark, _segment_case(spark, scratch + "/one", 1)).collect()
    two = cohorts.follow_on_segments(spark, _segment_case(spark, scratch + "/two", 2)).collect()
    assert [(r.segment, r.num_customers, r.segment_base) for r in one] == [(2, 1, 100)]
    assert [(r.segment, r.segment_base) for r in two] == [(5, 250)]


def test_identical_detail_lines_count_once(spark, scratch):
    days = calendar("2001-06-01", "2002-06-01")
    prev, curr = date_key("2001-06-01"), date_key("2002-06-01")
    item = {"i_item_sk": 1, "i_item_id": "I", "i_category": "Home", "i_brand_id": 1, "i_class_id": 1, "i_category_id": 1,
            "i_manufact_id": 1, "i_rec_start_date": datetime.date(1990, 1, 1)}
    line = {"ss_item_sk": 1, "ss_quantity": 10, "ss_ext_sales_price": money(100)}
    sales = [
        {**line, "ss_sold_date_sk": prev, "ss_ticket_number": 1},
        {**line, "ss_sold_date_sk": prev, "ss_ticket_number": 2},
        {**line, "ss_sold_date_sk": curr, "ss_ticket_number": 3, "ss_quantity": 5},
    ]
    root = write_warehouse(spark, scratch, {"date_dim": days, "item": [item], "store_sales": sales})
    rows = growth.declining_products(spark, root).collect()
    assert [(r.prev_yr_cnt, r.curr_yr_cnt) for r in rows] == [(10, 5)]


def test_a_null_warehouse_never_proves_a_split_order(spark, scratch):
    days = calendar("2000-05-01", "2000-05-10")
    ship = days[2]["d_date_sk"]

    def line(order, item, warehouse):
        return {"cs_order_number": order, "cs_item_sk": item, "cs_warehouse_sk": warehouse, "cs_ship_date_sk": ship,
                "cs_ext_ship_cost": money(1), "cs_net_profit": money(2)}

    sales = [line(1, 1, 1), line(1, 2, None), line(2, 1, 1), line(2, 2, 2)]
    root = write_warehouse(spark, scratch, {"date_dim": days, "catalog_sales": sales})
    r = fulfilment.multi_warehouse_orders(spark, root).first()
    assert (r.order_count, r.total_shipping_cost, r.total_net_profit) == (1, money(2), money(4))


def test_pairs_of_unknown_customers_count_nowhere(spark, scratch):
    days = calendar("2001-01-01", "2001-01-01")
    root = write_warehouse(
        spark,
        scratch,
        {"date_dim": days, "store_sales": [{"ss_sold_date_sk": days[0]["d_date_sk"], "ss_item_sk": 1, "ss_ticket_number": 1}]},
    )
    r = cohorts.channel_overlap(spark, root, month_seq=days[0]["d_month_seq"]).first()
    assert (r.store_only, r.catalog_only, r.store_and_catalog) == (0, 0, 0)


def test_growth_slices_of_one_business_id_combine_across_customer_rows(spark, scratch):
    # Made-up customers: two rows share the business id "X"; one bought in store, the other on the web.
    days = calendar("1998-06-01", "1999-06-01")
    y1, y2 = date_key("1998-06-01"), date_key("1999-06-01")
    customers = [
        {"c_customer_sk": 1, "c_customer_id": "X", "c_first_name": "Ann", "c_last_name": "Lee"},
        {"c_customer_sk": 2, "c_customer_id": "X", "c_first_name": "Bo", "c_last_name": "Kim"},
        {"c_customer_sk": 3, "c_customer_id": "X", "c_first_name": "Cy", "c_last_name": "Ng"},
    ]
    store = [
        {"ss_sold_date_sk": y1, "ss_customer_sk": 1, "ss_item_sk": 1, "ss_ticket_number": 1, "ss_ext_list_price": money(100), "ss_ext_discount_amt": money(0)},
        {"ss_sold_date_sk": y2, "ss_customer_sk": 1, "ss_item_sk": 1, "ss_ticket_number": 2, "ss_ext_list_price": money(110), "ss_ext_discount_amt": money(0)},
        {"ss_sold_date_sk": y2, "ss_customer_sk": 3, "ss_item_sk": 1, "ss_ticket_number": 3, "ss_ext_list_price": money(50), "ss_ext_discount_amt": money(0)},
    ]
    web = [
        {"ws_sold_date_sk": y1, "ws_bill_customer_sk": 2, "ws_item_sk": 1, "ws_order_number": 1, "ws_ext_list_price": money(100), "ws_ext_discount_amt": money(0)},
        {"ws_sold_date_sk": y2, "ws_bill_customer_sk": 2, "ws_item_sk": 1, "ws_order_number": 2, "ws_ext_list_price": money(300), "ws_ext_discount_amt": money(0)},
    ]
    root = write_warehouse(spark, scratch, {"date_dim": days, "customer_dim": customers, "store_sales": store, "web_sales": web})
    rows = growth.web_growth_leaders(spark, root, year=1998).collect()
    # Second-year store groups: Ann (110, growth 1.1) and Cy (50, growth 0.5); web growth 3 beats both.
    assert sorted((r.customer_id, r.customer_first_name) for r in rows) == [("X", "Ann"), ("X", "Cy")]


def test_catalog_sales_pair_with_every_returning_call_center(spark, scratch):
    from ledgerline.plans.ledgers import outlet_profit

    days = calendar("1999-08-23", "1999-09-30")
    day = days[3]["d_date_sk"]
    sales = [
        {"cs_sold_date_sk": day, "cs_call_center_sk": cc, "cs_item_sk": 1, "cs_order_number": cc, "cs_ext_sales_price": money(100), "cs_net_profit": money(10)}
        for cc in (1, 2)
    ]
    returns = [
        {"cr_returned_date_sk": day, "cr_call_center_sk": cc, "cr_item_sk": 1, "cr_order_number": 9 + cc, "cr_return_amount": money(5), "cr_net_loss": money(1)}
        for cc in (1, 2, 3)
    ]
    root = write_warehouse(spark, scratch, {"date_dim": days, "catalog_sales": sales, "catalog_returns": returns})
    got = {(r.channel, r.id): (r.sales, r.returns, r.profit) for r in outlet_profit(spark, root).collect()}
    # Each center's sales meet all three returning centers: sales tripled, all returns, profit 3*10 - 3*1.
    assert got[("catalog channel", 1)] == (money(300), money(15), money(27))
    assert got[("catalog channel", None)] == (money(600), money(30), money(54))
    assert got[(None, None)] == (money(600), money(30), money(54))
