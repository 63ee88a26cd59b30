"""Baskets: store tickets aggregated per ticket and attached to their customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.ordering import top
from ledgerline.sources import Warehouse

BASKET_COUNTIES = ("Ziebach County", "Fairfield County", "Walker County", "Williamson County", "Luce County", "Barrow County", "Daviess County", "Franklin Parish")


def _ticket_lines(wh: Warehouse, date_filter: Column, household_filter: Column, store_filter: Column) -> DataFrame:
    dates = wh["date_dim"].filter(date_filter).select("d_date_sk")
    households = wh["household_demographics"].filter(household_filter).select("hd_demo_sk")
    stores = wh["store"].filter(store_filter).select("s_store_sk", "s_city")
    return (
        wh["store_sales"]
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(households, F.col("ss_hdemo_sk") == F.col("hd_demo_sk"))
    )


def _dependants_per_vehicle(threshold: float) -> Column:
    vehicles, dependants = F.col("hd_vehicle_count"), F.col("hd_dep_count")
    return (vehicles > 0) & (F.when(vehicles > 0, dependants / vehicles) > threshold)


def _basket_sizes(
    spark: SparkSession, source, days: Column, potentials, ratio: float, counties, low: int, high: int, years
) -> DataFrame:
    wh = Warehouse(spark, source)
    lines = _ticket_lines(
        wh,
        days & F.col("d_year").isin(list(years)),
        F.col("hd_buy_potential").isin(list(potentials)) & _dependants_per_vehicle(ratio),
        F.col("s_county").isin(list(counties)),
    )
    tickets = lines.groupBy("ss_ticket_number", "ss_customer_sk").agg(F.count(F.lit(1)).alias("cnt")).filter(
        F.col("cnt").between(low, high)
    )
    customers = wh["customer_dim"].select("c_customer_sk", "c_last_name", "c_first_name", "c_salutation", "c_preferred_cust_flag")
    return tickets.join(customers, F.col("ss_customer_sk") == F.col("c_customer_sk")).select(
        "c_last_name", "c_first_name", "c_salutation", "c_preferred_cust_flag", "ss_ticket_number", "cnt"
    )


def large_baskets(
    spark: SparkSession, source, year: int = 1998, potentials=("1001-5000", "Unknown"), counties=BASKET_COUNTIES
) -> DataFrame:
    """Customers with tickets of 15-20 lines on days 1-3 or 25-28 over three years, from households with
    over 1.2 dependants per vehicle."""
    days = F.col("d_dom").between(1, 3) | F.col("d_dom").between(25, 28)
    out = _basket_sizes(spark, source, days, potentials, 1.2, counties, 15, 20, (year, year + 1, year + 2))
    return top(out, None, "c_last_name", "c_first_name", "c_salutation", "-c_preferred_cust_flag", "ss_ticket_number")


def small_baskets(
    spark: SparkSession,
    source,
    year: int = 1998,
    potentials=("501-1000", "0-500"),
    counties=("Franklin Parish", "Barrow County", "Ziebach County", "Williamson County"),
) -> DataFrame:
    """Customers with tickets of 1-5 lines on days 1-2 over three years, from households with over one
    dependant per vehicle."""
    out = _basket_sizes(spark, source, F.col("d_dom").between(1, 2), potentials, 1.0, counties, 1, 5, (year, year + 1, year + 2))
    return top(out, None, "-cnt", "c_last_name", "c_first_name", "c_salutation", "c_preferred_cust_flag", "ss_ticket_number")


def _travellers(wh: Warehouse, lines: DataFrame, sums: dict) -> DataFrame:
    """Per ticket: sums, with the city of the ticket's address, for customers whose current city differs."""
    bought = wh["customer_address"].select(F.col("ca_address_sk").alias("b_addr"), F.col("ca_city").alias("bought_city"))
    tickets = (
        lines.join(bought, F.col("ss_addr_sk") == F.col("b_addr"))
        .groupBy("ss_ticket_number", "ss_customer_sk", "ss_addr_sk", "bought_city")
        .agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    )
    current = wh["customer_address"].select("ca_address_sk", "ca_city")
    customers = wh["customer_dim"].select("c_customer_sk", "c_current_addr_sk", "c_last_name", "c_first_name")
    return (
        tickets.join(customers, F.col("ss_customer_sk") == F.col("c_customer_sk"))
        .join(current, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .filter(F.col("ca_city") != F.col("bought_city"))
    )


def weekend_travellers(
    spark: SparkSession,
    source,
    dependants: int = 6,
    vehicles: int = -1,
    year: int = 1998,
    cities=("Pleasant Valley", "Pleasant Hill", "Riverside", "Greenwood", "Pleasant Grove"),
) -> DataFrame:
    """Coupon and profit per weekend ticket over three years, where the ticket's address city is not the
    customer's current city."""
    wh = Warehouse(spark, source)
    lines = _ticket_lines(
        wh,
        F.col("d_dow").isin(6, 0) & F.col("d_year").isin(year, year + 1, year + 2),
        (F.col("hd_dep_count") == dependants) | (F.col("hd_vehicle_count") == vehicles),
        F.col("s_city").isin(list(cities)),
    )
    out = _travellers(wh, lines, {"amt": "ss_coupon_amt", "profit": "ss_net_profit"}).select(
        "c_last_name", "c_first_name", "ca_city", "bought_city", "ss_ticket_number", "amt", "profit"
    )
    return top(out, 100, "c_last_name", "c_first_name", "ca_city", "bought_city", "ss_ticket_number", "amt", "profit")


def month_start_travellers(
    spark: SparkSession, source, dependants: int = 8, vehicles: int = 0, year: int = 1998, cities=("Oakland", "Midway")
) -> DataFrame:
    """Revenue, list price and tax per ticket on days 1-2 over three years, where the ticket's address city is
    not the customer's current city."""
    wh = Warehouse(spark, source)
    lines = _ticket_lines(
        wh,
        F.col("d_dom").between(1, 2) & F.col("d_year").isin(year, year + 1, year + 2),
        (F.col("hd_dep_count") == dependants) | (F.col("hd_vehicle_count") == vehicles),
        F.col("s_city").isin(list(cities)),
    )
    sums = {"extended_price": "ss_ext_sales_price", "list_price": "ss_ext_list_price", "extended_tax": "ss_ext_tax"}
    out = _travellers(wh, lines, sums).select(
        "c_last_name", "c_first_name", "ca_city", "bought_city", "ss_ticket_number", "extended_price", "extended_tax", "list_price"
    )
    return top(out, 100, "c_last_name", "ss_ticket_number", "c_first_name", "ca_city", "bought_city")


def monday_tickets(
    spark: SparkSession, source, dependants: int = 1, vehicles_over: int = 0, year: int = 1998, employees=(200, 295)
) -> DataFrame:
    """Coupon and profit per Monday ticket over three years, in stores with 200-295 staff."""
    wh = Warehouse(spark, source)
    lines = _ticket_lines(
        wh,
        (F.col("d_dow") == 1) & F.col("d_year").isin(year, year + 1, year + 2),
        (F.col("hd_dep_count") == dependants) | (F.col("hd_vehicle_count") > vehicles_over),
        F.col("s_number_employees").between(*employees),
    )
    tickets = lines.groupBy("ss_ticket_number", "ss_customer_sk", "ss_addr_sk", "s_city").agg(
        F.sum("ss_coupon_amt").alias("amt"), F.sum("ss_net_profit").alias("profit")
    )
    customers = wh["customer_dim"].select("c_customer_sk", "c_last_name", "c_first_name")
    out = tickets.join(customers, F.col("ss_customer_sk") == F.col("c_customer_sk")).select(
        "c_last_name", "c_first_name", F.substring("s_city", 1, 30).alias("city"), "ss_ticket_number", "amt", "profit"
    )
    return top(out, 100, "c_last_name", "c_first_name", "city", "profit", "ss_ticket_number", "amt")
