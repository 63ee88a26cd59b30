"""Analyses over customer and household demographics, promotions and call centers.

These read the demographic dimensions (``customer_demographics``,
``household_demographics``, ``income_band``) and other outlet dimensions in
addition to the facts. Semi and anti joins against a fact always de-duplicate
the fact's keys first, so each task ships one row per distinct key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, STORE, WEB, Channel
from ledgerline.functions.columns import as_double
from ledgerline.functions.ordering import top
from ledgerline.plans.growth import AGGREGATES
from ledgerline.sources import Warehouse


def _any(conditions) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _promo_averages(
    wh: Warehouse, channel: Channel, cdemo_role: str, gender: str, marital: str, education: str, year: int
) -> DataFrame:
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk")
    demo = wh["customer_demographics"].filter(
        (F.col("cd_gender") == gender) & (F.col("cd_marital_status") == marital) & (F.col("cd_education_status") == education)
    ).select("cd_demo_sk")
    promos = wh["promotion"].filter((F.col("p_channel_email") == "N") | (F.col("p_channel_event") == "N")).select("p_promo_sk")
    items = wh["item"].select("i_item_sk", "i_item_id")
    return (
        wh[channel.sales_table]
        .join(dates, channel.sc("sold_date_sk") == F.col("d_date_sk"))
        .join(demo, channel.sc(cdemo_role) == F.col("cd_demo_sk"))
        .join(promos, channel.sc("promo_sk") == F.col("p_promo_sk"))
        .join(items, channel.sc("item_sk") == F.col("i_item_sk"))
    )


def _four_averages(channel: Channel) -> list[Column]:
    return [
        F.avg(channel.s("quantity")).cast("double").alias("agg1"),
        F.avg(channel.s("list_price")).cast("double").alias("agg2"),
        F.avg(channel.s("coupon_amt")).cast("double").alias("agg3"),
        F.avg(channel.s("sales_price")).cast("double").alias("agg4"),
    ]


def store_promo_averages(
    spark: SparkSession, source, gender: str = "M", marital: str = "U", education: str = "2 yr Degree", year: int = 2000
) -> DataFrame:
    """Mean quantity, list price, coupon and sale price per item id, for one demographic, where the
    promotion's email or event flag is N."""
    wh = Warehouse(spark, source)
    lines = _promo_averages(wh, STORE, "cdemo_sk", gender, marital, education, year)
    return top(lines.groupBy("i_item_id").agg(*_four_averages(STORE)), 100, "i_item_id")


def catalog_promo_averages(
    spark: SparkSession, source, gender: str = "M", marital: str = "M", education: str = "Primary", year: int = 2001
) -> DataFrame:
    """The store promotion averages for catalog lines, using the billed customer's demographic."""
    wh = Warehouse(spark, source)
    lines = _promo_averages(wh, CATALOG, "bill_cdemo_sk", gender, marital, education, year)
    return top(lines.groupBy("i_item_id").agg(*_four_averages(CATALOG)), 100, "i_item_id")


def state_item_averages(
    spark: SparkSession,
    source,
    gender: str = "F",
    marital: str = "S",
    education: str = "Primary",
    year: int = 1999,
    states=("OH", "LA", "GA", "AL", "SD", "SC"),
) -> DataFrame:
    """The four promotion averages by item id and store state, with subtotals and a state grouping flag."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk")
    demo = wh["customer_demographics"].filter(
        (F.col("cd_gender") == gender) & (F.col("cd_marital_status") == marital) & (F.col("cd_education_status") == education)
    ).select("cd_demo_sk")
    stores = wh["store"].filter(F.col("s_state").isin(list(states))).select("s_store_sk", "s_state")
    lines = (
        wh["store_sales"]
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(demo, F.col("ss_cdemo_sk") == F.col("cd_demo_sk"))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(wh["item"].select("i_item_sk", "i_item_id"), F.col("ss_item_sk") == F.col("i_item_sk"))
    )
    # Sums and counts at the finest grain, then the rollup over those few rows.
    measures = ["ss_quantity", "ss_list_price", "ss_coupon_amt", "ss_sales_price"]
    finest = lines.groupBy("i_item_id", "s_state").agg(
        *[F.sum(m).alias(f"s{i}") for i, m in enumerate(measures)], *[F.count(m).alias(f"n{i}") for i, m in enumerate(measures)]
    )
    rolled = finest.rollup("i_item_id", "s_state").agg(
        F.grouping("s_state").cast("int").alias("g_state"),
        *[(as_double(F.sum(f"s{i}")) / F.sum(f"n{i}")).alias(f"agg{i + 1}") for i in range(4)],
    )
    return top(rolled.select("i_item_id", "s_state", "g_state", "agg1", "agg2", "agg3", "agg4"), 100, "i_item_id", "s_state")


def catalog_geography_averages(
    spark: SparkSession,
    source,
    gender: str = "F",
    education: str = "Advanced Degree",
    birth_months=(11, 6, 7, 8, 10, 9),
    states=("AR", "MI", "TX", "KS", "MD", "WA", "WV"),
    year: int = 1999,
) -> DataFrame:
    """Seven catalog averages by item, country, state and county with subtotals, for one billed
    demographic, listed birth months and states."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk")
    cd1 = wh["customer_demographics"].filter((F.col("cd_gender") == gender) & (F.col("cd_education_status") == education)).select(
        F.col("cd_demo_sk").alias("cd1_sk"), F.col("cd_dep_count").alias("cd1_dep_count")
    )
    cd2 = wh["customer_demographics"].select(F.col("cd_demo_sk").alias("cd2_sk"))
    customers = wh["customer_dim"].filter(F.col("c_birth_month").isin(list(birth_months))).select(
        "c_customer_sk", "c_current_cdemo_sk", "c_current_addr_sk", "c_birth_year"
    )
    addresses = wh["customer_address"].filter(F.col("ca_state").isin(list(states))).select(
        "ca_address_sk", "ca_country", "ca_state", "ca_county"
    )
    lines = (
        wh["catalog_sales"]
        .join(dates, F.col("cs_sold_date_sk") == F.col("d_date_sk"))
        .join(cd1, F.col("cs_bill_cdemo_sk") == F.col("cd1_sk"))
        .join(customers, F.col("cs_bill_customer_sk") == F.col("c_customer_sk"))
        .join(cd2, F.col("c_current_cdemo_sk") == F.col("cd2_sk"))
        .join(addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .join(wh["item"].select("i_item_sk", "i_item_id"), F.col("cs_item_sk") == F.col("i_item_sk"))
    )
    measures = ["cs_quantity", "cs_list_price", "cs_coupon_amt", "cs_sales_price", "cs_net_profit", "c_birth_year", "cd1_dep_count"]
    keys = ["i_item_id", "ca_country", "ca_state", "ca_county"]
    finest = lines.groupBy(*keys).agg(
        *[F.sum(F.col(m).cast("decimal(12,2)")).alias(f"s{i}") for i, m in enumerate(measures)],
        *[F.count(m).alias(f"n{i}") for i, m in enumerate(measures)],
    )
    rolled = finest.rollup(*keys).agg(
        *[(F.sum(f"s{i}") / F.sum(f"n{i}")).cast("decimal(16,6)").alias(f"agg{i + 1}") for i in range(len(measures))]
    )
    return top(rolled, 100, "ca_country", "ca_state", "ca_county", "i_item_id")


# (marital status, education, low sale price) of the three demographic profiles, each 50 wide.
STORE_PROFILE_DEMOGRAPHICS = (("D", "Secondary", 100, 3), ("S", "College", 50, 1), ("W", "2 yr Degree", 150, 1))
# (states, low net profit, high net profit) of the three address profiles.
STORE_PROFILE_ADDRESSES = ((("GA", "NC", "ND"), 100, 200), (("OK", "WI", "VA"), 150, 300), (("NE", "UT", "MN"), 50, 250))


def _profiled_store_lines(wh: Warehouse, year: int, demographic_profiles, address_profiles, with_households: bool) -> DataFrame:
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk")
    lines = (
        wh["store_sales"]
        .join(wh["store"].select("s_store_sk"), F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(wh["customer_demographics"], F.col("ss_cdemo_sk") == F.col("cd_demo_sk"))
        .join(wh["customer_address"], F.col("ss_addr_sk") == F.col("ca_address_sk"))
    )
    if with_households:
        lines = lines.join(wh["household_demographics"], F.col("ss_hdemo_sk") == F.col("hd_demo_sk"))
    demo = []
    for profile in demographic_profiles:
        marital, education, low = profile[:3]
        cond = (F.col("cd_marital_status") == marital) & (F.col("cd_education_status") == education) & F.col(
            "ss_sales_price"
        ).between(F.lit(low), F.lit(low + 50))
        if with_households:
            cond = cond & (F.col("hd_dep_count") == profile[3])
        demo.append(cond)
    addr = [
        (F.col("ca_country") == "United States") & F.col("ca_state").isin(list(states)) & F.col("ss_net_profit").between(lo, hi)
        for states, lo, hi in address_profiles
    ]
    return lines.filter(_any(demo) & _any(addr))


def profile_sales_averages(
    spark: SparkSession, source, year: int = 2001, demographics=STORE_PROFILE_DEMOGRAPHICS, addresses=STORE_PROFILE_ADDRESSES
) -> DataFrame:
    """Mean quantity, revenue and wholesale cost and total wholesale cost of a year's store sales matching
    one of three demographic/price profiles and one of three state/profit profiles; one row."""
    wh = Warehouse(spark, source)
    lines = _profiled_store_lines(wh, year, demographics, addresses, with_households=True)
    return lines.agg(
        F.avg("ss_quantity").cast("double").alias("avg_quantity"),
        F.avg("ss_ext_sales_price").cast("double").alias("avg_ext_sales_price"),
        F.avg("ss_ext_wholesale_cost").cast("double").alias("avg_ext_wholesale_cost"),
        F.sum("ss_ext_wholesale_cost").alias("sum_ext_wholesale_cost"),
    )


QUANTITY_PROFILE_DEMOGRAPHICS = (("S", "2 yr Degree", 100), ("U", "Primary", 50), ("D", "Unknown", 150))
QUANTITY_PROFILE_ADDRESSES = ((("AL", "WI", "ND"), 0, 2000), (("MD", "IN", "KY"), 150, 3000), (("TX", "ID", "IL"), 50, 25000))


def profile_quantity(
    spark: SparkSession, source, year: int = 1999, demographics=QUANTITY_PROFILE_DEMOGRAPHICS, addresses=QUANTITY_PROFILE_ADDRESSES
) -> DataFrame:
    """Total store quantity matching one of three demographic/price profiles and one of three
    state/profit profiles; one row."""
    wh = Warehouse(spark, source)
    lines = _profiled_store_lines(wh, year, demographics, addresses, with_households=False)
    return lines.agg(F.sum("ss_quantity").alias("total_quantity"))


WEB_RETURN_DEMOGRAPHICS = (("S", "Primary", 100), ("D", "4 yr Degree", 50), ("M", "Advanced Degree", 150))
WEB_RETURN_ADDRESSES = ((("SD", "NE", "OH"), 100, 200), (("MO", "FL", "NC"), 150, 300), (("LA", "KS", "GA"), 50, 250))


def web_return_reasons(
    spark: SparkSession, source, year: int = 2002, demographics=WEB_RETURN_DEMOGRAPHICS, addresses=WEB_RETURN_ADDRESSES
) -> DataFrame:
    """Mean quantity, refund and fee per web return reason, where the refunded and returning parties share
    marital status and education, under OR profiles."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk")
    cd1 = wh["customer_demographics"].select(
        F.col("cd_demo_sk").alias("cd1_sk"), F.col("cd_marital_status").alias("m1"), F.col("cd_education_status").alias("e1")
    )
    cd2 = wh["customer_demographics"].select(
        F.col("cd_demo_sk").alias("cd2_sk"), F.col("cd_marital_status").alias("m2"), F.col("cd_education_status").alias("e2")
    )
    lines = (
        wh["web_sales"]
        .join(wh["web_page"].select("wp_web_page_sk"), F.col("ws_web_page_sk") == F.col("wp_web_page_sk"))
        .join(dates, F.col("ws_sold_date_sk") == F.col("d_date_sk"))
        .join(wh["web_returns"], (F.col("ws_item_sk") == F.col("wr_item_sk")) & (F.col("ws_order_number") == F.col("wr_order_number")))
        .join(cd1, F.col("wr_refunded_cdemo_sk") == F.col("cd1_sk"))
        .join(cd2, F.col("wr_returning_cdemo_sk") == F.col("cd2_sk"))
        .join(wh["customer_address"], F.col("wr_refunded_addr_sk") == F.col("ca_address_sk"))
        .join(wh["reason"], F.col("wr_reason_sk") == F.col("r_reason_sk"))
    )
    demo = [
        (F.col("m1") == m) & (F.col("m1") == F.col("m2")) & (F.col("e1") == e) & (F.col("e1") == F.col("e2"))
        & F.col("ws_sales_price").between(F.lit(lo), F.lit(lo + 50))
        for m, e, lo in demographics
    ]
    addr = [
        (F.col("ca_country") == "United States") & F.col("ca_state").isin(list(states)) & F.col("ws_net_profit").between(lo, hi)
        for states, lo, hi in addresses
    ]
    out = lines.filter(_any(demo) & _any(addr)).groupBy("r_reason_desc").agg(
        F.avg("ws_quantity").cast("double").alias("avg_quantity"),
        F.avg("wr_refunded_cash").cast("double").alias("avg_refunded_cash"),
        F.avg("wr_fee").cast("double").alias("avg_fee"),
    )
    out = out.select(F.substring("r_reason_desc", 1, 20).alias("reason"), "avg_quantity", "avg_refunded_cash", "avg_fee")
    return top(out, 100, *out.columns)


def _buyers(wh: Warehouse, channels_roles, dates: DataFrame) -> DataFrame:
    """Distinct customer keys of lines of the given (channel, customer role) pairs dated in ``dates``."""
    frames = [
        wh[c.sales_table].select(c.sc("sold_date_sk").alias("sold"), c.sc(role).alias("buyer"))
        for c, role in channels_roles
    ]
    lines = reduce(lambda a, b: a.unionByName(b), frames)
    return lines.join(dates, F.col("sold") == F.col("d_date_sk")).select("buyer").filter(F.col("buyer").isNotNull()).distinct()


DEMOGRAPHIC_ATTRIBUTES = [
    "cd_gender",
    "cd_marital_status",
    "cd_education_status",
    "cd_purchase_estimate",
    "cd_credit_rating",
    "cd_dep_count",
    "cd_dep_employed_count",
    "cd_dep_college_count",
]


def _profiled_customers(wh: Warehouse, address_filter: Column) -> DataFrame:
    return (
        wh["customer_dim"].select("c_customer_sk", "c_current_addr_sk", "c_current_cdemo_sk")
        .join(wh["customer_address"].filter(address_filter), F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .join(wh["customer_demographics"], F.col("cd_demo_sk") == F.col("c_current_cdemo_sk"))
    )


def _counted_profile(customers: DataFrame, attributes: list[str]) -> DataFrame:
    """Customers per attribute combination: the first three attributes, then the count, then each further
    attribute followed by the count again (cnt1, cnt2, ...)."""
    grouped = customers.groupBy(*attributes).agg(F.count(F.lit(1)).alias("cnt"))
    cols = [*attributes[:3], F.col("cnt").alias("cnt1")]
    for j, attribute in enumerate(attributes[3:], start=2):
        cols += [attribute, F.col("cnt").alias(f"cnt{j}")]
    return top(grouped.select(*cols), 100, *attributes)


def county_shopper_profile(
    spark: SparkSession,
    source,
    counties=("Hickory County", "Crook County", "Uinta County", "Fillmore County", "Burt County"),
    year: int = 2002,
    month: int = 2,
) -> DataFrame:
    """Customer counts by eight demographic attributes, for residents of listed counties who bought in store
    and also by web (billed) or catalog (shipped to) in four months."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & F.col("d_moy").between(month, month + 3)).select("d_date_sk")
    store_buyers = _buyers(wh, [(STORE, "customer_sk")], dates)
    other_buyers = _buyers(wh, [(WEB, "bill_customer_sk"), (CATALOG, "ship_customer_sk")], dates)
    customers = (
        _profiled_customers(wh, F.col("ca_county").isin(list(counties)))
        .join(store_buyers, F.col("c_customer_sk") == F.col("buyer"), "left_semi")
        .join(other_buyers, F.col("c_customer_sk") == F.col("buyer"), "left_semi")
    )
    return _counted_profile(customers, DEMOGRAPHIC_ATTRIBUTES)


def store_only_profile(
    spark: SparkSession, source, states=("PA", "WA", "LA"), year: int = 2000, month: int = 4
) -> DataFrame:
    """Customer counts by five demographic attributes, for residents of listed states who bought in store
    but neither by web (billed) nor by catalog (shipped to) in three months."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & F.col("d_moy").between(month, month + 2)).select("d_date_sk")
    customers = (
        _profiled_customers(wh, F.col("ca_state").isin(list(states)))
        .join(_buyers(wh, [(STORE, "customer_sk")], dates), F.col("c_customer_sk") == F.col("buyer"), "left_semi")
        .join(_buyers(wh, [(WEB, "bill_customer_sk")], dates), F.col("c_customer_sk") == F.col("buyer"), "left_anti")
        .join(_buyers(wh, [(CATALOG, "ship_customer_sk")], dates), F.col("c_customer_sk") == F.col("buyer"), "left_anti")
    )
    return _counted_profile(customers, DEMOGRAPHIC_ATTRIBUTES[:5])


def state_shopper_profile(
    spark: SparkSession, source, year: int = 2002, aggregates=("stddev_samp", "max", "min")
) -> DataFrame:
    """Counts and three aggregates of each dependant count by state and demographic, for customers who bought
    in store and also by web (billed) or catalog (shipped to) in the first three quarters."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_qoy") < 4)).select("d_date_sk")
    customers = (
        _profiled_customers(wh, F.lit(True))
        .join(_buyers(wh, [(STORE, "customer_sk")], dates), F.col("c_customer_sk") == F.col("buyer"), "left_semi")
        .join(
            _buyers(wh, [(WEB, "bill_customer_sk"), (CATALOG, "ship_customer_sk")], dates),
            F.col("c_customer_sk") == F.col("buyer"),
            "left_semi",
        )
    )
    keys = ["ca_state", "cd_gender", "cd_marital_status", "cd_dep_count", "cd_dep_employed_count", "cd_dep_college_count"]
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for column in ("cd_dep_count", "cd_dep_employed_count", "cd_dep_college_count"):
        for i, name in enumerate(aggregates, start=1):
            aggs.append(AGGREGATES[name](column).cast("double").alias(f"{column}_agg{i}"))
    out = customers.groupBy(*keys).agg(*aggs)
    return top(out, 100, *keys)


def call_center_losses(
    spark: SparkSession,
    source,
    year: int = 2000,
    month: int = 11,
    profiles=(("M", "Unknown"), ("W", "Advanced Degree")),
    buy_potential_prefix: str = "1001-5000",
    gmt_offset: float = -6,
) -> DataFrame:
    """One month's catalog return loss per call center and demographic profile."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month)).select("d_date_sk")
    demo = wh["customer_demographics"].filter(
        _any([(F.col("cd_marital_status") == m) & (F.col("cd_education_status") == e) for m, e in profiles])
    )
    households = wh["household_demographics"].filter(F.col("hd_buy_potential").startswith(buy_potential_prefix))
    zone = wh["customer_address"].filter(F.col("ca_gmt_offset") == F.lit(gmt_offset)).select("ca_address_sk")
    lines = (
        wh["catalog_returns"]
        .join(dates, F.col("cr_returned_date_sk") == F.col("d_date_sk"))
        .join(wh["call_center"], F.col("cr_call_center_sk") == F.col("cc_call_center_sk"))
        .join(wh["customer_dim"], F.col("cr_returning_customer_sk") == F.col("c_customer_sk"))
        .join(demo, F.col("cd_demo_sk") == F.col("c_current_cdemo_sk"))
        .join(households, F.col("hd_demo_sk") == F.col("c_current_hdemo_sk"))
        .join(zone, F.col("ca_address_sk") == F.col("c_current_addr_sk"))
    )
    out = lines.groupBy("cc_call_center_id", "cc_name", "cc_manager", "cd_marital_status", "cd_education_status").agg(
        F.sum("cr_net_loss").alias("returns_loss")
    )
    out = out.select(
        F.col("cc_call_center_id").alias("call_center"), F.col("cc_name").alias("call_center_name"),
        F.col("cc_manager").alias("manager"), "returns_loss",
    )
    return top(out, None, "-returns_loss", "call_center", "call_center_name", "manager")


def income_band_customers(spark: SparkSession, source, city: str = "Kingston", income: int = 44728) -> DataFrame:
    """Names of one city's customers in an income range 50,000 wide whose demographic key appears on a
    store return; one row per matching return."""
    wh = Warehouse(spark, source)
    bands = wh["income_band"].filter((F.col("ib_lower_bound") >= income) & (F.col("ib_upper_bound") <= income + 50000))
    households = wh["household_demographics"].join(bands, F.col("hd_income_band_sk") == F.col("ib_income_band_sk")).select("hd_demo_sk")
    customers = (
        wh["customer_dim"]
        .join(wh["customer_address"].filter(F.col("ca_city") == city), F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .join(households, F.col("c_current_hdemo_sk") == F.col("hd_demo_sk"))
        .join(wh["customer_demographics"].select("cd_demo_sk"), F.col("c_current_cdemo_sk") == F.col("cd_demo_sk"))
    )
    lines = customers.join(wh["store_returns"].select("sr_cdemo_sk"), F.col("sr_cdemo_sk") == F.col("cd_demo_sk"))
    out = lines.select(
        F.col("c_customer_id").alias("customer_id"),
        F.concat(F.coalesce("c_last_name", F.lit("")), F.lit(", "), F.coalesce("c_first_name", F.lit(""))).alias("customername"),
    )
    return top(out, 100, "customer_id", "customername")
