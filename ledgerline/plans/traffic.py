"""Traffic by time of day, and promotion and stock reports that need outlet dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import safe_ratio
from ledgerline.functions.ordering import top
from ledgerline.plans.bands import _time_of_day
from ledgerline.sources import Warehouse

# (dependant count, extra vehicles allowed) of the three household profiles of the half-hour report.
HALF_HOUR_HOUSEHOLDS = ((0, 2), (3, 2), (4, 2))


def half_hour_traffic(
    spark: SparkSession, source, store_name: str = "ese", households=HALF_HOUR_HOUSEHOLDS
) -> DataFrame:
    """Store line counts in the eight half-hours from 08:30 to 12:30, for one store name and three household
    profiles; one row, from a single scan."""
    wh = Warehouse(spark, source)
    profile = reduce(
        lambda a, b: a | b,
        [(F.col("hd_dep_count") == d) & (F.col("hd_vehicle_count") <= d + v) for d, v in households],
    )
    times = _time_of_day(wh, spark).filter(F.col("t_hour").between(8, 12)).select("t_time_sk", "t_hour", "t_minute")
    lines = (
        wh["store_sales"].select("ss_sold_time_sk", "ss_hdemo_sk", "ss_store_sk")
        .join(wh["household_demographics"].filter(profile).select("hd_demo_sk"), F.col("ss_hdemo_sk") == F.col("hd_demo_sk"))
        .join(times, F.col("ss_sold_time_sk") == F.col("t_time_sk"))
        .join(wh["store"].filter(F.col("s_store_name") == store_name).select("s_store_sk"), F.col("ss_store_sk") == F.col("s_store_sk"))
    )
    names = ["h8_30_to_9", "h9_to_9_30", "h9_30_to_10", "h10_to_10_30", "h10_30_to_11", "h11_to_11_30", "h11_30_to_12", "h12_to_12_30"]
    counts = []
    for k, name in enumerate(names):
        hour, second_half = 8 + (k + 1) // 2, (k % 2 == 0)
        minute = F.col("t_minute") >= 30 if second_half else F.col("t_minute") < 30
        counts.append(F.count(F.when((F.col("t_hour") == hour) & minute, 1)).alias(name))
    return lines.agg(*counts)


def half_hour_count(spark: SparkSession, source, hour: int = 15, dependants: int = 2, store_name: str = "ese") -> DataFrame:
    """Store line count in the second half of one hour, for one store name and dependant count."""
    wh = Warehouse(spark, source)
    times = _time_of_day(wh, spark).filter((F.col("t_hour") == hour) & (F.col("t_minute") >= 30)).select("t_time_sk")
    lines = (
        wh["store_sales"].select("ss_sold_time_sk", "ss_hdemo_sk", "ss_store_sk")
        .join(times, F.col("ss_sold_time_sk") == F.col("t_time_sk"))
        .join(wh["household_demographics"].filter(F.col("hd_dep_count") == dependants).select("hd_demo_sk"), F.col("ss_hdemo_sk") == F.col("hd_demo_sk"))
        .join(wh["store"].filter(F.col("s_store_name") == store_name).select("s_store_sk"), F.col("ss_store_sk") == F.col("s_store_sk"))
    )
    return lines.agg(F.count(F.lit(1)).alias("cnt"))


def morning_evening_ratio(
    spark: SparkSession, source, am_hour: int = 6, pm_hour: int = 20, dependants: int = 8, chars=(5000, 5200)
) -> DataFrame:
    """Ratio of web line counts in two 2-hour windows, on pages of 5,000-5,200 characters (NULL without evening lines)."""
    wh = Warehouse(spark, source)
    times = _time_of_day(wh, spark).select("t_time_sk", "t_hour")
    lines = (
        wh["web_sales"].select("ws_sold_time_sk", "ws_ship_hdemo_sk", "ws_web_page_sk")
        .join(wh["household_demographics"].filter(F.col("hd_dep_count") == dependants).select("hd_demo_sk"), F.col("ws_ship_hdemo_sk") == F.col("hd_demo_sk"))
        .join(times, F.col("ws_sold_time_sk") == F.col("t_time_sk"))
        .join(wh["web_page"].filter(F.col("wp_char_count").between(*chars)).select("wp_web_page_sk"), F.col("ws_web_page_sk") == F.col("wp_web_page_sk"))
    )
    counts = lines.agg(
        F.count(F.when(F.col("t_hour").between(am_hour, am_hour + 1), 1)).alias("amc"),
        F.count(F.when(F.col("t_hour").between(pm_hour, pm_hour + 1), 1)).alias("pmc"),
    )
    return counts.select(safe_ratio("amc", "pmc").alias("am_pm_ratio"))


def promotion_share(
    spark: SparkSession, source, category: str = "Sports", year: int = 1998, month: int = 11, gmt_offset: float = -6
) -> DataFrame:
    """Store revenue under mail, email or TV promotion, total revenue and their percentage, for one category,
    month and time zone; one scan with a conditional sum."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month)).select("d_date_sk")
    promoted = wh["promotion"].filter(
        (F.col("p_channel_dmail") == "Y") | (F.col("p_channel_email") == "Y") | (F.col("p_channel_tv") == "Y")
    ).select(F.col("p_promo_sk").alias("promoted_sk"))
    all_promos = wh["promotion"].select("p_promo_sk")
    zone_stores = wh["store"].filter(F.col("s_gmt_offset") == F.lit(gmt_offset)).select("s_store_sk")
    zone_addresses = wh["customer_address"].filter(F.col("ca_gmt_offset") == F.lit(gmt_offset)).select("ca_address_sk")
    lines = (
        wh["store_sales"]
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(zone_stores, F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(all_promos, F.col("ss_promo_sk") == F.col("p_promo_sk"))
        .join(wh["customer_dim"].select("c_customer_sk", "c_current_addr_sk"), F.col("ss_customer_sk") == F.col("c_customer_sk"))
        .join(zone_addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .join(wh["item"].filter(F.col("i_category") == category).select("i_item_sk"), F.col("ss_item_sk") == F.col("i_item_sk"))
        .join(promoted, F.col("ss_promo_sk") == F.col("promoted_sk"), "left")
    )
    sums = lines.agg(
        F.sum(F.when(F.col("promoted_sk").isNotNull(), F.col("ss_ext_sales_price"))).alias("promotions"),
        F.sum("ss_ext_sales_price").alias("total"),
    )
    return sums.select("promotions", "total", (safe_ratio("promotions", "total") * 100).alias("promotion_percent"))


def stock_shortfalls(
    spark: SparkSession, source, year: int = 2001, buy_potential: str = "1001-5000", marital: str = "M", min_delay: int = 5
) -> DataFrame:
    """Catalog lines whose quantity exceeds a warehouse's stock in the sale's week and that shipped more
    than five days after the sale, counted with and without promotion per item, warehouse and week.

    Stock is matched in every warehouse that holds the item. The join runs on
    (item, week) together, so each line meets only its own week's snapshots.
    """
    wh = Warehouse(spark, source)
    sold = wh["date_dim"].filter(F.col("d_year") == year).select(
        F.col("d_date_sk").alias("sold_sk"), F.col("d_week_seq").alias("week"), F.col("d_date").alias("sold_date")
    )
    shipped = wh["date_dim"].select(F.col("d_date_sk").alias("ship_sk"), F.col("d_date").alias("ship_date"))
    lines = (
        wh["catalog_sales"]
        .join(sold, F.col("cs_sold_date_sk") == F.col("sold_sk"))
        .join(shipped, F.col("cs_ship_date_sk") == F.col("ship_sk"))
        .filter(F.col("ship_date") > F.date_add("sold_date", min_delay))
        .join(wh["customer_demographics"].filter(F.col("cd_marital_status") == marital).select("cd_demo_sk"), F.col("cs_bill_cdemo_sk") == F.col("cd_demo_sk"))
        .join(wh["household_demographics"].filter(F.col("hd_buy_potential") == buy_potential).select("hd_demo_sk"), F.col("cs_bill_hdemo_sk") == F.col("hd_demo_sk"))
    )
    days = wh["date_dim"].select(F.col("d_date_sk").alias("inv_day"), F.col("d_week_seq").alias("inv_week"))
    days = days.join(sold, F.col("inv_week") == F.col("week"), "left_semi")  # only the year's stock is read on
    stock = wh["inventory"].join(days, F.col("inv_date_sk") == F.col("inv_day"))
    matched = (
        lines.join(
            stock,
            (F.col("cs_item_sk") == F.col("inv_item_sk")) & (F.col("week") == F.col("inv_week"))
            & (F.col("inv_quantity_on_hand") < F.col("cs_quantity")),
        )
        .join(wh["warehouse"].select("w_warehouse_sk", "w_warehouse_name"), F.col("inv_warehouse_sk") == F.col("w_warehouse_sk"))
        .join(wh["item"].select("i_item_sk", "i_item_desc"), F.col("cs_item_sk") == F.col("i_item_sk"))
        .join(wh["promotion"].select("p_promo_sk"), F.col("cs_promo_sk") == F.col("p_promo_sk"), "left")
    )
    returns = wh["catalog_returns"].select(F.col("cr_item_sk").alias("r_item"), F.col("cr_order_number").alias("r_order"))
    matched = matched.join(returns, (F.col("cs_item_sk") == F.col("r_item")) & (F.col("cs_order_number") == F.col("r_order")), "left")
    out = matched.groupBy("i_item_desc", "w_warehouse_name", F.col("week").alias("d_week_seq")).agg(
        F.count(F.when(F.col("p_promo_sk").isNull(), 1)).alias("no_promo"),
        F.count(F.when(F.col("p_promo_sk").isNotNull(), 1)).alias("promo"),
        F.count(F.lit(1)).alias("total_cnt"),
    )
    return top(out, 100, "-total_cnt", "i_item_desc", "w_warehouse_name", "d_week_seq")


def sales_after_returns(spark: SparkSession, source, reason: str = "Did not fit") -> DataFrame:
    """Per customer, the kept quantity times price of store lines returned for one reason."""
    wh = Warehouse(spark, source)
    reasons = wh["reason"].filter(F.col("r_reason_desc") == reason).select("r_reason_sk")
    returns = wh["store_returns"].join(reasons, F.col("sr_reason_sk") == F.col("r_reason_sk")).select(
        "sr_item_sk", "sr_ticket_number", "sr_return_quantity"
    )
    lines = wh["store_sales"].join(
        returns, (F.col("sr_item_sk") == F.col("ss_item_sk")) & (F.col("sr_ticket_number") == F.col("ss_ticket_number"))
    )
    kept = F.when(
        F.col("sr_return_quantity").isNotNull(), (F.col("ss_quantity") - F.col("sr_return_quantity")) * F.col("ss_sales_price")
    ).otherwise(F.col("ss_quantity") * F.col("ss_sales_price"))
    out = lines.groupBy("ss_customer_sk").agg(F.sum(kept).alias("sumsales"))
    return top(out, 100, "sumsales", "ss_customer_sk")


MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def warehouse_months(
    spark: SparkSession,
    source,
    year: int = 2001,
    start_second: int = 12563,
    carriers=("PRIVATECARRIER", "TBS"),
    web_measures=("ws_sales_price", "ws_net_paid_inc_ship_tax"),
    catalog_measures=("cs_ext_sales_price", "cs_net_paid"),
) -> DataFrame:
    """Web plus catalog sales, sales per square foot and net value per warehouse as 36 monthly columns, for
    lines shipped by the listed carriers and sold in an eight-hour window of the day.

    Both channels are united and pivoted in one conditional aggregation;
    months without sales are 0.
    """
    wh = Warehouse(spark, source)
    frames = []
    for prefix, (price, net) in (("ws", web_measures), ("cs", catalog_measures)):
        frames.append(
            wh[f"{'web' if prefix == 'ws' else 'catalog'}_sales"].select(
                F.col(f"{prefix}_warehouse_sk").alias("warehouse_sk"),
                F.col(f"{prefix}_sold_date_sk").alias("sold_date_sk"),
                F.col(f"{prefix}_sold_time_sk").alias("sold_time_sk"),
                F.col(f"{prefix}_ship_mode_sk").alias("ship_mode_sk"),
                (F.col(price) * F.col(f"{prefix}_quantity")).alias("sales"),
                (F.col(net) * F.col(f"{prefix}_quantity")).alias("net"),
            )
        )
    lines = frames[0].unionByName(frames[1])
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk", "d_year", "d_moy")
    times = _time_of_day(wh, spark).filter(F.col("t_time").between(start_second, start_second + 28800)).select("t_time_sk")
    modes = wh["ship_mode"].filter(F.col("sm_carrier").isin(list(carriers))).select("sm_ship_mode_sk")
    houses = wh["warehouse"].select(
        "w_warehouse_sk", "w_warehouse_name", "w_warehouse_sq_ft", "w_city", "w_county", "w_state", "w_country"
    )
    matched = (
        lines.join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
        .join(times, F.col("sold_time_sk") == F.col("t_time_sk"))
        .join(modes, F.col("ship_mode_sk") == F.col("sm_ship_mode_sk"))
        .join(houses, F.col("warehouse_sk") == F.col("w_warehouse_sk"))
    )
    keys = ["w_warehouse_name", "w_warehouse_sq_ft", "w_city", "w_county", "w_state", "w_country", "d_year"]
    zero = F.lit(0).cast("decimal(7,2)")
    sums = []
    for m, name in enumerate(MONTHS, start=1):
        sums.append(F.sum(F.when(F.col("d_moy") == m, F.col("sales")).otherwise(zero)).alias(f"{name}_sales"))
    for m, name in enumerate(MONTHS, start=1):
        sums.append(F.sum(F.when(F.col("d_moy") == m, F.col("net")).otherwise(zero)).alias(f"{name}_net"))
    grouped = matched.groupBy(*keys).agg(*sums)
    per_foot = [
        safe_ratio(F.col(f"{name}_sales"), F.col("w_warehouse_sq_ft")).alias(f"{name}_sales_per_sq_foot") for name in MONTHS
    ]
    out = grouped.select(
        *keys[:-1],
        F.lit(",".join(carriers)).alias("ship_carriers"),
        F.col("d_year").alias("year"),
        *[f"{name}_sales" for name in MONTHS],
        *per_foot,
        *[f"{name}_net" for name in MONTHS],
    )
    return top(out, 100, "w_warehouse_name", "w_city", "w_state")


def repeat_cross_sales(
    spark: SparkSession,
    source,
    colours=("deep", "powder", "magenta", "cream", "gainsboro", "frosted"),
    price: float = 64,
    year: int = 1999,
) -> DataFrame:
    """Returned store sales of items whose catalog list value is over twice their refunds, bought by customers
    whose current marital status differs from the one on the sale; pairs the year and the next by item,
    store name and zip where the line count did not rise.

    The eighteen-input join is ordered by hand: the fact is first reduced by
    the small item and returns filters, then meets the customer side.
    """
    wh = Warehouse(spark, source)
    refunds = F.col("cr_refunded_cash") + F.col("cr_reversed_charge") + F.col("cr_store_credit")
    items = wh["item"].filter(
        F.col("i_color").isin(list(colours))
        & F.col("i_current_price").between(F.lit(price), F.lit(price + 10))
        & F.col("i_current_price").between(F.lit(price + 1), F.lit(price + 15))
    ).select("i_item_sk", "i_product_name")
    catalog_items = (
        wh["catalog_sales"].select("cs_item_sk", "cs_order_number", "cs_ext_list_price")
        .join(items, F.col("cs_item_sk") == F.col("i_item_sk"), "left_semi")
        .join(wh["catalog_returns"], (F.col("cs_item_sk") == F.col("cr_item_sk")) & (F.col("cs_order_number") == F.col("cr_order_number")))
        .groupBy("cs_item_sk")
        .agg(F.sum("cs_ext_list_price").alias("sale"), F.sum(refunds).alias("refund"))
        .filter(F.col("sale") > F.lit(2) * F.col("refund"))
        .select("cs_item_sk")
    )

    def role(table, key, prefix, cols):
        return wh[table].select(F.col(key).alias(f"{prefix}_key"), *[F.col(c).alias(f"{prefix}_{c}") for c in cols])

    address_cols = ["ca_street_number", "ca_street_name", "ca_city", "ca_zip"]
    households = wh["household_demographics"].join(wh["income_band"], F.col("hd_income_band_sk") == F.col("ib_income_band_sk")).select(
        "hd_demo_sk"
    )
    lines = (
        wh["store_sales"]
        .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
        .join(catalog_items, F.col("ss_item_sk") == F.col("cs_item_sk"), "left_semi")
        .join(wh["store_returns"].select("sr_item_sk", "sr_ticket_number"),
              (F.col("ss_item_sk") == F.col("sr_item_sk")) & (F.col("ss_ticket_number") == F.col("sr_ticket_number")))
        .join(role("date_dim", "d_date_sk", "d1", ["d_year"]), F.col("ss_sold_date_sk") == F.col("d1_key"))
        .join(wh["store"].select("s_store_sk", "s_store_name", "s_zip"), F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(wh["promotion"].select("p_promo_sk"), F.col("ss_promo_sk") == F.col("p_promo_sk"))
        .join(role("customer_demographics", "cd_demo_sk", "cd1", ["cd_marital_status"]), F.col("ss_cdemo_sk") == F.col("cd1_key"))
        .join(households.withColumnRenamed("hd_demo_sk", "hd1_key"), F.col("ss_hdemo_sk") == F.col("hd1_key"))
        .join(role("customer_address", "ca_address_sk", "ad1", address_cols), F.col("ss_addr_sk") == F.col("ad1_key"))
        .join(
            wh["customer_dim"].select(
                "c_customer_sk", "c_current_cdemo_sk", "c_current_hdemo_sk", "c_current_addr_sk",
                "c_first_sales_date_sk", "c_first_shipto_date_sk",
            ),
            F.col("ss_customer_sk") == F.col("c_customer_sk"),
        )
        .join(role("customer_demographics", "cd_demo_sk", "cd2", ["cd_marital_status"]), F.col("c_current_cdemo_sk") == F.col("cd2_key"))
        .filter(F.col("cd1_cd_marital_status") != F.col("cd2_cd_marital_status"))
        .join(households.withColumnRenamed("hd_demo_sk", "hd2_key"), F.col("c_current_hdemo_sk") == F.col("hd2_key"))
        .join(role("customer_address", "ca_address_sk", "ad2", address_cols), F.col("c_current_addr_sk") == F.col("ad2_key"))
        .join(role("date_dim", "d_date_sk", "d2", ["d_year"]), F.col("c_first_sales_date_sk") == F.col("d2_key"))
        .join(role("date_dim", "d_date_sk", "d3", ["d_year"]), F.col("c_first_shipto_date_sk") == F.col("d3_key"))
    )
    keys = {
        "product_name": "i_product_name", "item_sk": "i_item_sk", "store_name": "s_store_name", "store_zip": "s_zip",
        "b_street_number": "ad1_ca_street_number", "b_street_name": "ad1_ca_street_name", "b_city": "ad1_ca_city",
        "b_zip": "ad1_ca_zip", "c_street_number": "ad2_ca_street_number", "c_street_name": "ad2_ca_street_name",
        "c_city": "ad2_ca_city", "c_zip": "ad2_ca_zip", "syear": "d1_d_year", "fsyear": "d2_d_year", "s2year": "d3_d_year",
    }
    cross = lines.groupBy(*[F.col(c).alias(k) for k, c in keys.items()]).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("ss_wholesale_cost").alias("s1"),
        F.sum("ss_list_price").alias("s2"),
        F.sum("ss_coupon_amt").alias("s3"),
    )
    first = cross.filter(F.col("syear") == year)
    second = cross.filter(F.col("syear") == year + 1).select(
        F.col("item_sk").alias("item_sk2"), F.col("store_name").alias("store_name2"), F.col("store_zip").alias("store_zip2"),
        F.col("syear").alias("syear2"), F.col("cnt").alias("cnt2"),
        F.col("s1").alias("s12"), F.col("s2").alias("s22"), F.col("s3").alias("s32"),
    )
    paired = first.join(
        second,
        (F.col("item_sk") == F.col("item_sk2")) & (F.col("store_name") == F.col("store_name2"))
        & (F.col("store_zip") == F.col("store_zip2")) & (F.col("cnt2") <= F.col("cnt")),
    )
    out = paired.select(
        "product_name", "store_name", "store_zip", "b_street_number", "b_street_name", "b_city", "b_zip",
        "c_street_number", "c_street_name", "c_city", "c_zip", F.col("syear").alias("syear1"), F.col("cnt").alias("cnt1"),
        F.col("s1").alias("s11"), F.col("s2").alias("s21"), F.col("s3").alias("s31"), "s12", "s22", "s32", "syear2", "cnt2",
    )
    return top(out, None, "product_name", "store_name", "cnt2", "s11", "s12")
