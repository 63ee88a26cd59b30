"""Bands and pivots: conditional aggregates computed in one scan."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, WEB, Channel
from ledgerline.functions.ordering import top
from ledgerline.plans.growth import WEEKDAY_PREFIX, WEEKDAYS
from ledgerline.sources import Warehouse

# (list price, coupon amount, wholesale cost) lower bounds of the six quantity bands.
PRICE_BAND_BOUNDS = ((4, 6821, 7), (21, 1925, 53), (110, 9184, 27), (106, 6709, 65), (60, 7247, 43), (144, 10795, 15))
QUANTITY_BANDS = ((0, 5), (6, 10), (11, 15), (16, 20), (21, 25), (26, 30))


def list_price_bands(
    spark: SparkSession, source: str, bounds=PRICE_BAND_BOUNDS, quantity_bands=QUANTITY_BANDS
) -> DataFrame:
    """Mean, count and distinct count of store list price in six quantity bands; one row.

    Each line is tagged with its band and aggregated per band in one pass; the six
    band rows are then widened into one row. Bands must not overlap. A band without lines has a NULL mean and
    zero counts.
    """
    wh = Warehouse(spark, source)
    lines = wh["store_sales"].select("ss_quantity", "ss_list_price", "ss_coupon_amt", "ss_wholesale_cost")
    tags = []
    for k, ((qlo, qhi), (lp, cp, wc)) in enumerate(zip(quantity_bands, bounds), start=1):
        hit = F.col("ss_quantity").between(qlo, qhi) & (
            F.col("ss_list_price").between(lp, lp + 10)
            | F.col("ss_coupon_amt").between(cp, cp + 1000)
            | F.col("ss_wholesale_cost").between(wc, wc + 20)
        )
        tags.append(F.when(hit, F.lit(k)))
    banded = lines.select(F.coalesce(*tags).alias("band"), "ss_list_price").filter(F.col("band").isNotNull())
    per_band = banded.groupBy("band").agg(
        F.avg("ss_list_price").alias("lp"),
        F.count("ss_list_price").alias("cnt"),
        F.count_distinct("ss_list_price").alias("cntd"),
    )
    cols = []
    for k in range(1, len(quantity_bands) + 1):
        mine = F.col("band") == k
        cols += [
            F.max(F.when(mine, F.col("lp"))).cast("double").alias(f"B{k}_LP"),
            F.coalesce(F.max(F.when(mine, F.col("cnt"))), F.lit(0)).cast("bigint").alias(f"B{k}_CNT"),
            F.coalesce(F.max(F.when(mine, F.col("cntd"))), F.lit(0)).cast("bigint").alias(f"B{k}_CNTD"),
        ]
    return per_band.agg(*cols)


def store_weekday_sales(spark: SparkSession, source: str, year: int = 1999, gmt_offset: float = -5) -> DataFrame:
    """A year's store sale price per store, one column per weekday, for stores in one time zone."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk", "d_day_name")
    stores = wh["store"].filter(F.col("s_gmt_offset") == F.lit(Decimal(str(gmt_offset)))).select(
        "s_store_sk", "s_store_name", "s_store_id"
    )
    lines = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_store_sk", "ss_sales_price")
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
    )
    sums = [
        F.sum(F.when(F.col("d_day_name") == day, F.col("ss_sales_price"))).alias(f"{p}_sales")
        for day, p in zip(WEEKDAYS, WEEKDAY_PREFIX)
    ]
    out = lines.groupBy("s_store_name", "s_store_id").agg(*sums)
    return top(out, 100, *out.columns)


DELAY_BANDS = (("days_30", None, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90), ("days_91_120", 91, 120), ("days_over_120", 121, None))


def _delay_counts(delay):
    cols = []
    for name, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delay >= lo)
        if hi is not None:
            cond = cond & (delay <= hi)
        cols.append(F.count(F.when(cond, 1)).alias(name))
    return cols


STORE_ADDRESS = [
    "s_store_name",
    "s_company_id",
    "s_street_number",
    "s_street_name",
    "s_street_type",
    "s_suite_number",
    "s_city",
    "s_county",
    "s_state",
    "s_zip",
]


def return_delay(spark: SparkSession, source: str, year: int = 2001, month: int = 8) -> DataFrame:
    """Store returns of one month per store, counted by days between sale and return in five bands."""
    wh = Warehouse(spark, source)
    returned = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month)).select(
        F.col("d_date_sk").alias("ret_date_sk")
    )
    sold = wh["date_dim"].select(F.col("d_date_sk").alias("sold_date_sk"))
    returns = wh["store_returns"].select("sr_returned_date_sk", "sr_ticket_number", "sr_item_sk", "sr_customer_sk").join(
        returned, F.col("sr_returned_date_sk") == F.col("ret_date_sk")
    )
    pairs = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_store_sk")
        .join(
            returns,
            (F.col("ss_ticket_number") == F.col("sr_ticket_number"))
            & (F.col("ss_item_sk") == F.col("sr_item_sk"))
            & (F.col("ss_customer_sk") == F.col("sr_customer_sk")),
        )
        .join(sold, F.col("ss_sold_date_sk") == F.col("sold_date_sk"))
        .join(wh["store"].select("s_store_sk", *STORE_ADDRESS), F.col("ss_store_sk") == F.col("s_store_sk"))
    )
    delay = F.col("sr_returned_date_sk") - F.col("ss_sold_date_sk")
    out = pairs.groupBy(*STORE_ADDRESS).agg(*_delay_counts(delay))
    return top(out, 100, *STORE_ADDRESS)


def shipping_delay(spark: SparkSession, source: str, channel: Channel, month_seq: int, outlet: str) -> DataFrame:
    """Lines shipped in twelve months counted in five bands of days to ship, by the first 20 letters of the
    warehouse's name, type of ship mode and name of the outlet (web site or call center)."""
    wh = Warehouse(spark, source)
    ship_dates = wh["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11)).select("d_date_sk")
    lines = wh[channel.sales_table].join(ship_dates, channel.sc("ship_date_sk") == F.col("d_date_sk"))
    # Lines are counted per outlet keys and days to ship first, so the names join a small table.
    own = [channel.s("warehouse_sk"), channel.s("ship_mode_sk"), channel.s(f"{outlet}_sk")]
    delay = channel.sc("ship_date_sk") - channel.sc("sold_date_sk")
    counted = lines.groupBy(*own).agg(*_delay_counts(delay))
    bands = [name for name in counted.columns if name not in own]
    prefix = {"web_site": "web", "call_center": "cc"}[outlet]
    named = (
        counted.join(wh["warehouse"], F.col(own[0]) == F.col("w_warehouse_sk"))
        .join(wh["ship_mode"], F.col(own[1]) == F.col("sm_ship_mode_sk"))
        .join(wh[outlet], F.col(own[2]) == F.col("web_site_sk" if outlet == "web_site" else "cc_call_center_sk"))
        .groupBy(F.substring("w_warehouse_name", 1, 20).alias("warehouse_name"), "sm_type", f"{prefix}_name")
        .agg(*[F.sum(name).alias(name) for name in bands])
    )
    return top(named, 100, "warehouse_name", "sm_type", f"{prefix}_name")


def web_shipping_delay(spark: SparkSession, source: str, month_seq: int = 1209) -> DataFrame:
    """Web lines counted in five bands of days to ship, by warehouse, ship mode and web site."""
    return shipping_delay(spark, source, WEB, month_seq, "web_site")


def catalog_shipping_delay(spark: SparkSession, source: str, month_seq: int = 1181) -> DataFrame:
    """Catalog lines counted in five bands of days to ship, by warehouse, ship mode and call center."""
    return shipping_delay(spark, source, CATALOG, month_seq, "call_center")


def net_sales_shift(spark: SparkSession, source: str, date: str = "1999-02-26", low: float = 0.99, high: float = 1.49) -> DataFrame:
    """Catalog sale price less refunded cash per warehouse state and item id, 30 days before and after a date,
    for items priced in a band. Lines are cut to the days and items before they meet their returns."""
    wh = Warehouse(spark, source)
    pivot = datetime.date.fromisoformat(date)
    dates = wh["date_dim"].filter(
        F.col("d_date").between(F.lit(pivot - datetime.timedelta(days=30)), F.lit(pivot + datetime.timedelta(days=30)))
    ).select("d_date_sk", "d_date")
    items = wh["item"].filter(F.col("i_current_price").between(F.lit(low), F.lit(high))).select("i_item_sk", "i_item_id")
    returns = wh["catalog_returns"].select(
        F.col("cr_order_number").alias("r_order"), F.col("cr_item_sk").alias("r_item"), "cr_refunded_cash"
    )
    lines = (
        wh["catalog_sales"]
        .join(dates, F.col("cs_sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("cs_item_sk") == F.col("i_item_sk"))
        .join(wh["warehouse"].select("w_warehouse_sk", "w_state"), F.col("cs_warehouse_sk") == F.col("w_warehouse_sk"))
        .join(returns, (F.col("cs_order_number") == F.col("r_order")) & (F.col("cs_item_sk") == F.col("r_item")), "left")
    )
    net = F.col("cs_sales_price") - F.coalesce(F.col("cr_refunded_cash"), F.lit(Decimal("0.00")))
    before = F.col("d_date") < F.lit(pivot)
    out = lines.groupBy("w_state", "i_item_id").agg(
        F.sum(F.when(before, net).otherwise(F.lit(Decimal("0.00")))).alias("sales_before"),
        F.sum(F.when(~before, net).otherwise(F.lit(Decimal("0.00")))).alias("sales_after"),
    )
    return top(out, 100, "w_state", "i_item_id")


# Row-count thresholds of the five quantity bands (1-20, 21-40, ..., 81-100).
QUANTITY_BAND_THRESHOLDS = (1038795, 732926, 2834494, 2101704, 4648255)


def quantity_band_choice(
    spark: SparkSession,
    source: str,
    thresholds=QUANTITY_BAND_THRESHOLDS,
    then_measure: str = "ss_ext_sales_price",
    else_measure: str = "ss_net_profit",
) -> DataFrame:
    """For five quantity bands of width 20: the mean of ``then_measure`` when the band has more lines than
    its threshold, else the mean of ``else_measure``. One scan; one row."""
    wh = Warehouse(spark, source)
    lines = wh["store_sales"].filter(F.col("ss_quantity").between(1, 100)).select(
        ((F.col("ss_quantity") - 1) / 20).cast("int").alias("band"), then_measure, else_measure
    )
    per_band = lines.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.avg(then_measure).alias("a"), F.avg(else_measure).alias("b")
    )
    buckets = []
    for k, limit in enumerate(thresholds):
        mine = F.col("band") == k
        count = F.coalesce(F.max(F.when(mine, F.col("n"))), F.lit(0))
        buckets.append(
            F.when(count > limit, F.max(F.when(mine, F.col("a")))).otherwise(F.max(F.when(mine, F.col("b"))))
            .cast("double").alias(f"bucket{k + 1}")
        )
    out = per_band.agg(*buckets)
    return out


def _time_of_day(wh: Warehouse, spark: SparkSession) -> DataFrame:
    """The time-of-day dimension; generated from its rule (the key is the second of the day) when the
    data set does not carry it."""
    if wh.has("time_dim"):
        return wh["time_dim"]
    from ledgerline.plans.generate import time_dim

    return time_dim(spark)


def mealtime_revenue(
    spark: SparkSession, source: str, year: int = 2001, month: int = 12, manager: int = 1, meals=("breakfast", "dinner")
) -> DataFrame:
    """One month's revenue over all channels by brand, hour and minute at the given meal times, for one manager."""
    from ledgerline.operators.channel_union import union_channels

    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month)).select("d_date_sk")
    items = wh["item"].filter(F.col("i_manager_id") == manager).select("i_item_sk", "i_brand_id", "i_brand")
    times = _time_of_day(wh, spark).filter(F.col("t_meal_time").isin(list(meals))).select("t_time_sk", "t_hour", "t_minute")
    lines = (
        union_channels(wh, ["sold_date_sk", "sold_time_sk", "item_sk", "ext_sales_price"], tag=False)
        .join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("item_sk") == F.col("i_item_sk"))
        .join(times, F.col("sold_time_sk") == F.col("t_time_sk"))
    )
    out = lines.groupBy("i_brand", "i_brand_id", "t_hour", "t_minute").agg(F.sum("ext_sales_price").alias("ext_price"))
    out = out.select(F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"), "t_hour", "t_minute", "ext_price")
    return top(out, None, "-ext_price", "brand_id", "brand", "t_hour", "t_minute")
