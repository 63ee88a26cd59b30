"""Channel comparisons: one key's measures side by side across channels."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, CHANNELS, STORE, WEB
from ledgerline.functions.columns import as_double, safe_ratio
from ledgerline.functions.ordering import top
from ledgerline.sources import Warehouse


def _running_daily_sales(wh: Warehouse, channel, month_seq: int) -> DataFrame:
    dates = wh["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11)).select("d_date_sk", "d_date")
    daily = (
        wh[channel.sales_table].select(channel.s("sold_date_sk"), channel.s("item_sk"), channel.s("sales_price"))
        .filter(channel.sc("item_sk").isNotNull())
        .join(dates, channel.sc("sold_date_sk") == F.col("d_date_sk"))
        .groupBy(channel.sc("item_sk").alias("item_sk"), "d_date")
        .agg(F.sum(channel.s("sales_price")).alias("daily"))
    )
    # One partition per item holds at most one row per day of the window.
    running = Window.partitionBy("item_sk").orderBy("d_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("item_sk", "d_date", F.sum("daily").over(running).alias("cume_sales"))


def web_overtakes_store(spark: SparkSession, source: str, month_seq: int = 1189) -> DataFrame:
    """Item and date pairs in twelve months where cumulative web sales exceed cumulative store sales."""
    wh = Warehouse(spark, source)
    web = _running_daily_sales(wh, WEB, month_seq).withColumnRenamed("cume_sales", "web_sales")
    store = _running_daily_sales(wh, STORE, month_seq).withColumnRenamed("cume_sales", "store_sales")
    both = web.join(store, ["item_sk", "d_date"], "full")
    running = Window.partitionBy("item_sk").orderBy("d_date").rowsBetween(Window.unboundedPreceding, 0)
    out = both.select(
        "item_sk",
        "d_date",
        "web_sales",
        "store_sales",
        F.max("web_sales").over(running).alias("web_cumulative"),
        F.max("store_sales").over(running).alias("store_cumulative"),
    ).filter(F.col("web_cumulative") > F.col("store_cumulative"))
    return top(out, 100, "item_sk", "d_date")


def _week_of(wh: Warehouse, dates) -> DataFrame:
    """Calendar days whose week is the week of one of ``dates``."""
    wanted = [datetime.date.fromisoformat(d) for d in dates]
    weeks = wh["date_dim"].filter(F.col("d_date").isin(wanted)).select("d_week_seq").distinct()
    return wh["date_dim"].select("d_date_sk", "d_week_seq").join(weeks, "d_week_seq", "left_semi").select("d_date_sk")


def balanced_items(spark: SparkSession, source: str, date: str = "2002-07-09") -> DataFrame:
    """Item ids whose revenue in one week is within 10% between every pair of channels, with each channel's share."""
    wh = Warehouse(spark, source)
    days = _week_of(wh, [date])
    items = wh["item"].select("i_item_sk", "i_item_id")
    revenue = {}
    for channel in CHANNELS:
        revenue[channel.name] = (
            wh[channel.sales_table].select(channel.s("sold_date_sk"), channel.s("item_sk"), channel.s("ext_sales_price"))
            .join(days, channel.sc("sold_date_sk") == F.col("d_date_sk"))
            .join(items, channel.sc("item_sk") == F.col("i_item_sk"))
            .groupBy(F.col("i_item_id").alias("item_id"))
            .agg(F.sum(channel.s("ext_sales_price")).alias(f"{channel.sales_prefix}item_rev"))
        )
    joined = revenue["store"].join(revenue["catalog"], "item_id").join(revenue["web"], "item_id")
    ss, cs, ws = F.col("ss_item_rev"), F.col("cs_item_rev"), F.col("ws_item_rev")
    within = None
    for a, b in ((ss, cs), (ss, ws), (cs, ss), (cs, ws), (ws, ss), (ws, cs)):
        part = (a * 10).between(b * 9, b * 11)
        within = part if within is None else within & part
    mean = (as_double(ss) + as_double(cs) + as_double(ws)) / 3
    out = joined.filter(within).select(
        "item_id",
        "ss_item_rev",
        (safe_ratio(ss, mean) * 100).alias("ss_dev"),
        "cs_item_rev",
        (safe_ratio(cs, mean) * 100).alias("cs_dev"),
        "ws_item_rev",
        (safe_ratio(ws, mean) * 100).alias("ws_dev"),
        mean.alias("average"),
    )
    return top(out, 100, "item_id", "ss_item_rev")


def return_mix(spark: SparkSession, source: str, dates=("1999-07-09", "1999-09-01", "1999-11-13")) -> DataFrame:
    """Returned quantity per item id and channel in the weeks of three dates, for ids returned in all channels."""
    wh = Warehouse(spark, source)
    days = _week_of(wh, dates)
    items = wh["item"].select("i_item_sk", "i_item_id")
    qty = {}
    for channel in CHANNELS:
        qty[channel.name] = (
            wh[channel.returns_table].select(channel.r("returned_date_sk"), channel.r("item_sk"), channel.r("return_quantity"))
            .join(days, channel.rc("returned_date_sk") == F.col("d_date_sk"))
            .join(items, channel.rc("item_sk") == F.col("i_item_sk"))
            .groupBy(F.col("i_item_id").alias("item_id"))
            .agg(F.sum(channel.r("return_quantity")).alias(f"{channel.returns_prefix}item_qty"))
        )
    joined = qty["store"].join(qty["catalog"], "item_id").join(qty["web"], "item_id")
    sr, cr, wr = F.col("sr_item_qty"), F.col("cr_item_qty"), F.col("wr_item_qty")
    total = as_double(sr + cr + wr)
    out = joined.select(
        "item_id",
        "sr_item_qty",
        (safe_ratio(sr, total) / 3 * 100).alias("sr_dev"),
        "cr_item_qty",
        (safe_ratio(cr, total) / 3 * 100).alias("cr_dev"),
        "wr_item_qty",
        (safe_ratio(wr, total) / 3 * 100).alias("wr_dev"),
        (total / 3).alias("average"),
    )
    return top(out, 100, "item_id", "sr_item_qty")


def store_loyalty(spark: SparkSession, source: str, year: int = 1998) -> DataFrame:
    """Unreturned store quantity over unreturned web plus catalog quantity per year, item and customer.

    The three channels are united and summed in one aggregation keyed by
    (year, item, customer) instead of three aggregations and two joins, so the
    line data is shuffled once. Web and catalog lines with a NULL item or
    customer can never match a store group and are left out first.
    """
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk", "d_year")
    frames = []
    for channel in CHANNELS:
        returns = wh[channel.returns_table].select(
            channel.rc("order_number").alias("r_order"), channel.rc("item_sk").alias("r_item")
        )
        lines = (
            wh[channel.sales_table]
            .select(
                F.lit(channel.name).alias("channel"),
                channel.sc("sold_date_sk").alias("sold_date_sk"),
                channel.sc("item_sk").alias("item_sk"),
                channel.sc("customer_sk").alias("customer_sk"),
                channel.sc("order_number").alias("order_number"),
                channel.sc("quantity").alias("qty"),
                channel.sc("wholesale_cost").alias("wc"),
                channel.sc("sales_price").alias("sp"),
            )
            .join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
            .join(returns, (F.col("order_number") == F.col("r_order")) & (F.col("item_sk") == F.col("r_item")), "left_anti")
        )
        if channel is not STORE:
            lines = lines.filter(F.col("item_sk").isNotNull() & F.col("customer_sk").isNotNull())
        frames.append(lines.select("channel", "d_year", "item_sk", "customer_sk", "qty", "wc", "sp"))
    lines = frames[0].unionByName(frames[1]).unionByName(frames[2])
    is_store, is_web, is_catalog = (F.col("channel") == c.name for c in (STORE, WEB, CATALOG))
    other = ~is_store
    grouped = lines.groupBy("d_year", "item_sk", "customer_sk").agg(
        F.count(F.when(is_store, 1)).alias("store_lines"),
        F.sum(F.when(is_store, F.col("qty"))).alias("store_qty"),
        F.sum(F.when(is_store, F.col("wc"))).alias("store_wholesale_cost"),
        F.sum(F.when(is_store, F.col("sp"))).alias("store_sales_price"),
        F.sum(F.when(is_web, F.col("qty"))).alias("web_qty"),
        F.sum(F.when(is_catalog, F.col("qty"))).alias("catalog_qty"),
        F.sum(F.when(other, F.col("wc"))).alias("other_wc"),
        F.sum(F.when(other, F.col("sp"))).alias("other_sp"),
    )
    zero = F.lit(0)
    kept = grouped.filter(
        (F.col("store_lines") > 0)
        & ((F.coalesce(F.col("web_qty"), zero) > 0) | (F.coalesce(F.col("catalog_qty"), zero) > 0))
    )
    other_qty = F.coalesce(F.col("web_qty"), zero) + F.coalesce(F.col("catalog_qty"), zero)
    out = kept.select(
        F.col("item_sk").alias("ss_item_sk"),
        F.round(safe_ratio(F.col("store_qty"), other_qty), 2).alias("ratio"),
        "store_qty",
        "store_wholesale_cost",
        "store_sales_price",
        other_qty.cast("bigint").alias("other_chan_qty"),
        F.coalesce(F.col("other_wc"), zero).cast("decimal(18,2)").alias("other_chan_wholesale_cost"),
        F.coalesce(F.col("other_sp"), zero).cast("decimal(18,2)").alias("other_chan_sales_price"),
    )
    return top(
        out,
        100,
        "ss_item_sk",
        "-store_qty",
        "-store_wholesale_cost",
        "-store_sales_price",
        "other_chan_qty",
        "other_chan_wholesale_cost",
        "other_chan_sales_price",
        "ratio",
    )
