"""Star summaries: filter the dimensions, join them to one fact, aggregate.

The dimension filters are plain predicates, so Catalyst pushes them into the
dimension scans and, for a date-partitioned fact, prunes partitions through
the date join. Small filtered dimensions are broadcast by Spark's own size
check (``spark.sql.autoBroadcastJoinThreshold``); customer-sized dimensions
are joined by shuffle, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import first_chars
from ledgerline.functions.ordering import top
from ledgerline.sources import Warehouse


def _store_lines_by_month(wh: Warehouse, year: int | None, month: int, item_filter, measure: str) -> DataFrame:
    dates = wh["date_dim"].filter(F.col("d_moy") == month)
    if year is not None:
        dates = dates.filter(F.col("d_year") == year)
    items = wh["item"].filter(item_filter)
    sales = wh["store_sales"].select("ss_sold_date_sk", "ss_item_sk", measure)
    return (
        sales.join(dates.select("d_date_sk", "d_year"), F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
    )


def brand_by_year(
    spark: SparkSession, source: str, manufacturer: int = 542, month: int = 11, measure: str = "ss_net_profit"
) -> DataFrame:
    """A store measure per year and brand for one manufacturer's items sold in one month of every year."""
    wh = Warehouse(spark, source)
    lines = _store_lines_by_month(wh, None, month, F.col("i_manufact_id") == manufacturer, measure)
    out = lines.groupBy("d_year", "i_brand_id", "i_brand").agg(F.sum(measure).alias("sum_agg"))
    out = out.select("d_year", F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"), "sum_agg")
    return top(out, 100, "d_year", "-sum_agg", "brand_id", "brand")


def category_revenue(spark: SparkSession, source: str, manager: int = 1, year: int = 2000, month: int = 11) -> DataFrame:
    """One month's store revenue by category for one item manager."""
    wh = Warehouse(spark, source)
    lines = _store_lines_by_month(wh, year, month, F.col("i_manager_id") == manager, "ss_ext_sales_price")
    out = lines.groupBy("d_year", "i_category_id", "i_category").agg(F.sum("ss_ext_sales_price").alias("total"))
    return top(out, 100, "-total", "d_year", "i_category_id", "i_category")


def brand_revenue(spark: SparkSession, source: str, manager: int = 1, year: int = 2000, month: int = 12) -> DataFrame:
    """One month's store revenue by year and brand for one item manager."""
    wh = Warehouse(spark, source)
    lines = _store_lines_by_month(wh, year, month, F.col("i_manager_id") == manager, "ss_ext_sales_price")
    out = lines.groupBy("d_year", "i_brand", "i_brand_id").agg(F.sum("ss_ext_sales_price").alias("ext_price"))
    out = out.select("d_year", F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"), "ext_price")
    return top(out, 100, "d_year", "-ext_price", "brand_id", "brand")


def manager_brand_revenue(
    spark: SparkSession, source: str, manager: int = 30, year: int = 1998, month: int = 11
) -> DataFrame:
    """One month's store revenue by brand for a chosen item manager."""
    wh = Warehouse(spark, source)
    lines = _store_lines_by_month(wh, year, month, F.col("i_manager_id") == manager, "ss_ext_sales_price")
    out = lines.groupBy("i_brand", "i_brand_id").agg(F.sum("ss_ext_sales_price").alias("ext_price"))
    out = out.select(F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"), "ext_price")
    return top(out, 100, "-ext_price", "brand_id", "brand")


def out_of_zip_brands(spark: SparkSession, source: str, manager: int = 49, year: int = 1999, month: int = 11) -> DataFrame:
    """Monthly store revenue by brand and manufacturer from customers whose current zip differs from the store's."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month)).select("d_date_sk")
    items = wh["item"].filter(F.col("i_manager_id") == manager).select(
        "i_item_sk", "i_brand", "i_brand_id", "i_manufact_id", "i_manufact"
    )
    sales = wh["store_sales"].select("ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_store_sk", "ss_ext_sales_price")
    customers = wh["customer_dim"].select("c_customer_sk", "c_current_addr_sk")
    addresses = wh["customer_address"].select("ca_address_sk", first_chars("ca_zip", 5).alias("ca_zip5"))
    stores = wh["store"].select("s_store_sk", first_chars("s_zip", 5).alias("s_zip5"))
    brand = ["i_brand", "i_brand_id", "i_manufact_id", "i_manufact"]
    # Summed per (customer, store, brand) before the customer joins, so a customer's many lines (the
    # house account's) reach them as one row.
    partial = (
        sales.join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
        .groupBy("ss_customer_sk", "ss_store_sk", *brand)
        .agg(F.sum("ss_ext_sales_price").alias("part"))
    )
    lines = (
        partial.join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(customers, F.col("ss_customer_sk") == F.col("c_customer_sk"))
        .join(addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .filter(F.col("ca_zip5") != F.col("s_zip5"))
    )
    out = lines.groupBy(*brand).agg(F.sum("part").cast("decimal(17,2)").alias("ext_price"))
    out = out.select(
        F.col("i_brand_id").alias("brand_id"), F.col("i_brand").alias("brand"), "i_manufact_id", "i_manufact", "ext_price"
    )
    return top(out, 100, "-ext_price", "brand", "brand_id", "i_manufact_id", "i_manufact")


DEFAULT_ZIPS = ("85669", "86197", "88274", "83405", "86475", "85392", "85460", "80348", "81792")


def catalog_sales_by_zip(
    spark: SparkSession,
    source: str,
    year: int = 2001,
    quarter: int = 2,
    zips=DEFAULT_ZIPS,
    states=("CA", "WA", "GA"),
    price: float = 500,
) -> DataFrame:
    """Quarterly catalog sale price by the billed customer's current zip, for listed zips or states or high prices."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_qoy") == quarter)).select("d_date_sk")
    sales = wh["catalog_sales"].select("cs_sold_date_sk", "cs_bill_customer_sk", "cs_sales_price")
    customers = wh["customer_dim"].select("c_customer_sk", "c_current_addr_sk")
    addresses = wh["customer_address"].select("ca_address_sk", "ca_zip", "ca_state")
    # Summed per (customer, high price) before the customer joins.
    partial = (
        sales.join(dates, F.col("cs_sold_date_sk") == F.col("d_date_sk"))
        .groupBy("cs_bill_customer_sk", (F.col("cs_sales_price") > F.lit(price)).alias("high_price"))
        .agg(F.sum("cs_sales_price").alias("part"))
    )
    lines = (
        partial.join(customers, F.col("cs_bill_customer_sk") == F.col("c_customer_sk"))
        .join(addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .filter(
            first_chars("ca_zip", 5).isin(list(zips))
            | F.col("ca_state").isin(list(states))
            | F.coalesce(F.col("high_price"), F.lit(False))
        )
    )
    out = lines.groupBy("ca_zip").agg(F.sum("part").cast("decimal(17,2)").alias("sales_price"))
    return top(out, 100, "ca_zip")


def web_sales_by_area(
    spark: SparkSession,
    source: str,
    year: int = 1998,
    quarter: int = 1,
    zips=DEFAULT_ZIPS,
    item_keys=(2, 3, 5, 7, 11, 13, 17, 19, 23, 29),
    area: str = "ca_state",
) -> DataFrame:
    """Quarterly web sale price by the billed customer's zip and an area column, for listed zips or items."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_qoy") == quarter)).select("d_date_sk")
    sales = wh["web_sales"].select("ws_sold_date_sk", "ws_bill_customer_sk", "ws_item_sk", "ws_sales_price")
    customers = wh["customer_dim"].select("c_customer_sk", "c_current_addr_sk")
    addresses = wh["customer_address"].select("ca_address_sk", "ca_zip", area)
    items = wh["item"].select("i_item_sk", "i_item_id")
    # Business ids of the listed item keys: at most one per listed key, so
    # this side has a fixed size bound and is safe to broadcast.
    listed_ids = (
        wh["item"].filter(F.col("i_item_sk").isin(list(item_keys))).select("i_item_id").distinct()
        .withColumn("listed_item", F.lit(True))
    )
    # Summed per (customer, listed item) before the customer joins.
    partial = (
        sales.join(dates, F.col("ws_sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("ws_item_sk") == F.col("i_item_sk"))
        .join(F.broadcast(listed_ids), "i_item_id", "left")
        .groupBy("ws_bill_customer_sk", F.col("listed_item").isNotNull().alias("listed"))
        .agg(F.sum("ws_sales_price").alias("part"))
    )
    lines = (
        partial.join(customers, F.col("ws_bill_customer_sk") == F.col("c_customer_sk"))
        .join(addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .filter(first_chars("ca_zip", 5).isin(list(zips)) | F.col("listed"))
    )
    out = lines.groupBy("ca_zip", area).agg(F.sum("part").cast("decimal(17,2)").alias("sales_price"))
    return top(out, 100, "ca_zip", area)
