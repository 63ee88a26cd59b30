"""Cohorts: customers, items or names selected by where they bought.

Set logic across channels (in all of them, in one but no other) is written as
a union of the channels followed by one aggregation per member, with one flag
per channel. That is a single shuffle with map-side de-duplication, where
INTERSECT and EXCEPT would need a distinct and a join per channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, STORE, WEB
from ledgerline.functions.columns import first_chars
from ledgerline.functions.ordering import top
from ledgerline.operators.channel_union import union_channels
from ledgerline.sources import Warehouse


def channel_presence(lines: DataFrame, keys: list[str], channels=("store", "catalog", "web")) -> DataFrame:
    """One row per distinct ``keys`` value (NULLs equal), with a ``in_<channel>`` flag per channel."""
    return lines.groupBy(*keys).agg(
        *[F.max(F.col("channel") == c).alias(f"in_{c}") for c in channels]
    )


def _named_shoppers(wh: Warehouse, month_seq: int) -> DataFrame:
    """(channel, last name, first name, date) of lines sold in twelve months.

    Lines are first reduced to distinct (channel, customer, date) - partial
    aggregation collapses a customer's many lines, such as the house
    account's, before any shuffle - and only then joined to the customers.
    """
    dates = wh["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11)).select("d_date_sk", "d_date")
    customers = wh["customer_dim"].select("c_customer_sk", "c_last_name", "c_first_name")
    visits = (
        union_channels(wh, ["sold_date_sk", "customer_sk"])
        .join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
        .select("channel", "customer_sk", "d_date")
        .distinct()
    )
    return visits.join(customers, F.col("customer_sk") == F.col("c_customer_sk")).select(
        "channel", "c_last_name", "c_first_name", "d_date"
    )


def all_channel_shoppers(spark: SparkSession, source: str, month_seq: int = 1218) -> DataFrame:
    """Number of distinct (last name, first name, date) triples that bought in all three channels in twelve months."""
    wh = Warehouse(spark, source)
    flags = channel_presence(_named_shoppers(wh, month_seq), ["c_last_name", "c_first_name", "d_date"])
    return flags.filter(F.col("in_store") & F.col("in_catalog") & F.col("in_web")).agg(F.count(F.lit(1)).alias("cnt"))


def store_only_shoppers(spark: SparkSession, source: str, month_seq: int = 1187) -> DataFrame:
    """Number of distinct (last name, first name, date) triples seen in store but in neither other channel."""
    wh = Warehouse(spark, source)
    flags = channel_presence(_named_shoppers(wh, month_seq), ["c_last_name", "c_first_name", "d_date"])
    return flags.filter(F.col("in_store") & ~F.col("in_catalog") & ~F.col("in_web")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def channel_overlap(spark: SparkSession, source: str, month_seq: int = 1203) -> DataFrame:
    """Numbers of (customer, item) pairs bought in twelve months only in store, only by catalog, and in both.

    A pair with a NULL customer or item never matches the other channel; it
    keeps a channel-specific group so that it is never merged with one.
    """
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11)).select("d_date_sk")
    lines = union_channels(wh, ["sold_date_sk", "customer_sk", "item_sk"], channels=(STORE, CATALOG)).join(
        dates, F.col("sold_date_sk") == F.col("d_date_sk")
    )
    lines = lines.withColumn(
        "unmatchable", F.when(F.col("customer_sk").isNull() | F.col("item_sk").isNull(), F.col("channel"))
    )
    flags = channel_presence(lines, ["customer_sk", "item_sk", "unmatchable"], ("store", "catalog"))
    known = F.col("customer_sk").isNotNull()
    return flags.agg(
        F.count(F.when(known & F.col("in_store") & ~F.col("in_catalog"), 1)).alias("store_only"),
        F.count(F.when(known & ~F.col("in_store") & F.col("in_catalog"), 1)).alias("catalog_only"),
        F.count(F.when(known & F.col("in_store") & F.col("in_catalog"), 1)).alias("store_and_catalog"),
    )


def preferred_zip_profit(
    spark: SparkSession, source: str, zips=(), year: int = 2000, quarter: int = 2, min_preferred: int = 10
) -> DataFrame:
    """Quarterly store profit per store name, for stores sharing a two-digit zip prefix with zips that have
    over ``min_preferred`` preferred customers.

    ``zips`` limits the candidate zip codes (first five characters); without any,
    every zip counts. A sale counts once per qualifying zip with its store's
    prefix.
    """
    wh = Warehouse(spark, source)
    addresses = wh["customer_address"].select("ca_address_sk", first_chars("ca_zip", 5).alias("zip5"))
    candidates = addresses.select("zip5").distinct()
    if zips:
        candidates = candidates.filter(F.col("zip5").isin(list(zips)))
    preferred = (
        wh["customer_dim"].filter(F.col("c_preferred_cust_flag") == "Y").select("c_current_addr_sk")
        .join(addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .groupBy("zip5").agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > min_preferred)
        .select("zip5")
    )
    qualifying = (
        candidates.intersect(preferred).groupBy(first_chars("zip5", 2).alias("zip2")).agg(F.count(F.lit(1)).alias("zips"))
    )
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_qoy") == quarter)).select("d_date_sk")
    stores = wh["store"].select("s_store_sk", "s_store_name", first_chars("s_zip", 2).alias("s_zip2"))
    per_store = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_store_sk", "ss_net_profit")
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .groupBy("ss_store_sk").agg(F.sum("ss_net_profit").alias("profit"))
    )
    counted = per_store.join(stores, F.col("ss_store_sk") == F.col("s_store_sk")).join(
        qualifying, F.col("s_zip2") == F.col("zip2")
    )
    out = counted.groupBy("s_store_name").agg(
        F.sum(F.col("profit") * F.col("zips")).cast(per_store.schema["profit"].dataType).alias("net_profit")
    )
    return top(out, 100, "s_store_name")


TRIPLE = ["i_brand_id", "i_class_id", "i_category_id"]


def cross_channel_items(wh: Warehouse, year: int) -> DataFrame:
    """Items whose (brand, class, category) sold in every channel in ``year``..``year + 2``, each with
    ``average_sales``, the mean quantity times list price over all lines of those years.

    Both come from one aggregation of the three years' lines per triple: presence flags per channel, plus the
    sum and count of line values. Lines of unknown items form the NULL triple, which counts in the mean but
    never qualifies. The mean is taken over the triples in one task; there are no more of them than items.
    """
    dates = wh["date_dim"].filter(F.col("d_year").between(year, year + 2)).select("d_date_sk")
    lines = union_channels(wh, ["sold_date_sk", "item_sk", "quantity", "list_price"]).join(
        dates, F.col("sold_date_sk") == F.col("d_date_sk")
    )
    items = wh["item"].select("i_item_sk", *TRIPLE)
    value = F.col("quantity") * F.col("list_price")
    per_triple = lines.join(items, F.col("item_sk") == F.col("i_item_sk"), "left").groupBy(*TRIPLE).agg(
        *[F.max(F.col("channel") == c).alias(f"in_{c}") for c in ("store", "catalog", "web")],
        F.sum(value).alias("value_sum"),
        F.count(value).alias("value_count"),
    )
    average_type = lines.select(F.avg(value).alias("a")).schema["a"].dataType
    overall = Window.partitionBy()
    average = F.sum("value_sum").over(overall) / F.sum("value_count").over(overall)
    triples = (
        per_triple.withColumn("average_sales", average.cast(average_type))
        .filter(F.col("in_store") & F.col("in_catalog") & F.col("in_web"))
        .select(*TRIPLE, "average_sales")
    )
    return items.join(triples, TRIPLE).select("i_item_sk", *TRIPLE, "average_sales")


def cross_channel_rollup(spark: SparkSession, source: str, year: int = 2000) -> DataFrame:
    """November channel sales of brand, class and category triples sold in all three channels over three years,
    above the mean line value, with subtotals."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year + 2) & (F.col("d_moy") == 11)).select("d_date_sk")
    groups = (
        union_channels(wh, ["sold_date_sk", "item_sk", "quantity", "list_price"])
        .join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
        .join(cross_channel_items(wh, year), F.col("item_sk") == F.col("i_item_sk"))
        .groupBy("channel", *TRIPLE, "average_sales")
        .agg(F.sum(F.col("quantity") * F.col("list_price")).alias("sales"), F.count(F.lit(1)).alias("number_sales"))
        .filter(F.col("sales") > F.col("average_sales"))
    )
    rolled = groups.rollup("channel", *TRIPLE).agg(
        F.sum("sales").cast("decimal(38,2)").alias("sum_sales"), F.sum("number_sales").alias("sum_number_sales")
    )
    return top(rolled, 100, "channel", *TRIPLE, "sum_sales", "sum_number_sales")


def cross_channel_week(spark: SparkSession, source: str, year: int = 2000, day: int = 7) -> DataFrame:
    """Store sales of the cross-channel triples in one December week beside the same week a year earlier.

    Both weeks are summed in one pass over the store lines."""
    wh = Warehouse(spark, source)
    weeks = wh["date_dim"].filter(
        F.col("d_year").isin(year, year + 1) & (F.col("d_moy") == 12) & (F.col("d_dom") == day)
    ).select("d_week_seq", F.when(F.col("d_year") == year, "ly").otherwise("ty").alias("week"))
    days = wh["date_dim"].select("d_date_sk", "d_week_seq").join(weeks, "d_week_seq")
    value = F.col("ss_quantity") * F.col("ss_list_price")
    totals = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_item_sk", "ss_quantity", "ss_list_price")
        .join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(cross_channel_items(wh, year), F.col("ss_item_sk") == F.col("i_item_sk"))
        .groupBy(*TRIPLE, "average_sales")
        .agg(
            *[F.sum(F.when(F.col("week") == week, value)).alias(f"{week}_sales") for week in ("ty", "ly")],
            *[F.count(F.when(F.col("week") == week, 1)).alias(f"{week}_number_sales") for week in ("ty", "ly")],
        )
        .filter((F.col("ty_sales") > F.col("average_sales")) & (F.col("ly_sales") > F.col("average_sales")))
    )
    columns = []
    for week in ("ty", "ly"):
        columns += [
            F.lit("store").alias(f"{week}_channel"),
            F.col("i_brand_id").alias(f"{week}_brand"),
            F.col("i_class_id").alias(f"{week}_class"),
            F.col("i_category_id").alias(f"{week}_category"),
            f"{week}_sales",
            f"{week}_number_sales",
        ]
    return top(totals.select(*columns), 100, "ty_channel", "ty_brand", "ty_class", "ty_category")


def _frequent_items(wh: Warehouse, year: int) -> DataFrame:
    dates = wh["date_dim"].filter(F.col("d_year").between(year, year + 3)).select("d_date_sk", "d_date")
    items = wh["item"].select("i_item_sk", first_chars("i_item_desc", 30).alias("itemdesc"))
    return (
        wh["store_sales"].select("ss_sold_date_sk", "ss_item_sk")
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
        .groupBy("itemdesc", "i_item_sk", "d_date")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 4)
        .select("i_item_sk")
        .distinct()
    )


def _best_customers(wh: Warehouse, year: int) -> DataFrame:
    """Customers whose all-time store spend exceeds 95% of the largest spend of any customer in
    ``year``..``year + 3``. Both spends come from one aggregation per customer key, which runs before the
    (much smaller) check that the customer exists."""
    customers = wh["customer_dim"].select("c_customer_sk")
    dates = wh["date_dim"].filter(F.col("d_year").between(year, year + 3)).select(F.col("d_date_sk").alias("in_window"))
    value = F.col("ss_quantity") * F.col("ss_sales_price")
    spend = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_customer_sk", "ss_quantity", "ss_sales_price")
        .join(F.broadcast(dates), F.col("ss_sold_date_sk") == F.col("in_window"), "left")
        .groupBy("ss_customer_sk")
        .agg(
            F.sum(value).alias("ssales"),
            F.sum(F.when(F.col("in_window").isNotNull(), value)).alias("csales"),
            F.count(F.when(F.col("in_window").isNotNull(), 1)).alias("window_lines"),
        )
        .join(customers, F.col("ss_customer_sk") == F.col("c_customer_sk"))
    )
    window_max = spend.filter(F.col("window_lines") > 0).agg(F.max("csales").alias("cmax"))
    judged = spend.crossJoin(F.broadcast(window_max))
    return judged.filter(F.col("ssales") * 100 > F.col("cmax") * F.lit(95)).select("c_customer_sk")


def _best_customer_month_lines(wh: Warehouse, year: int, month: int) -> DataFrame:
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month)).select("d_date_sk")
    return (
        union_channels(wh, ["sold_date_sk", "item_sk", "customer_sk", "quantity", "list_price"], channels=(CATALOG, WEB))
        .join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
        .join(_frequent_items(wh, year), F.col("item_sk") == F.col("i_item_sk"), "left_semi")
        .join(_best_customers(wh, year), F.col("customer_sk") == F.col("c_customer_sk"), "left_semi")
        .withColumn("sales", F.col("quantity") * F.col("list_price"))
    )


def best_customer_total(spark: SparkSession, source: str, year: int = 1998, month: int = 4) -> DataFrame:
    """One month's catalog and web spend on frequently bought store items by the best store customers."""
    wh = Warehouse(spark, source)
    lines = _best_customer_month_lines(wh, year, month)
    return lines.agg(F.sum("sales").cast("decimal(38,2)").alias("total_sales"))


def best_customer_detail(spark: SparkSession, source: str, year: int = 1998, month: int = 4) -> DataFrame:
    """The best-customer spend per channel and customer name (customers sharing a name merge)."""
    wh = Warehouse(spark, source)
    customers = wh["customer_dim"].select("c_customer_sk", "c_last_name", "c_first_name")
    lines = _best_customer_month_lines(wh, year, month).join(customers, F.col("customer_sk") == F.col("c_customer_sk"))
    out = lines.groupBy("channel", "c_last_name", "c_first_name").agg(F.sum("sales").alias("sales"))
    return top(out.select("c_last_name", "c_first_name", "sales"), 100, "c_last_name", "c_first_name", "sales")


def follow_on_segments(
    spark: SparkSession, source: str, category: str = "Music", item_class: str = "country", year: int = 2000, month: int = 4
) -> DataFrame:
    """Customer counts by store spend band in the three months after a catalog or web purchase in one class,
    for store sales counted once per store in the customer's home county."""
    wh = Warehouse(spark, source)
    month_dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month))
    items = wh["item"].filter((F.col("i_category") == category) & (F.col("i_class") == item_class)).select("i_item_sk")
    customers = wh["customer_dim"].select("c_customer_sk", "c_current_addr_sk")
    buyers = (
        union_channels(wh, ["sold_date_sk", "item_sk", "customer_sk"], channels=(CATALOG, WEB), tag=False)
        .join(month_dates.select("d_date_sk"), F.col("sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("item_sk") == F.col("i_item_sk"))
        .join(customers, F.col("customer_sk") == F.col("c_customer_sk"))
        .select("c_customer_sk", "c_current_addr_sk")
        .distinct()
    )
    base = month_dates.select("d_month_seq").distinct()
    following = (
        wh["date_dim"].select("d_date_sk", "d_month_seq")
        .crossJoin(F.broadcast(base.withColumnRenamed("d_month_seq", "base_seq")))
        .filter(F.col("d_month_seq").between(F.col("base_seq") + 1, F.col("base_seq") + 3))
        .select("d_date_sk")
    )
    addresses = wh["customer_address"].select("ca_address_sk", "ca_county", "ca_state")
    stores = wh["store"].select("s_county", "s_state")
    # Each buyer's spend is summed once, then counted once per store of the home county: the same total
    # as matching every line with every such store, without multiplying the lines.
    spend = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_customer_sk", "ss_ext_sales_price")
        .join(following, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(buyers.select(F.col("c_customer_sk").alias("buyer")), F.col("ss_customer_sk") == F.col("buyer"), "left_semi")
        .groupBy("ss_customer_sk")
        .agg(F.sum("ss_ext_sales_price").alias("spend"))
    )
    county_stores = stores.groupBy("s_county", "s_state").agg(F.count(F.lit(1)).alias("n_stores"))
    revenue = (
        spend.join(buyers, F.col("ss_customer_sk") == F.col("c_customer_sk"))
        .join(addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"))
        .join(county_stores, (F.col("ca_county") == F.col("s_county")) & (F.col("ca_state") == F.col("s_state")))
        .groupBy("c_customer_sk")
        .agg(F.sum(F.col("spend") * F.col("n_stores")).cast("decimal(17,2)").alias("revenue"))
    )
    segments = revenue.select((F.col("revenue") / 50).cast("int").alias("segment"))
    out = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("num_customers")).select(
        "segment", "num_customers", (F.col("segment") * 50).alias("segment_base")
    )
    return top(out, 100, "segment", "num_customers")
