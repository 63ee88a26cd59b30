"""Hierarchies: subtotals over a key hierarchy, with ranks among siblings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import safe_ratio
from ledgerline.functions.ordering import top
from ledgerline.operators.hierarchy import rank_within_parent, rollup_sums
from ledgerline.sources import Warehouse


def _ranked_two_level(rolled: DataFrame, parent: str, child: str, measure: str, descending: bool) -> DataFrame:
    ranked = rolled.withColumn("rank_within_parent", rank_within_parent(parent, child, measure, descending))
    return ranked.withColumn("lochierarchy", F.col("__level")).withColumn(
        "__parent_order", F.when(F.col("__level") == 0, F.col(parent))
    )


def _hierarchy_order(df: DataFrame, columns: list[str], child: str) -> DataFrame:
    return top(
        df,
        100,
        "-lochierarchy",
        "__parent_order",
        "rank_within_parent",
        child,
    ).select(*columns)


def margin_hierarchy(
    spark: SparkSession, source: str, year: int = 1998, states=("LA", "MI", "SC", "SD", "AL", "TN", "OH", "MO")
) -> DataFrame:
    """Store gross margin by category and class with subtotals, ranked ascending within the parent."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk")
    stores = wh["store"].filter(F.col("s_state").isin(list(states))).select("s_store_sk")
    items = wh["item"].select("i_item_sk", "i_category", "i_class")
    lines = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_net_profit", "ss_ext_sales_price")
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
    )
    rolled = rollup_sums(lines, ["i_category", "i_class"], {"profit": "ss_net_profit", "revenue": "ss_ext_sales_price"})
    rolled = rolled.withColumn("gross_margin", safe_ratio("profit", "revenue"))
    ranked = _ranked_two_level(rolled, "i_category", "i_class", "gross_margin", descending=False)
    ranked = ranked.withColumn("lochierarchy", F.col("lochierarchy").cast("int")).withColumn(
        "rank_within_parent", F.col("rank_within_parent").cast("int")
    )
    return _hierarchy_order(ranked, ["gross_margin", "i_category", "i_class", "lochierarchy", "rank_within_parent"], "i_class")


def profit_hierarchy(spark: SparkSession, source: str, month_seq: int = 1191) -> DataFrame:
    """Store profit by state and county with subtotals, ranked descending within the parent.

    Every store state with sales passes the state filter (a state ranks first
    among its own rows), so the filter reduces to a non-NULL state.
    """
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11)).select("d_date_sk")
    stores = wh["store"].filter(F.col("s_state").isNotNull()).select("s_store_sk", "s_state", "s_county")
    lines = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_store_sk", "ss_net_profit")
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
    )
    rolled = rollup_sums(lines, ["s_state", "s_county"], {"total_sum": "ss_net_profit"}, keep_type=True)
    ranked = _ranked_two_level(rolled, "s_state", "s_county", "total_sum", descending=True)
    ranked = ranked.withColumn("lochierarchy", F.col("lochierarchy").cast("int")).withColumn(
        "rank_within_parent", F.col("rank_within_parent").cast("int")
    )
    return _hierarchy_order(ranked, ["total_sum", "s_state", "s_county", "lochierarchy", "rank_within_parent"], "s_county")


def web_revenue_hierarchy(spark: SparkSession, source: str, month_seq: int = 1210) -> DataFrame:
    """Web net paid by category and class with subtotals, ranked descending within the parent."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11)).select("d_date_sk")
    items = wh["item"].select("i_item_sk", "i_category", "i_class")
    lines = (
        wh["web_sales"].select("ws_sold_date_sk", "ws_item_sk", "ws_net_paid")
        .join(dates, F.col("ws_sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("ws_item_sk") == F.col("i_item_sk"))
    )
    rolled = rollup_sums(lines, ["i_category", "i_class"], {"total_sum": "ws_net_paid"}, keep_type=True)
    ranked = _ranked_two_level(rolled, "i_category", "i_class", "total_sum", descending=True)
    ranked = ranked.withColumn("lochierarchy", F.col("lochierarchy").cast("int")).withColumn(
        "rank_within_parent", F.col("rank_within_parent").cast("int")
    )
    return _hierarchy_order(ranked, ["total_sum", "i_category", "i_class", "lochierarchy", "rank_within_parent"], "i_class")


def inventory_rollup(spark: SparkSession, source: str, month_seq: int = 1182) -> DataFrame:
    """Mean stock on hand over twelve months by product name, brand, class and category, with subtotals."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11)).select("d_date_sk")
    items = wh["item"].select("i_item_sk", "i_product_name", "i_brand", "i_class", "i_category")
    snapshots = (
        wh["inventory"].select("inv_date_sk", "inv_item_sk", "inv_quantity_on_hand")
        .join(dates, F.col("inv_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("inv_item_sk") == F.col("i_item_sk"))
        .withColumn("__qty", F.col("inv_quantity_on_hand").cast("bigint"))
        .withColumn("__obs", F.when(F.col("inv_quantity_on_hand").isNotNull(), F.lit(1)).cast("bigint"))
    )
    keys = ["i_product_name", "i_brand", "i_class", "i_category"]
    rolled = rollup_sums(snapshots, keys, {"qty": "__qty", "obs": "__obs"})
    out = rolled.select(*keys, safe_ratio("qty", "obs").alias("qoh"))
    return top(out, 100, "qoh", *keys)


def category_top_sellers(spark: SparkSession, source: str, month_seq: int = 1219) -> DataFrame:
    """Top 100 ranks per category of store price times quantity over an eight-key product, date and store rollup.

    The rank filter lets Spark keep only the best 100 rows per category in
    each task before the window shuffle (window group limit).
    """
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11)).select(
        "d_date_sk", "d_year", "d_qoy", "d_moy"
    )
    stores = wh["store"].select("s_store_sk", "s_store_id")
    items = wh["item"].select("i_item_sk", "i_category", "i_class", "i_brand", "i_product_name")
    lines = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_sales_price", "ss_quantity")
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
        .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
        .withColumn("__amount", F.coalesce(F.col("ss_sales_price") * F.col("ss_quantity"), F.lit(0)))
    )
    keys = ["i_category", "i_class", "i_brand", "i_product_name", "d_year", "d_qoy", "d_moy", "s_store_id"]
    rolled = rollup_sums(lines, keys, {"sumsales": "__amount"})
    window = Window.partitionBy("i_category").orderBy(F.col("sumsales").desc_nulls_first())
    ranked = rolled.withColumn("rk", F.rank().over(window)).filter(F.col("rk") <= 100)
    out = ranked.select(*keys, "sumsales", F.col("rk").cast("int").alias("rk"))
    return top(out, 100, *keys, "sumsales", "rk")
