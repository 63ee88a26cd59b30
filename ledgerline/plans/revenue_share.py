"""Item revenue in a date window and its share of the item's class total."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, STORE, WEB, Channel
from ledgerline.functions.columns import safe_ratio
from ledgerline.functions.ordering import top
from ledgerline.operators.groups import with_group_total
from ledgerline.sources import Warehouse

ITEM_KEYS = ["i_item_id", "i_item_desc", "i_category", "i_class", "i_current_price"]


def class_revenue_share(
    spark: SparkSession, source: str, channel: Channel, categories, start: str, days: int = 30, limit: int | None = 100
) -> DataFrame:
    """Revenue per item from ``start`` to ``start + days`` and its percentage of the class total."""
    wh = Warehouse(spark, source)
    first = datetime.date.fromisoformat(start)
    dates = wh["date_dim"].filter(
        F.col("d_date").between(F.lit(first), F.lit(first + datetime.timedelta(days=days)))
    ).select("d_date_sk")
    items = wh["item"].filter(F.col("i_category").isin(list(categories))).select("i_item_sk", *ITEM_KEYS)
    price = channel.s("ext_sales_price")
    sales = wh[channel.sales_table].select(channel.s("sold_date_sk"), channel.s("item_sk"), price)
    lines = sales.join(dates, channel.sc("sold_date_sk") == F.col("d_date_sk")).join(
        items, channel.sc("item_sk") == F.col("i_item_sk")
    )
    per_item = lines.groupBy(*ITEM_KEYS).agg(F.sum(price).alias("itemrevenue"))
    per_item = with_group_total(per_item, ["i_class"], "itemrevenue", "class_revenue")
    out = per_item.select(
        *ITEM_KEYS,
        "itemrevenue",
        safe_ratio(F.col("itemrevenue") * 100, F.col("class_revenue")).alias("revenueratio"),
    )
    return top(out, limit, "i_category", "i_class", "i_item_id", "i_item_desc", "revenueratio", "i_current_price")


def web_revenue_share(
    spark: SparkSession, source: str, categories=("Sports", "Jewelry", "Children"), start: str = "1998-05-25"
) -> DataFrame:
    """Web revenue per item in a 31-day window and its percentage of the item's class total."""
    return class_revenue_share(spark, source, WEB, categories, start)


def catalog_revenue_share(
    spark: SparkSession, source: str, categories=("Children", "Electronics", "Home"), start: str = "1999-02-21"
) -> DataFrame:
    """Catalog revenue per item in a 31-day window and its percentage of the item's class total."""
    return class_revenue_share(spark, source, CATALOG, categories, start)


def store_revenue_share(
    spark: SparkSession, source: str, categories=("Books", "Sports", "Shoes"), start: str = "1998-01-12"
) -> DataFrame:
    """Store revenue per item in a 31-day window and its percentage of the item's class total (all rows)."""
    return class_revenue_share(spark, source, STORE, categories, start, limit=None)
