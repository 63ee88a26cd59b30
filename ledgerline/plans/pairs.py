"""Items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import as_double
from ledgerline.operators.channel_union import union_channels
from ledgerline.sources import Warehouse


def items_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """All pairs of items that share an order in any channel, with how much more often than by chance they do.

    All versions of an item are one, and it is in an order once. ``lift`` is the number of shared orders, divided by the number
    to expect if both items were bought independently of each other.

    An order is one row with its items, from which its pairs are made; partial sums reduce these to one row for each
    pair and task before they are dealt out.
    """
    wh = Warehouse(spark, source)
    lines = union_channels(wh, ["item_sk", "order_number"]).join(wh["item"].select("i_item_sk", "i_item_id"), F.col("item_sk") == F.col("i_item_sk"))
    items = lines.where("i_item_id is not null").groupBy("channel", "order_number").agg(F.array_sort(F.collect_set("i_item_id")).alias("items")).checkpoint()
    single = items.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("orders"))
    first = items.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = first.select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
    together = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        together = together.join(single.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    lift = as_double("orders_together") * F.lit(items.count()) / (as_double("orders_a") * as_double("orders_b"))
    return together.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
