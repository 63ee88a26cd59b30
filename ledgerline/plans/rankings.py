"""Item rankings: items ranked from both ends by an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.channels import CHANNELS
from ledgerline.functions.ordering import top
from ledgerline.sources import Warehouse


def best_and_worst_items(spark: SparkSession, source: str, store: int = 201, null_column: str = "ss_cdemo_sk") -> DataFrame:
    """Items at ranks 1-10 from each end by mean profit in one store, paired by rank, above 0.9 times the
    mean profit of the store's lines with a NULL in ``null_column``.

    ``best_performing`` holds the item of the ascending rank. Both ranks are
    filtered to the first ten, so Spark keeps only each task's ten best rows
    before the single-partition window (window group limit).
    """
    wh = Warehouse(spark, source)
    lines = wh["store_sales"].filter(F.col("ss_store_sk") == store).select("ss_item_sk", "ss_net_profit", null_column)
    threshold = (
        lines.filter(F.col(null_column).isNull())
        .agg(F.sum("ss_net_profit").alias("all_profit"), F.count("ss_net_profit").alias("all_lines"))
    )
    profit = {"rank_col": F.avg("ss_net_profit"), "profit": F.sum("ss_net_profit"), "lines": F.count("ss_net_profit")}
    means = lines.groupBy("ss_item_sk").agg(*[value.alias(name) for name, value in profit.items()])
    # Both means are multiplied out, so that an item exactly at the threshold is left out.
    above = F.col("profit") * F.col("all_lines") * 10 > F.col("all_profit") * F.col("lines") * 9
    candidates = means.crossJoin(F.broadcast(threshold)).filter(above)
    ascending = candidates.withColumn("rnk", F.rank().over(Window.orderBy(F.col("rank_col").asc_nulls_last()))).filter(
        F.col("rnk") < 11
    )
    descending = candidates.withColumn("rnk", F.rank().over(Window.orderBy(F.col("rank_col").desc_nulls_first()))).filter(
        F.col("rnk") < 11
    )
    names = wh["item"].select("i_item_sk", "i_product_name")
    best = ascending.join(names, F.col("ss_item_sk") == F.col("i_item_sk")).select(
        "rnk", F.col("i_product_name").alias("best_performing")
    )
    worst = descending.join(names, F.col("ss_item_sk") == F.col("i_item_sk")).select(
        F.col("rnk").alias("w_rnk"), F.col("i_product_name").alias("worst_performing")
    )
    out = best.join(worst, F.col("rnk") == F.col("w_rnk")).select(
        F.col("rnk").cast("int").alias("rnk"), "best_performing", "worst_performing"
    )
    return top(out, 100, "rnk", "best_performing", "worst_performing")


def return_ratio_ranks(spark: SparkSession, source: str, year: int = 2002, month: int = 11) -> DataFrame:
    """Per channel, items among the ten lowest ranks of returned-to-sold quantity or amount, over profitable
    lines with large returns.

    Lines are reduced to one row per item before ranking, so each channel's
    ranking window sorts at most one row per item of the item dimension.
    Both ranks are needed for every kept item, so the rank filter cannot be
    pushed below the window.
    """
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month)).select("d_date_sk")
    frames = []
    zero = F.lit(0)
    for c in CHANNELS:
        returns = wh[c.returns_table].select(
            c.rc("order_number").alias("r_order"),
            c.rc("item_sk").alias("r_item"),
            c.rc("return_quantity").alias("r_qty"),
            c.rc("return_amt").alias("r_amt"),
        ).filter(F.col("r_amt") > 10000)
        lines = (
            wh[c.sales_table]
            .filter((c.sc("net_profit") > 1) & (c.sc("net_paid") > 0) & (c.sc("quantity") > 0))
            .join(dates, c.sc("sold_date_sk") == F.col("d_date_sk"))
            .join(returns, (c.sc("order_number") == F.col("r_order")) & (c.sc("item_sk") == F.col("r_item")))
        )
        per_item = lines.groupBy(c.sc("item_sk").alias("item")).agg(
            (
                F.sum(F.coalesce(F.col("r_qty"), zero)).cast("decimal(15,4)")
                / F.sum(F.coalesce(c.sc("quantity"), zero)).cast("decimal(15,4)")
            ).alias("return_ratio"),
            (
                F.sum(F.coalesce(F.col("r_amt"), zero)).cast("decimal(15,4)")
                / F.sum(F.coalesce(c.sc("net_paid"), zero)).cast("decimal(15,4)")
            ).alias("currency_ratio"),
        )
        ranked = per_item.withColumn(
            "return_rank", F.rank().over(Window.orderBy(F.col("return_ratio").asc_nulls_last()))
        ).withColumn("currency_rank", F.rank().over(Window.orderBy(F.col("currency_ratio").asc_nulls_last())))
        frames.append(
            ranked.filter((F.col("return_rank") <= 10) | (F.col("currency_rank") <= 10)).select(
                F.lit(c.name).alias("channel"),
                "item",
                F.col("return_ratio").cast("double").alias("return_ratio"),
                F.col("return_rank").cast("int").alias("return_rank"),
                F.col("currency_rank").cast("int").alias("currency_rank"),
            )
        )
    out = frames[0].unionByName(frames[1]).unionByName(frames[2]).distinct()
    return top(out, 100, "channel", "return_rank", "currency_rank", "item")
