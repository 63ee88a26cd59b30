"""Attribute profiles: rows matching any of several AND-ed attribute combinations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.ordering import top
from ledgerline.sources import Warehouse

# Item profiles (category, colours, units, sizes) of the product-name report.
PRODUCT_PROFILES = (
    ("Women", ("floral", "grey"), ("Pound", "Tsp"), ("small", "extra large")),
    ("Women", ("goldenrod", "blanched"), ("Lb", "Bunch"), ("medium", "petite")),
    ("Men", ("medium", "sandy"), ("Tbl", "Cup"), ("N/A", "large")),
    ("Men", ("misty", "cream"), ("Box", "Dram"), ("small", "extra large")),
    ("Women", ("navy", "lemon"), ("Ton", "Gram"), ("small", "extra large")),
    ("Women", ("burlywood", "saddle"), ("Dozen", "Gross"), ("medium", "petite")),
    ("Men", ("blue", "black"), ("Unknown", "Oz"), ("N/A", "large")),
    ("Men", ("antique", "almond"), ("N/A", "Ounce"), ("small", "extra large")),
)


def any_profile(profiles) -> Column:
    """OR over profiles of (i_category, i_color, i_units, i_size) matches."""
    parts = [
        (F.col("i_category") == category)
        & F.col("i_color").isin(list(colours))
        & F.col("i_units").isin(list(units))
        & F.col("i_size").isin(list(sizes))
        for category, colours, units, sizes in profiles
    ]
    return reduce(lambda a, b: a | b, parts)


def matching_products(
    spark: SparkSession, source: str, manufacturer: int = 925, span: int = 40, profiles=PRODUCT_PROFILES
) -> DataFrame:
    """Distinct product names in a manufacturer id range whose manufacturer makes any item matching a profile."""
    wh = Warehouse(spark, source)
    makers = wh["item"].filter(any_profile(profiles) & F.col("i_manufact").isNotNull()).select("i_manufact").distinct()
    out = (
        wh["item"].filter(F.col("i_manufact_id").between(manufacturer, manufacturer + span))
        .join(makers, "i_manufact", "left_semi")
        .select("i_product_name")
        .distinct()
    )
    return top(out, 100, "i_product_name")
