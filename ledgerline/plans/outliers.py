"""Period outliers: periods whose sales stray more than 10% from their group's periodic mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import as_double
from ledgerline.functions.ordering import top
from ledgerline.operators.groups import with_group_aggregates
from ledgerline.sources import Warehouse

# Item profiles of the manufacturer and manager outlier reports:
# (categories, classes, brands) per profile. No brands means every brand.
OUTLIER_PROFILES = (
    (
        ("Books", "Children", "Electronics"),
        ("personal", "portable", "reference", "self-help"),
        (),
    ),
    (
        ("Women", "Music", "Men"),
        ("accessories", "classical", "fragrances", "pants"),
        (),
    ),
)


def _profile_filter(profiles) -> Column:
    cond = None
    for categories, classes, brands in profiles:
        part = F.col("i_category").isin(list(categories)) & F.col("i_class").isin(list(classes))
        if brands:
            part = part & F.col("i_brand").isin(list(brands))
        cond = part if cond is None else cond | part
    return cond


def _strays(sums: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """The sums with their group's mean as ``__mean``, and whether they stray over 10% from it.

    A share of a negative or zero mean is never over 10%. The test multiplies both sides out to exact
    decimals, so a sum exactly 10% from the mean does not stray.
    """
    sizes = {"__mean": F.avg("sum_sales"), "__n": F.count("sum_sales"), "__total": F.sum("sum_sales")}
    gap = F.abs(F.col("sum_sales") * F.col("__n") - F.col("__total"))
    return with_group_aggregates(sums, keys, sizes), (F.col("__total") > 0) & (gap * 10 > F.col("__total"))


def _profile_period_outliers(
    spark: SparkSession, source: str, month_seq: int, group: str, period: str, profiles, avg_name: str
) -> DataFrame:
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11)).select("d_date_sk", period)
    items = wh["item"].filter(_profile_filter(profiles)).select("i_item_sk", group)
    stores = wh["store"].select("s_store_sk")
    lines = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_sales_price")
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
    )
    sums = lines.groupBy(group, period).agg(F.sum("ss_sales_price").alias("sum_sales"))
    sums, strays = _strays(sums, [group])
    return sums.filter(strays).select(
        group, "sum_sales", as_double("__mean").alias(avg_name)
    )


def manufacturer_outliers(spark: SparkSession, source: str, month_seq: int = 1210, profiles=OUTLIER_PROFILES) -> DataFrame:
    """Manufacturer quarters over 10% from that manufacturer's quarterly mean, for two item profiles."""
    out = _profile_period_outliers(spark, source, month_seq, "i_manufact_id", "d_qoy", profiles, "avg_quarterly_sales")
    return top(out, 100, "avg_quarterly_sales", "sum_sales", "i_manufact_id")


def manager_outliers(spark: SparkSession, source: str, month_seq: int = 1176, profiles=OUTLIER_PROFILES) -> DataFrame:
    """Item-manager months over 10% from that manager's monthly mean, for two item profiles."""
    out = _profile_period_outliers(spark, source, month_seq, "i_manager_id", "d_moy", profiles, "avg_monthly_sales")
    return top(out, 100, "i_manager_id", "avg_monthly_sales", "sum_sales")


CLASS_PROFILES = (
    (("Shoes", "Home", "Sports"), ("kids", "bedding", "basketball"), ()),
    (("Books", "Women", "Jewelry"), ("mystery", "dresses", "womens watch"), ()),
)


def class_outliers(spark: SparkSession, source: str, year: int = 1999, profiles=CLASS_PROFILES) -> DataFrame:
    """Class months over 10% from the mean of their category, brand, store and company."""
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_year") == year).select("d_date_sk", "d_moy")
    items = wh["item"].filter(_profile_filter(profiles)).select("i_item_sk", "i_category", "i_class", "i_brand")
    stores = wh["store"].select("s_store_sk", "s_store_name", "s_company_name")
    lines = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_sales_price")
        .join(dates, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
        .join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
    )
    keys = ["i_category", "i_class", "i_brand", "s_store_name", "s_company_name", "d_moy"]
    sums = lines.groupBy(*keys).agg(F.sum("ss_sales_price").alias("sum_sales"))
    sums, strays = _strays(sums, ["i_category", "i_brand", "s_store_name", "s_company_name"])
    out = sums.filter(strays).select(
        *keys, "sum_sales", as_double("__mean").alias("avg_monthly_sales")
    )
    gap = (as_double("sum_sales") - F.col("avg_monthly_sales")).asc_nulls_last()
    return top(out, 100, gap, "s_store_name", *keys, "sum_sales")


def monthly_outliers_with_neighbours(lines: DataFrame, keys: list[str], value: str, year: int) -> DataFrame:
    """Months of ``year`` over 10% from the group's monthly mean of the same year,
    with the sales of the previous and next observed month of the group.

    ``lines`` carries the group ``keys``, ``d_year``, ``d_moy`` and ``value``
    for the months from December of ``year - 1`` to January of ``year + 1``.
    Groups with a NULL key are dropped. Each group has at most 14 months, so
    the neighbour window sorts tiny partitions however the data grows.
    """
    lines = lines.dropna(subset=keys)
    monthly = lines.groupBy(*keys, "d_year", "d_moy").agg(F.sum(value).alias("sum_sales"))
    monthly, strays = _strays(monthly, [*keys, "d_year"])
    order = Window.partitionBy(*keys).orderBy("d_year", "d_moy")
    monthly = monthly.withColumn("psum", F.lag("sum_sales").over(order)).withColumn(
        "nsum", F.lead("sum_sales").over(order)
    ).withColumn("__has_prev", F.lag(F.lit(1)).over(order)).withColumn("__has_next", F.lead(F.lit(1)).over(order))
    return monthly.filter(
        (F.col("d_year") == year)
        & F.col("__has_prev").isNotNull()
        & F.col("__has_next").isNotNull()
        & strays
    ).withColumn("avg_monthly_sales", as_double("__mean"))


def _months_around(wh: Warehouse, year: int) -> DataFrame:
    return wh["date_dim"].filter(
        (F.col("d_year") == year)
        | ((F.col("d_year") == year - 1) & (F.col("d_moy") == 12))
        | ((F.col("d_year") == year + 1) & (F.col("d_moy") == 1))
    ).select("d_date_sk", "d_year", "d_moy")


def store_monthly_outliers(spark: SparkSession, source: str, year: int = 2000) -> DataFrame:
    """Months over 10% from the yearly monthly mean per category, brand, store and company, with neighbours."""
    wh = Warehouse(spark, source)
    lines = (
        wh["store_sales"].select("ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_sales_price")
        .join(_months_around(wh, year), F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(wh["item"].select("i_item_sk", "i_category", "i_brand"), F.col("ss_item_sk") == F.col("i_item_sk"))
        .join(wh["store"].select("s_store_sk", "s_store_name", "s_company_name"), F.col("ss_store_sk") == F.col("s_store_sk"))
    )
    keys = ["i_category", "i_brand", "s_store_name", "s_company_name"]
    out = monthly_outliers_with_neighbours(lines, keys, "ss_sales_price", year)
    out = out.select("s_company_name", "d_year", "d_moy", "avg_monthly_sales", "sum_sales", "psum", "nsum", *keys[:3])
    gap = (as_double("sum_sales") - F.col("avg_monthly_sales")).asc_nulls_last()
    ordered = top(out, 100, gap, "sum_sales", "s_company_name", "d_moy", "psum", "nsum", *keys[:3])
    return ordered.select("s_company_name", "d_year", "d_moy", "avg_monthly_sales", "sum_sales", "psum", "nsum")


def catalog_monthly_outliers(spark: SparkSession, source: str, year: int = 2001) -> DataFrame:
    """Catalog months over 10% from the yearly monthly mean per category, brand and call center, with neighbours."""
    wh = Warehouse(spark, source)
    lines = (
        wh["catalog_sales"].select("cs_sold_date_sk", "cs_item_sk", "cs_call_center_sk", "cs_sales_price")
        .join(_months_around(wh, year), F.col("cs_sold_date_sk") == F.col("d_date_sk"))
        .join(wh["item"].select("i_item_sk", "i_category", "i_brand"), F.col("cs_item_sk") == F.col("i_item_sk"))
        .join(wh["call_center"].select("cc_call_center_sk", "cc_name"), F.col("cs_call_center_sk") == F.col("cc_call_center_sk"))
    )
    keys = ["i_category", "i_brand", "cc_name"]
    out = monthly_outliers_with_neighbours(lines, keys, "cs_sales_price", year)
    out = out.select(*keys, "d_year", "d_moy", "avg_monthly_sales", "sum_sales", "psum", "nsum")
    gap = (as_double("sum_sales") - F.col("avg_monthly_sales")).asc_nulls_last()
    return top(out, 100, gap, "sum_sales", *keys, "d_moy")
