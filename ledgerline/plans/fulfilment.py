"""Returns and fulfilment: sale, return and repurchase chains; orders split over warehouses."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, WEB, Channel
from ledgerline.functions.columns import safe_ratio
from ledgerline.functions.ordering import top
from ledgerline.plans.growth import AGGREGATES
from ledgerline.sources import Warehouse


def _next_quarters(quarter: str, n: int) -> list[str]:
    year, q = int(quarter[:4]), int(quarter[-1])
    names = []
    for i in range(n):
        k = (q - 1) + i
        names.append(f"{year + k // 4}Q{k % 4 + 1}")
    return names


def _moments(measure: str, lines: Column) -> dict[str, Column]:
    """What a row that stands for ``lines`` equal ones adds to the aggregates of its ``measure``."""
    value = F.col(measure)
    return {
        f"{measure}_count": F.when(value.isNotNull(), lines).otherwise(0),
        f"{measure}_sum": value * lines,
        f"{measure}_squares": value * F.lit(Decimal(1)) * value * lines,
        f"{measure}_min": value,
        f"{measure}_max": value,
    }


def _combined(aggregate: str, measure: str) -> Column:
    """``aggregate`` of a measure over rows that carry its moments."""
    if aggregate in ("sum", "min", "max"):
        return AGGREGATES[aggregate](f"{measure}_{aggregate}")
    n, total = F.sum(f"{measure}_count"), F.sum(f"{measure}_sum")
    if aggregate == "avg":
        return F.when(n > 0, total / n)
    exact = total * F.lit(Decimal(1))
    spread = (n * F.sum(f"{measure}_squares") - exact * exact).cast("double")
    return F.when(n > 1, F.sqrt(spread / (n.cast("double") * (n - 1))))


def repurchase_chain(
    wh: Warehouse, sale_dates: DataFrame, return_dates: DataFrame, rebuy_dates: DataFrame, sold: str, returned: str, rebought: str
) -> DataFrame:
    """Store sale, its return (same customer, item and ticket), and catalog purchases of the item by the
    returning customer, each dated in its own window. Every matching triple counts.

    A customer's catalog lines of an item are summed up before they meet the returns, so a customer with many
    of both gives one row per return. The rows carry moments of the measures ``sold``, ``returned`` and ``rebought``.
    """
    sales = wh["store_sales"].join(sale_dates, F.col("ss_sold_date_sk") == F.col("sale_date_sk"))
    returns = wh["store_returns"].join(return_dates, F.col("sr_returned_date_sk") == F.col("return_date_sk"))
    combine = {"min": F.min, "max": F.max}
    rebuys = (
        wh["catalog_sales"].join(rebuy_dates, F.col("cs_sold_date_sk") == F.col("rebuy_date_sk"))
        .select("cs_bill_customer_sk", "cs_item_sk", *[c.alias(name) for name, c in _moments(rebought, F.lit(1)).items()])
        .groupBy("cs_bill_customer_sk", "cs_item_sk")
        .agg(
            F.count(F.lit(1)).alias("rebuys"),
            *[combine.get(name.rsplit("_", 1)[1], F.sum)(name).alias(name) for name in _moments(rebought, F.lit(1))],
        )
    )
    chain = (
        sales.join(
            returns,
            (F.col("ss_customer_sk") == F.col("sr_customer_sk"))
            & (F.col("ss_item_sk") == F.col("sr_item_sk"))
            & (F.col("ss_ticket_number") == F.col("sr_ticket_number")),
        )
        .join(rebuys, (F.col("sr_customer_sk") == F.col("cs_bill_customer_sk")) & (F.col("sr_item_sk") == F.col("cs_item_sk")))
        .join(wh["store"], F.col("s_store_sk") == F.col("ss_store_sk"))
        .join(wh["item"], F.col("i_item_sk") == F.col("ss_item_sk"))
    )
    return chain.withColumns(_moments(sold, F.col("rebuys")) | _moments(returned, F.col("rebuys")))


def _dates(wh: Warehouse, condition: Column, name: str) -> DataFrame:
    return wh["date_dim"].filter(condition).select(F.col("d_date_sk").alias(name))


def repurchase_statistics(spark: SparkSession, source: str, quarter: str = "2000Q1") -> DataFrame:
    """Quantity statistics of items bought in store in a quarter, returned, and bought again by catalog
    within three quarters, per item and store state."""
    wh = Warehouse(spark, source)
    window = _next_quarters(quarter, 3)
    chain = repurchase_chain(
        wh,
        _dates(wh, F.col("d_quarter_name") == quarter, "sale_date_sk"),
        _dates(wh, F.col("d_quarter_name").isin(window), "return_date_sk"),
        _dates(wh, F.col("d_quarter_name").isin(window), "rebuy_date_sk"),
        "ss_quantity",
        "sr_return_quantity",
        "cs_quantity",
    )
    aggs = []
    for name, column in (
        ("store_sales_quantity", "ss_quantity"),
        ("store_returns_quantity", "sr_return_quantity"),
        ("catalog_sales_quantity", "cs_quantity"),
    ):
        aggs += [
            F.sum(f"{column}_count").alias(f"{name}count"),
            _combined("avg", column).alias(f"{name}ave"),
            _combined("stddev_samp", column).alias(f"{name}stdev"),
        ]
    grouped = chain.groupBy("i_item_id", "i_item_desc", "s_state").agg(*aggs)
    cols = ["i_item_id", "i_item_desc", "s_state"]
    for name in ("store_sales_quantity", "store_returns_quantity", "catalog_sales_quantity"):
        cols += [
            f"{name}count",
            f"{name}ave",
            f"{name}stdev",
            safe_ratio(F.col(f"{name}stdev"), F.col(f"{name}ave")).alias(f"{name}cov"),
        ]
    return top(grouped.select(*cols), 100, "i_item_id", "i_item_desc", "s_state")


def _per_item_store(chain: DataFrame, aggregate: str, measures: dict[str, str]) -> DataFrame:
    keys = ["i_item_id", "i_item_desc", "s_store_id", "s_store_name"]
    out = chain.groupBy(*keys).agg(*[_combined(aggregate, col).alias(name) for name, col in measures.items()])
    return top(out, 100, *keys)


def repurchase_profit(spark: SparkSession, source: str, year: int = 1998, aggregate: str = "min") -> DataFrame:
    """Store profit, return loss and catalog profit per item and store, for April store sales returned and
    rebought by catalog from April to October."""
    wh = Warehouse(spark, source)
    chain = repurchase_chain(
        wh,
        _dates(wh, (F.col("d_year") == year) & (F.col("d_moy") == 4), "sale_date_sk"),
        _dates(wh, (F.col("d_year") == year) & F.col("d_moy").between(4, 10), "return_date_sk"),
        _dates(wh, (F.col("d_year") == year) & F.col("d_moy").between(4, 10), "rebuy_date_sk"),
        "ss_net_profit",
        "sr_net_loss",
        "cs_net_profit",
    )
    return _per_item_store(
        chain,
        aggregate,
        {"store_sales_profit": "ss_net_profit", "store_returns_loss": "sr_net_loss", "catalog_sales_profit": "cs_net_profit"},
    )


def repurchase_quantities(spark: SparkSession, source: str, year: int = 2000, aggregate: str = "max") -> DataFrame:
    """Quantities per item and store for April store sales returned by July and rebought by catalog
    in that or the next two years."""
    wh = Warehouse(spark, source)
    chain = repurchase_chain(
        wh,
        _dates(wh, (F.col("d_year") == year) & (F.col("d_moy") == 4), "sale_date_sk"),
        _dates(wh, (F.col("d_year") == year) & F.col("d_moy").between(4, 7), "return_date_sk"),
        _dates(wh, F.col("d_year").isin(year, year + 1, year + 2), "rebuy_date_sk"),
        "ss_quantity",
        "sr_return_quantity",
        "cs_quantity",
    )
    return _per_item_store(
        chain,
        aggregate,
        {
            "store_sales_quantity": "ss_quantity",
            "store_returns_quantity": "sr_return_quantity",
            "catalog_sales_quantity": "cs_quantity",
        },
    )


def split_order_lines(
    wh: Warehouse, channel: Channel, start: str, days: int = 60, line_needs_warehouse: bool = True
) -> DataFrame:
    """Lines shipped from ``start`` to ``start + days`` whose order was shipped from at least two
    warehouses (on lines of any date). A NULL warehouse never proves a split; with
    ``line_needs_warehouse`` the line itself must name a warehouse, so that
    another line of the order has a different one.

    Only orders with a line in the window are aggregated: their order numbers
    (a small set) are collected by a semi join before the per-order
    warehouse range is computed, instead of aggregating every order.
    """
    first = datetime.date.fromisoformat(start)
    window = wh["date_dim"].filter(
        F.col("d_date").between(F.lit(first), F.lit(first + datetime.timedelta(days=days)))
    ).select("d_date_sk")
    order, warehouse = channel.s("order_number"), channel.s("warehouse_sk")
    sales = wh[channel.sales_table]
    lines = sales.join(window, channel.sc("ship_date_sk") == F.col("d_date_sk"))
    if line_needs_warehouse:
        lines = lines.filter(F.col(warehouse).isNotNull())
    orders = lines.select(F.col(order).alias("w_order")).distinct()
    ranges = (
        sales.select(order, warehouse)
        .join(orders, F.col(order) == F.col("w_order"), "left_semi")
        .groupBy(F.col(order).alias("r_order"))
        .agg(F.min(warehouse).alias("lo"), F.max(warehouse).alias("hi"))
        .filter(F.col("lo") != F.col("hi"))
    )
    return lines.join(ranges, F.col(order) == F.col("r_order"), "left_semi")


def _order_summary(lines: DataFrame, channel: Channel) -> DataFrame:
    return lines.agg(
        F.count_distinct(channel.sc("order_number")).alias("order_count"),
        F.sum(channel.s("ext_ship_cost")).alias("total_shipping_cost"),
        F.sum(channel.s("net_profit")).alias("total_net_profit"),
    )


def _unreturned(lines: DataFrame, wh: Warehouse, channel: Channel) -> DataFrame:
    returned = wh[channel.returns_table].select(channel.rc("order_number").alias("ret_order"))
    return lines.join(returned, channel.sc("order_number") == F.col("ret_order"), "left_anti")


def multi_warehouse_orders(spark: SparkSession, source: str, start: str = "2000-05-01") -> DataFrame:
    """Catalog orders shipped from at least two warehouses within 60 days of a date and never returned:
    order count, shipping cost and profit."""
    wh = Warehouse(spark, source)
    lines = _unreturned(split_order_lines(wh, CATALOG, start), wh, CATALOG)
    return _order_summary(lines, CATALOG)


def _ship_state(wh: Warehouse, state: str) -> DataFrame:
    return wh["customer_address"].filter(F.col("ca_state") == state).select(F.col("ca_address_sk").alias("ship_addr"))


def catalog_split_orders(
    spark: SparkSession,
    source: str,
    start: str = "2000-05-01",
    state: str = "MS",
    counties=("Daviess County", "Luce County", "Richland County", "Barrow County", "Ziebach County"),
) -> DataFrame:
    """Order count, shipping cost and profit for unreturned catalog orders sent from several warehouses,
    shipped to one state within 60 days of a date, from call centers in listed counties."""
    wh = Warehouse(spark, source)
    lines = split_order_lines(wh, CATALOG, start).join(
        _ship_state(wh, state), F.col("cs_ship_addr_sk") == F.col("ship_addr")
    )
    centers = wh["call_center"].filter(F.col("cc_county").isin(list(counties))).select("cc_call_center_sk")
    lines = lines.join(centers, F.col("cs_call_center_sk") == F.col("cc_call_center_sk"), "left_semi")
    return _order_summary(_unreturned(lines, wh, CATALOG), CATALOG)


def _company_sites(wh: Warehouse, lines: DataFrame, company: str) -> DataFrame:
    sites = wh["web_site"].filter(F.col("web_company_name") == company).select("web_site_sk")
    return lines.join(sites, F.col("ws_web_site_sk") == F.col("web_site_sk"), "left_semi")


def web_split_orders(
    spark: SparkSession, source: str, start: str = "2002-02-01", state: str = "MO", company: str = "pri"
) -> DataFrame:
    """Order count, shipping cost and profit for unreturned web orders sent from several warehouses,
    shipped to one state within 60 days of a date, on one company's sites."""
    wh = Warehouse(spark, source)
    lines = split_order_lines(wh, WEB, start).join(
        _ship_state(wh, state), F.col("ws_ship_addr_sk") == F.col("ship_addr")
    )
    lines = _company_sites(wh, lines, company)
    return _order_summary(_unreturned(lines, wh, WEB), WEB)


def returned_split_orders(
    spark: SparkSession, source: str, start: str = "2000-05-01", state: str = "NY", company: str = "pri"
) -> DataFrame:
    """Order count, shipping cost and profit for web orders sent from several warehouses that do have a return."""
    wh = Warehouse(spark, source)
    lines = split_order_lines(wh, WEB, start, line_needs_warehouse=False).join(
        _ship_state(wh, state), F.col("ws_ship_addr_sk") == F.col("ship_addr")
    )
    lines = _company_sites(wh, lines, company)
    returned = wh["web_returns"].select(F.col("wr_order_number").alias("ret_order"))
    lines = lines.join(returned, F.col("ws_order_number") == F.col("ret_order"), "left_semi")
    return _order_summary(lines, WEB)
