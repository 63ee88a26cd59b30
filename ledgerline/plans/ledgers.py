"""Channel ledgers: sales against returns per outlet, with channel subtotals and a grand total."""

from __future__ import annotations

import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, STORE, WEB
from ledgerline.functions.ordering import top
from ledgerline.sources import Warehouse



def _zero():
    return F.lit(Decimal("0.00")).cast("decimal(7,2)")


def _window(wh: Warehouse, start: str, days: int) -> DataFrame:
    first = datetime.date.fromisoformat(start)
    return wh["date_dim"].filter(
        F.col("d_date").between(F.lit(first), F.lit(first + datetime.timedelta(days=days)))
    ).select("d_date_sk")


def _outlet_id(wh: Warehouse, lines: DataFrame, table: str, key: str, id_column: str) -> DataFrame:
    """Replace the outlet key by the outlet's business id when the outlet table is present
    (lines without an outlet row drop out, as in a join); otherwise keep the key as text."""
    if wh.has(table):
        outlets = wh[table].select(F.col(key).alias("__outlet_key"), F.col(id_column).alias("outlet_id"))
        return lines.join(outlets, F.col("outlet_key") == F.col("__outlet_key")).drop("__outlet_key", "outlet_key")
    return lines.filter(F.col("outlet_key").isNotNull()).withColumn("outlet_id", F.col("outlet_key").cast("string")).drop(
        "outlet_key"
    )


def _rollup_ledger(parts: list[DataFrame]) -> DataFrame:
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    rolled = rows.rollup("channel", "id").agg(
        F.sum("sales").alias("sales"), F.sum("returns").alias("returns"), F.sum("profit").alias("profit")
    )
    return top(rolled, 100, "channel", "id", "sales", "returns", "profit")


def channel_profit_ledger(spark: SparkSession, source: str, start: str = "1999-08-24", days: int = 14) -> DataFrame:
    """Sales, returns and profit less return loss per outlet (store, catalog page, web site) from a date
    to 14 days later, with subtotals. Web returns take their site from the sale they return."""
    wh = Warehouse(spark, source)
    dates = _window(wh, start, days)
    specs = (
        (STORE, "store_sk", "store_sk", "store", "s_store_sk", "s_store_id", "store channel", "store"),
        (CATALOG, "catalog_page_sk", "catalog_page_sk", "catalog_page", "cp_catalog_page_sk", "cp_catalog_page_id", "catalog channel", "catalog_page"),
        (WEB, "web_site_sk", None, "web_site", "web_site_sk", "web_site_id", "web channel", "web_site"),
    )
    parts = []
    for c, sale_outlet, return_outlet, table, key, id_column, label, prefix in specs:
        sales = wh[c.sales_table].select(
            c.sc(sale_outlet).alias("outlet_key"),
            c.sc("sold_date_sk").alias("date_sk"),
            c.sc("ext_sales_price").alias("sales"),
            c.sc("net_profit").alias("profit"),
            _zero().alias("return_amt"),
            _zero().alias("net_loss"),
        )
        returns = wh[c.returns_table]
        if return_outlet is None:
            origin = wh[c.sales_table].select(
                c.sc("item_sk").alias("o_item"), c.sc("order_number").alias("o_order"), c.sc(sale_outlet).alias("outlet_key")
            )
            in_window = c.rc("returned_date_sk") == F.col("d_date_sk")
            returns = returns.join(dates, in_window, "left_semi").join(
                origin, (c.rc("item_sk") == F.col("o_item")) & (c.rc("order_number") == F.col("o_order"))
            )  # returns without a site of their own drop out below anyway
            outlet = F.col("outlet_key")
        else:
            outlet = c.rc(return_outlet)
        returned = returns.select(
            outlet.alias("outlet_key"),
            c.rc("returned_date_sk").alias("date_sk"),
            _zero().alias("sales"),
            _zero().alias("profit"),
            c.rc("return_amt").alias("return_amt"),
            c.rc("net_loss").alias("net_loss"),
        )
        lines = sales.unionByName(returned).join(dates, F.col("date_sk") == F.col("d_date_sk"))
        per_outlet = _outlet_id(wh, lines, table, key, id_column).groupBy("outlet_id").agg(
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
            F.sum("return_amt").alias("returns"),
            F.sum("net_loss").alias("profit_loss"),
        )
        parts.append(
            per_outlet.select(
                F.lit(label).alias("channel"),
                F.concat(F.lit(prefix), F.col("outlet_id")).alias("id"),
                "sales",
                "returns",
                (F.col("profit") - F.col("profit_loss")).alias("profit"),
            )
        )
    return _rollup_ledger(parts)


def outlet_profit(spark: SparkSession, source: str, start: str = "1999-08-23", days: int = 30) -> DataFrame:
    """Sales and returns aggregated separately per store, call center and web page over 30 days, then
    combined with subtotals.

    Catalog sales and returns are combined as every pair of a call center's
    sales and any call center's returns (so sales multiply by the number of
    returning call centers and vanish without returns). The pairs are never
    built: the returns are reduced to one row (their count and totals) that
    is broadcast to the sales rows, which gives the same sums.
    """
    wh = Warehouse(spark, source)
    dates = _window(wh, start, days)

    def summed(df, date_col, outlet_col, value_cols):
        return (
            df.join(dates, F.col(date_col) == F.col("d_date_sk"))
            .groupBy(F.col(outlet_col).alias("outlet"))
            .agg(*[F.sum(c).alias(n) for n, c in value_cols.items()])
        )

    stores = wh["store"].select("s_store_sk")
    ss = summed(
        wh["store_sales"].join(stores, F.col("ss_store_sk") == F.col("s_store_sk")), "ss_sold_date_sk", "ss_store_sk",
        {"sales": "ss_ext_sales_price", "profit": "ss_net_profit"},
    )
    sr = summed(
        wh["store_returns"].join(stores, F.col("sr_store_sk") == F.col("s_store_sk")), "sr_returned_date_sk", "sr_store_sk",
        {"returns": "sr_return_amt", "profit_loss": "sr_net_loss"},
    )
    store_rows = ss.join(sr, "outlet", "left").select(
        F.lit("store channel").alias("channel"),
        F.col("outlet").alias("id"),
        "sales",
        F.coalesce("returns", _zero()).alias("returns"),
        (F.col("profit") - F.coalesce("profit_loss", _zero())).alias("profit"),
    )
    cs = summed(wh["catalog_sales"], "cs_sold_date_sk", "cs_call_center_sk", {"sales": "cs_ext_sales_price", "profit": "cs_net_profit"})
    cr = summed(
        wh["catalog_returns"], "cr_returned_date_sk", "cr_call_center_sk", {"returns": "cr_return_amount", "profit_loss": "cr_net_loss"}
    )
    cr_totals = cr.agg(
        F.count(F.lit(1)).alias("n_returning"),
        F.sum("returns").alias("all_returns"),
        F.count("profit_loss").alias("n_losses"),
        F.sum("profit_loss").alias("all_losses"),
    ).filter(F.col("n_returning") > 0)
    catalog_rows = cs.crossJoin(F.broadcast(cr_totals)).select(
        F.lit("catalog channel").alias("channel"),
        F.col("outlet").alias("id"),
        (F.col("sales") * F.col("n_returning")).alias("sales"),
        F.col("all_returns").alias("returns"),
        F.when(F.col("n_losses") > 0, F.col("profit") * F.col("n_losses") - F.col("all_losses")).alias("profit"),
    )
    ws = summed(wh["web_sales"], "ws_sold_date_sk", "ws_web_page_sk", {"sales": "ws_ext_sales_price", "profit": "ws_net_profit"})
    wr = summed(wh["web_returns"], "wr_returned_date_sk", "wr_web_page_sk", {"returns": "wr_return_amt", "profit_loss": "wr_net_loss"})
    if wh.has("web_page"):
        pages = wh["web_page"].select(F.col("wp_web_page_sk").alias("page"))
        ws = ws.join(pages, F.col("outlet") == F.col("page"), "left_semi")
        wr = wr.join(pages, F.col("outlet") == F.col("page"), "left_semi")
    else:
        ws, wr = ws.filter(F.col("outlet").isNotNull()), wr.filter(F.col("outlet").isNotNull())
    web_rows = ws.join(wr, "outlet", "left").select(
        F.lit("web channel").alias("channel"),
        F.col("outlet").alias("id"),
        "sales",
        F.coalesce("returns", _zero()).alias("returns"),
        (F.col("profit") - F.coalesce("profit_loss", _zero())).alias("profit"),
    )
    types = "decimal(38,2)"
    parts = [
        df.select("channel", "id", *[F.col(c).cast(types).alias(c) for c in ("sales", "returns", "profit")])
        for df in (store_rows, catalog_rows, web_rows)
    ]
    return _rollup_ledger(parts)


def promoted_outlet_profit(
    spark: SparkSession, source: str, start: str = "2002-08-12", days: int = 30, min_price: float = 50
) -> DataFrame:
    """Sales, their returns and net profit per outlet over 30 days, for items priced over ``min_price``
    sold under a promotion not run on TV, with subtotals. Needs the promotion table."""
    wh = Warehouse(spark, source)
    dates = _window(wh, start, days)
    items = wh["item"].filter(F.col("i_current_price") > F.lit(min_price)).select("i_item_sk")
    promos = wh["promotion"].filter(F.col("p_channel_tv") == "N").select("p_promo_sk")
    specs = (
        (STORE, "store_sk", "store", "s_store_sk", "s_store_id", "store channel", "store"),
        (CATALOG, "catalog_page_sk", "catalog_page", "cp_catalog_page_sk", "cp_catalog_page_id", "catalog channel", "catalog_page"),
        (WEB, "web_site_sk", "web_site", "web_site_sk", "web_site_id", "web channel", "web_site"),
    )
    parts = []
    for c, outlet, table, key, id_column, label, prefix in specs:
        returns = wh[c.returns_table].select(
            c.rc("item_sk").alias("r_item"), c.rc("order_number").alias("r_order"),
            c.rc("return_amt").alias("r_amt"), c.rc("net_loss").alias("r_loss"),
        )
        lines = (
            wh[c.sales_table]
            .join(dates, c.sc("sold_date_sk") == F.col("d_date_sk"))
            .join(items, c.sc("item_sk") == F.col("i_item_sk"))
            .join(promos, c.sc("promo_sk") == F.col("p_promo_sk"))
            .join(returns, (c.sc("item_sk") == F.col("r_item")) & (c.sc("order_number") == F.col("r_order")), "left")
            .select(
                c.sc(outlet).alias("outlet_key"),
                c.sc("ext_sales_price").alias("sales"),
                F.coalesce("r_amt", _zero()).alias("returns"),
                (c.sc("net_profit") - F.coalesce("r_loss", _zero())).alias("profit"),
            )
        )
        per_outlet = _outlet_id(wh, lines, table, key, id_column).groupBy("outlet_id").agg(
            F.sum("sales").alias("sales"), F.sum("returns").alias("returns"), F.sum("profit").alias("profit")
        )
        parts.append(
            per_outlet.select(
                F.lit(label).alias("channel"), F.concat(F.lit(prefix), F.col("outlet_id")).alias("id"), "sales", "returns", "profit"
            )
        )
    return _rollup_ledger(parts)
