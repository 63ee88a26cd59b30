"""Growth: period-over-period ratios per customer, county, store week or product group."""

from __future__ import annotations

from decimal import Decimal

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, CHANNELS, STORE, WEB
from ledgerline.functions.columns import as_double, safe_ratio
from ledgerline.functions.ordering import top
from ledgerline.sources import Warehouse

AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "stddev_samp": F.stddev_samp,
}

WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
WEEKDAY_PREFIX = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")

CUSTOMER_ATTRIBUTES = [
    "c_first_name",
    "c_last_name",
    "c_preferred_cust_flag",
    "c_birth_country",
    "c_login",
    "c_email_address",
]


def _partials(aggregate: str, value: Column) -> dict[str, Column]:
    """Per-key partial aggregates from which ``aggregate`` over a union of keys can be finished exactly."""
    present = value.isNotNull()
    if aggregate in ("sum", "min", "max"):
        return {"p": AGGREGATES[aggregate](value)}
    if aggregate == "avg":
        return {"s": F.sum(value), "n": F.count(value)}
    if aggregate == "stddev_samp":
        return {"s": F.sum(value), "q": F.sum(F.when(present, value * value)), "n": F.count(value)}
    raise ValueError(f"unknown aggregate {aggregate!r}")


def _finish(aggregate: str, hit: Column) -> Column:
    """Combine the partials of the rows selected by ``hit``."""
    if aggregate in ("sum", "min", "max"):
        return AGGREGATES[aggregate](F.when(hit, F.col("p")))
    n = F.sum(F.when(hit, F.col("n")))
    s = F.sum(F.when(hit, F.col("s")))
    if aggregate == "avg":
        return as_double(s) / as_double(F.nullif(n, F.lit(0)))
    q = F.sum(F.when(hit, F.col("q")))
    # Exact decimal moments; the sample variance is (n * q - s^2) / (n * (n - 1)).
    return F.when(n > 1, F.sqrt(as_double(n * q - s * s) / as_double(n * (n - 1))))


def yearly_customer_totals(
    wh: Warehouse, values: dict, year: int, attributes: list[str], aggregate: str = "sum"
) -> DataFrame:
    """Per customer business id and attributes: an aggregate of a line value for every (channel, year) of
    ``year`` and ``year + 1``, as columns ``<channel><1|2>_total`` with ``<channel><1|2>_lines`` counting
    the lines behind it.

    ``values`` maps a :class:`~ledgerline.channels.Channel` to its line value
    column. The lines of all channels and both years are first reduced to
    exact partial aggregates per (customer key, channel, year) - partial
    aggregation collapses a customer's many lines, such as the house
    account's, before any shuffle - and only those few rows are joined to the
    customers and finished per business id and attributes.
    """
    frames = []
    for channel, value in values.items():
        frames.append(
            wh[channel.sales_table].select(
                F.lit(channel.name).alias("channel"),
                channel.sc("customer_sk").alias("customer_sk"),
                channel.sc("sold_date_sk").alias("sold_date_sk"),
                value.alias("value"),
            )
        )
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    dates = wh["date_dim"].filter(F.col("d_year").isin(year, year + 1)).select("d_date_sk", "d_year")
    partials = _partials(aggregate, F.col("value"))
    per_key = (
        lines.join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
        .groupBy("customer_sk", "channel", "d_year")
        .agg(*[c.alias(n) for n, c in partials.items()], F.count(F.lit(1)).alias("lines"))
    )
    customers = wh["customer_dim"].select("c_customer_sk", "c_customer_id", *attributes)
    aggs = []
    for channel in values:
        for n, yr in ((1, year), (2, year + 1)):
            hit = (F.col("channel") == channel.name) & (F.col("d_year") == yr)
            aggs.append(_finish(aggregate, hit).alias(f"{channel.name}{n}_total"))
            aggs.append(F.coalesce(F.sum(F.when(hit, F.col("lines"))), F.lit(0)).alias(f"{channel.name}{n}_lines"))
    return (
        per_key.join(customers, F.col("customer_sk") == F.col("c_customer_sk"))
        .groupBy("c_customer_id", *attributes)
        .agg(*aggs)
    )


def grows_more(later: Column, earlier: Column, other_later: Column, other_earlier: Column, exact: bool = True) -> Column:
    """Whether ``later / earlier`` exceeds the other ratio, for positive earlier amounts.

    The ratios are multiplied out, so that equal growth of decimal sums never counts as more. Means and
    deviations, which aren't ``exact``, must differ by more than their rounding.
    """
    own, other = later * other_earlier, other_later * earlier
    return own > other if exact else own - other > F.abs(other) * 1e-12


def growth_leaders(totals: DataFrame, leader: str, others: list[str], attributes: list[str], exact: bool = True) -> DataFrame:
    """Customer rows whose ``leader`` channel growth beats every other channel's, with the attributes of the
    store second-year group (columns ``customer_id`` and ``store2_<attribute>``).

    Each (channel, year) total is matched with the others on the business id
    alone, so an id held by customers with different attributes yields every
    combination of their groups. Ids with a single attribute group (almost
    all) are judged on their own row; only ids with several groups go
    through the combining self-join, which therefore stays small.
    """
    channels = [leader, *[o for o in others if o != leader]]
    if "store" not in channels:
        channels.append("store")
    slots = [f"{ch}{n}" for ch in channels for n in (1, 2)]
    condition = None
    for ch in channels:
        part = F.col(f"{ch}1_total") > 0
        condition = part if condition is None else condition & part
    for other in others:
        if other != leader:
            amounts = [F.col(f"{channel}{n}_total") for channel in (leader, other) for n in (2, 1)]
            condition = condition & grows_more(*amounts, exact=exact)

    groups = totals.withColumn("__groups", F.count(F.lit(1)).over(Window.partitionBy("c_customer_id")))
    present = reduce(lambda a, b: a & b, [F.col(f"{slot}_lines") > 0 for slot in slots])
    single = groups.filter((F.col("__groups") == 1) & present & condition).select(
        F.col("c_customer_id").alias("customer_id"), *[F.col(a).alias(f"store2_{a}") for a in attributes]
    )
    several = groups.filter(F.col("__groups") > 1)
    joined = None
    for slot in slots:
        part = several.filter(F.col(f"{slot}_lines") > 0).select(
            F.col("c_customer_id").alias(f"{slot}_id"),
            *[F.col(a).alias(f"{slot}_{a}") for a in attributes],
            F.col(f"{slot}_total").alias(f"{slot}_total"),
        )
        joined = part if joined is None else joined.join(part, F.col(f"{slots[0]}_id") == F.col(f"{slot}_id"))
    combined = joined.filter(condition).select(
        F.col("store2_id").alias("customer_id"), *[F.col(f"store2_{a}") for a in attributes]
    )
    return single.unionByName(combined)


def catalog_growth_leaders(
    spark: SparkSession, source: str, year: int = 2001, attribute: str = "c_email_address"
) -> DataFrame:
    """Customers whose catalog year-on-year growth beats both their store and web growth."""
    wh = Warehouse(spark, source)
    # Twice the line value, which grows as the value does and needs no rounding.
    values = {
        c: (c.sc("ext_list_price") - c.sc("ext_wholesale_cost") - c.sc("ext_discount_amt")) + c.sc("ext_sales_price")
        for c in CHANNELS
    }
    totals = yearly_customer_totals(wh, values, year, CUSTOMER_ATTRIBUTES)
    matched = growth_leaders(totals, "catalog", ["store", "web"], CUSTOMER_ATTRIBUTES)
    suffix = attribute[2:] if attribute.startswith("c_") else attribute
    out = matched.select(
        "customer_id",
        F.col("store2_c_first_name").alias("customer_first_name"),
        F.col("store2_c_last_name").alias("customer_last_name"),
        F.col(f"store2_{attribute}").alias(f"customer_{suffix}"),
    )
    return top(out, 100, *out.columns)


def web_growth_leaders(spark: SparkSession, source: str, year: int = 1998, attribute: str = "c_login") -> DataFrame:
    """Customers whose web year-on-year growth of list price less discount beats their store growth."""
    wh = Warehouse(spark, source)
    values = {c: c.sc("ext_list_price") - c.sc("ext_discount_amt") for c in (STORE, WEB)}
    totals = yearly_customer_totals(wh, values, year, CUSTOMER_ATTRIBUTES)
    matched = growth_leaders(totals, "web", ["store"], CUSTOMER_ATTRIBUTES)
    suffix = attribute[2:] if attribute.startswith("c_") else attribute
    out = matched.select(
        "customer_id",
        F.col("store2_c_first_name").alias("customer_first_name"),
        F.col("store2_c_last_name").alias("customer_last_name"),
        F.col(f"store2_{attribute}").alias(f"customer_{suffix}"),
    )
    return top(out, 100, *out.columns)


def web_payment_growth(
    spark: SparkSession, source: str, year: int = 1998, aggregate: str = "stddev_samp", order=(3, 1, 2)
) -> DataFrame:
    """Customers whose web year-on-year growth of an aggregate of net paid beats their store growth."""
    wh = Warehouse(spark, source)
    values = {c: c.sc("net_paid") for c in (STORE, WEB)}
    attributes = ["c_first_name", "c_last_name"]
    totals = yearly_customer_totals(wh, values, year, attributes, aggregate)
    matched = growth_leaders(totals, "web", ["store"], attributes, exact=aggregate not in ("avg", "stddev_samp"))
    out = matched.select(
        "customer_id",
        F.col("store2_c_first_name").alias("customer_first_name"),
        F.col("store2_c_last_name").alias("customer_last_name"),
    )
    sort = [out.columns[i - 1] for i in order]
    return top(out, 100, *sort, *[c for c in out.columns if c not in sort])


def county_web_growth(spark: SparkSession, source: str, year: int = 2000, order_by: str = "d_year") -> DataFrame:
    """Counties where web revenue grew faster than store revenue from Q1 to Q2 and from Q2 to Q3.

    Both channels and all three quarters are summed in one conditional
    aggregation per county.
    """
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter((F.col("d_year") == year) & F.col("d_qoy").between(1, 3)).select("d_date_sk", "d_qoy")
    addresses = wh["customer_address"].select("ca_address_sk", "ca_county")
    frames = [
        wh[c.sales_table].select(
            F.lit(c.name).alias("channel"),
            c.sc("sold_date_sk").alias("sold_date_sk"),
            c.sc("addr_sk").alias("addr_sk"),
            c.sc("ext_sales_price").alias("price"),
        )
        for c in (STORE, WEB)
    ]
    lines = (
        frames[0].unionByName(frames[1])
        .join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
        .join(addresses, F.col("addr_sk") == F.col("ca_address_sk"))
        .filter(F.col("ca_county").isNotNull())
    )
    aggs = []
    for ch in ("store", "web"):
        for q in (1, 2, 3):
            hit = (F.col("channel") == ch) & (F.col("d_qoy") == q)
            aggs.append(F.sum(F.when(hit, F.col("price"))).alias(f"{ch}_q{q}"))
            aggs.append(F.count(F.when(hit, 1)).alias(f"{ch}_n{q}"))
    per_county = lines.groupBy("ca_county").agg(*aggs)
    present = None
    for ch in ("store", "web"):
        for q in (1, 2, 3):
            part = F.col(f"{ch}_n{q}") > 0
            present = part if present is None else present & part

    def growth(ch: str, a: int, b: int) -> Column:
        return F.when(F.col(f"{ch}_q{a}") > 0, safe_ratio(F.col(f"{ch}_q{b}"), F.col(f"{ch}_q{a}")))

    def web_ahead(a: int, b: int) -> Column:
        started = (F.col(f"web_q{a}") > 0) & (F.col(f"store_q{a}") > 0)
        return started & grows_more(*[F.col(f"{channel}_q{q}") for channel in ("web", "store") for q in (b, a)])

    out = per_county.filter(present & web_ahead(1, 2) & web_ahead(2, 3)).select(
        "ca_county",
        F.lit(year).cast("int").alias("d_year"),
        growth("web", 1, 2).alias("web_q1_q2_increase"),
        growth("store", 1, 2).alias("store_q1_q2_increase"),
        growth("web", 2, 3).alias("web_q2_q3_increase"),
        growth("store", 2, 3).alias("store_q2_q3_increase"),
    )
    return top(out, None, order_by, "ca_county")


def _weekday_sums(lines: DataFrame, keys: list[str], value: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col("d_day_name") == day, F.col(value))).alias(f"{p}_sales")
            for day, p in zip(WEEKDAYS, WEEKDAY_PREFIX)
        ]
    )


def weekday_growth(spark: SparkSession, source: str, year: int = 2000) -> DataFrame:
    """Web plus catalog revenue per week and weekday, divided by the same figure 53 weeks later, to two places.

    A result row repeats once per pair of calendar days of the two weeks
    (up to 49 times), as the week totals are matched through the calendar.
    """
    wh = Warehouse(spark, source)
    weeks = wh["date_dim"].filter(F.col("d_year").isin(year, year + 1)).select("d_week_seq").distinct()
    days = wh["date_dim"].select("d_date_sk", "d_week_seq", "d_day_name").join(weeks, "d_week_seq", "left_semi")
    frames = [
        wh[c.sales_table].select(c.sc("sold_date_sk").alias("sold_date_sk"), c.sc("ext_sales_price").alias("price"))
        for c in (WEB, CATALOG)
    ]
    weekly = _weekday_sums(
        frames[0].unionByName(frames[1]).join(days, F.col("sold_date_sk") == F.col("d_date_sk")), ["d_week_seq"], "price"
    )
    calendar = wh["date_dim"].select("d_week_seq", "d_year")
    first = weekly.join(calendar.filter(F.col("d_year") == year), "d_week_seq").select(
        F.col("d_week_seq").alias("d_week_seq1"), *[F.col(f"{p}_sales").alias(f"{p}1") for p in WEEKDAY_PREFIX]
    )
    second = weekly.join(calendar.filter(F.col("d_year") == year + 1), "d_week_seq").select(
        F.col("d_week_seq").alias("d_week_seq2"), *[F.col(f"{p}_sales").alias(f"{p}2") for p in WEEKDAY_PREFIX]
    )
    pairs = first.join(second, F.col("d_week_seq1") == F.col("d_week_seq2") - 53)
    ratios = [
        F.round(F.when(F.col(f"{p}2") != 0, F.col(f"{p}1") / F.col(f"{p}2")), 2).cast("double").alias(f"{p}_ratio")
        for p in WEEKDAY_PREFIX
    ]
    return top(pairs.select("d_week_seq1", *ratios), None, "d_week_seq1")


def store_weekday_growth(spark: SparkSession, source: str, month_seq: int = 1184) -> DataFrame:
    """Store sales per store, week and weekday, divided by the same figure 52 weeks later."""
    wh = Warehouse(spark, source)
    calendar = wh["date_dim"]
    weeks = calendar.filter(F.col("d_month_seq").between(month_seq, month_seq + 23)).select("d_week_seq").distinct()
    days = calendar.select("d_date_sk", "d_week_seq", "d_day_name").join(weeks, "d_week_seq", "left_semi")
    lines = wh["store_sales"].select("ss_sold_date_sk", "ss_store_sk", "ss_sales_price").join(
        days, F.col("ss_sold_date_sk") == F.col("d_date_sk")
    )
    weekly = _weekday_sums(lines, ["d_week_seq", "ss_store_sk"], "ss_sales_price")
    stores = wh["store"].select("s_store_sk", "s_store_id", "s_store_name")

    def side(first_month: int, n: int) -> DataFrame:
        in_range = calendar.filter(F.col("d_month_seq").between(first_month, first_month + 11)).select("d_week_seq")
        cols = [F.col("d_week_seq").alias(f"d_week_seq{n}"), F.col("s_store_id").alias(f"s_store_id{n}")]
        if n == 1:
            cols.append(F.col("s_store_name").alias("s_store_name1"))
        return (
            weekly.join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
            .join(in_range, "d_week_seq")
            .select(*cols, *[F.col(f"{p}_sales").alias(f"{p}{n}") for p in WEEKDAY_PREFIX])
        )

    pairs = side(month_seq, 1).join(
        side(month_seq + 12, 2),
        (F.col("s_store_id1") == F.col("s_store_id2")) & (F.col("d_week_seq1") == F.col("d_week_seq2") - 52),
    )
    ratios = [safe_ratio(F.col(f"{p}1"), F.col(f"{p}2")).alias(f"{p}_ratio") for p in WEEKDAY_PREFIX]
    out = pairs.select("s_store_name1", "s_store_id1", "d_week_seq1", *ratios)
    return top(out, 100, *out.columns)


def declining_products(spark: SparkSession, source: str, category: str = "Home", year: int = 2002) -> DataFrame:
    """Brand, class, category and manufacturer groups whose units net of returns over all channels fell below 90%
    of the year before.

    Identical detail lines (across all channels) count once, as the channel
    details are united with duplicates removed before they are summed.
    """
    wh = Warehouse(spark, source)
    dates = wh["date_dim"].filter(F.col("d_year").isin(year - 1, year)).select("d_date_sk", "d_year")
    items = wh["item"].filter(F.col("i_category") == category).select(
        "i_item_sk", "i_brand_id", "i_class_id", "i_category_id", "i_manufact_id"
    )
    zero_money = F.lit(Decimal("0.00")).cast("decimal(7,2)")
    details = None
    for c in (CATALOG, STORE, WEB):
        returns = wh[c.returns_table].select(
            c.rc("order_number").alias("r_order"),
            c.rc("item_sk").alias("r_item"),
            c.rc("return_quantity").alias("r_qty"),
            c.rc("return_amt").alias("r_amt"),
        )
        part = (
            wh[c.sales_table].select(c.s("sold_date_sk"), c.s("item_sk"), c.s("order_number"), c.s("quantity"), c.s("ext_sales_price"))
            .join(items, c.sc("item_sk") == F.col("i_item_sk"))
            .join(dates, c.sc("sold_date_sk") == F.col("d_date_sk"))
            .join(returns, (c.sc("order_number") == F.col("r_order")) & (c.sc("item_sk") == F.col("r_item")), "left")
            .select(
                "d_year", "i_brand_id", "i_class_id", "i_category_id", "i_manufact_id",
                (c.sc("quantity") - F.coalesce(F.col("r_qty"), F.lit(0))).alias("sales_cnt"),
                (c.sc("ext_sales_price") - F.coalesce(F.col("r_amt"), zero_money)).alias("sales_amt"),
            )
        )
        details = part if details is None else details.unionByName(part)
    groups = ["i_brand_id", "i_class_id", "i_category_id", "i_manufact_id"]
    totals = details.distinct().groupBy("d_year", *groups).agg(
        F.sum("sales_cnt").alias("sales_cnt"), F.sum("sales_amt").alias("sales_amt")
    )
    curr = totals.filter(F.col("d_year") == year).select(
        *[F.col(g).alias(f"c_{g}") for g in groups], F.col("sales_cnt").alias("curr_cnt"), F.col("sales_amt").alias("curr_amt")
    )
    prev = totals.filter(F.col("d_year") == year - 1).select(
        *groups, F.col("sales_cnt").alias("prev_cnt"), F.col("sales_amt").alias("prev_amt")
    )
    cond = None
    for g in groups:
        part = F.col(g) == F.col(f"c_{g}")
        cond = part if cond is None else cond & part
    paired = prev.join(curr, cond).filter(
        F.when(F.col("prev_cnt") != 0, as_double("curr_cnt") / as_double("prev_cnt")) < 0.9
    )
    out = paired.select(
        F.lit(year - 1).cast("int").alias("prev_year"),
        F.lit(year).cast("int").alias("year"),
        *groups,
        F.col("prev_cnt").alias("prev_yr_cnt"),
        F.col("curr_cnt").alias("curr_yr_cnt"),
        (F.col("curr_cnt") - F.col("prev_cnt")).alias("sales_cnt_diff"),
        (F.col("curr_amt") - F.col("prev_amt")).alias("sales_amt_diff"),
    )
    return top(out, 100, "sales_cnt_diff", "sales_amt_diff", *groups)
