"""Ranks, buyers, statistics and totals against plain counts, however lines are delivered."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.channels import CHANNELS
from ledgerline.plans import customer_value, revenue_share, star_summaries, summaries
from ledgerline.schema import PARTITION_KEYS
from ledgerline.sources import Warehouse


def test_customers_are_ranked_as_in_one_sorted_list(spark, sf001):
    paid = defaultdict(Decimal)
    wh = Warehouse(spark, sf001)
    for channel in CHANNELS:
        for customer, amount in wh[channel.sales_table].select(channel.s("customer_sk"), channel.s("net_paid")).collect():
            if customer is not None:
                paid[customer] += amount or 0
    total = sum(paid.values())
    found = {row["customer_sk"]: row for row in customer_value.rank_customers_by_value(spark, sf001).collect()}
    assert set(found) == set(paid)
    for customer, amount in paid.items():
        running = sum(other for other in paid.values() if other >= amount)
        row = found[customer]
        assert (row["paid"], row["value_rank"], row["running_paid"]) == (amount, 1 + sum(other > amount for other in paid.values()), running)
        assert abs(row["running_share"] - float(running / total)) < 1e-12


def test_a_shared_amount_is_one_row_in_the_sort(spark):
    rows = spark.range(5000).select("id", F.expr("if(id < 4000, 0, id % 7 - 3)").cast("decimal(17,2)").alias("amount"))
    found = {(row["amount"], row["value_rank"], row["running"]) for row in customer_value.rank_by_amount(rows, "amount").collect()}
    counts = {Decimal(value): sum(1 for n in range(4000, 5000) if n % 7 - 3 == value) + 4000 * (value == 0) for value in range(-3, 4)}
    want, before, running = set(), 0, Decimal(0)
    for value in sorted(counts, reverse=True):
        running += value * counts[value]
        want.add((value, before + 1, running))
        before += counts[value]
    assert found == want
    assert customer_value.rank_by_amount(rows.limit(0), "amount").count() == 0


def test_buyers_of_every_period_are_counted_once(spark, sf001, scratch):
    wh = Warehouse(spark, sf001)
    dates = {row["d_date_sk"]: row["d_date"] for row in wh["date_dim"].select("d_date_sk", "d_date").collect()}
    want = defaultdict(set)
    for channel in CHANNELS:
        for day, customer in wh[channel.sales_table].select(channel.s("sold_date_sk"), channel.s("customer_sk")).collect():
            if customer is not None and day in dates:
                date = dates[day]
                periods = {
                    "day": date, "month": date.replace(day=1), "quarter": date.replace(month=(date.month - 1) // 3 * 3 + 1, day=1),
                    "year": date.replace(month=1, day=1), "total": None,
                }
                for level, start in periods.items():
                    want[channel.name, level, start].add(customer)
                    want["all", level, start].add(customer)
    found = {tuple(row)[:3]: row["buyers"] for row in customer_value.count_buyers_by_period(spark, sf001, f"{scratch}/buyers").collect()}
    assert found == {key: len(customers) for key, customers in want.items()}


def test_statistics_of_days_add_up_to_those_of_the_table(spark, sf001, scratch):
    wh = Warehouse(spark, sf001)
    first, second, again = ({}, {}, {})
    for table, key in PARTITION_KEYS.items():
        day = F.col(key)
        first[table] = wh[table].where(day < 2451800)
        second[table] = wh[table].where((day >= 2451800) | day.isNull())
        again[table] = wh[table].where(day.between(2451700, 2451900))  # days that arrive once more
    for number, arrived in enumerate((first, second, again)):
        found = summaries.refresh_column_statistics(spark, arrived, scratch, number)
    rows = {(row["table_name"], row["column_name"]): row for row in found.collect()}
    assert len(rows) == sum(len(wh[table].columns) for table in PARTITION_KEYS)
    for table in PARTITION_KEYS:
        for name in wh[table].columns:
            value = F.col(name)
            plain = wh[table].agg(F.count("*"), F.count("*") - F.count(value), F.min(value).cast("string"), F.max(value).cast("string"), F.count_distinct(value)).first()
            row = rows[table, name]
            assert (row["row_count"], row["null_count"], row["min_value"], row["max_value"]) == tuple(plain)[:4]
            assert abs(row["approx_distinct"] - plain[4]) <= 0.05 * plain[4]


def test_totals_don_t_depend_on_deliveries_and_answer_analyses(spark, sf001, scratch):
    wh = Warehouse(spark, sf001)
    morning, rest = {}, {}
    for channel in CHANNELS:
        early = F.coalesce(channel.sc("sold_time_sk") < 43200, F.lit(False))
        morning[channel.sales_table], rest[channel.sales_table] = wh[channel.sales_table].where(early), wh[channel.sales_table].where(~early)
    summaries.add_to_daily_totals(spark, morning, f"{scratch}/two", 0)
    for _ in range(2):  # a delivery that is run again counts once
        split = summaries.add_to_daily_totals(spark, rest, f"{scratch}/two", 1)
    whole = summaries.add_to_daily_totals(spark, {c.sales_table: wh[c.sales_table] for c in CHANNELS}, f"{scratch}/one", 0)
    assert split.count() == whole.count() and split.exceptAll(whole).count() == 0
    assert split.agg(F.sum("line_count")).first()[0] == sum(wh[c.sales_table].count() for c in CHANNELS)
    stored = summaries.with_totals_as_sales(wh, f"{scratch}/two")
    jobs = [
        revenue_share.web_revenue_share, revenue_share.catalog_revenue_share, revenue_share.store_revenue_share,
        star_summaries.category_revenue, star_summaries.brand_revenue, star_summaries.manager_brand_revenue,
    ]
    for job in jobs:
        assert job(spark, stored).collect() == job(spark, sf001).collect()
