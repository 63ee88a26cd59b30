"""Net sales, pairs of items, and reads of partitioned tables that skip days."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from ledgerline.channels import CHANNELS
from ledgerline.plans import build, pairs, settlement, star_summaries
from ledgerline.sources import Warehouse
from tests.builders import write_warehouse


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_returns_are_set_off_once(spark, scratch):
    sale = lambda item, ticket, n, price: {"ss_item_sk": item, "ss_ticket_number": ticket, "ss_quantity": n, "ss_ext_sales_price": price, "ss_customer_sk": 7}
    back = lambda item, ticket, n, amount: {"sr_item_sk": item, "sr_ticket_number": ticket, "sr_return_quantity": n, "sr_return_amt": amount}
    sales = [sale(1, 1, 5, Decimal(10)), sale(1, 1, 5, Decimal(10)), sale(2, 1, 3, None), sale(3, 1, None, Decimal(4)), sale(1, 2, 1, Decimal(1))]
    returns = [back(1, 1, 2, Decimal("4.50")), back(1, 1, 2, Decimal("4.50")), back(2, 1, None, Decimal(1)), back(3, 1, 9, Decimal(9)), back(9, 9, 1, Decimal(1))]
    source = write_warehouse(spark, f"{scratch}/shop", {"store_sales": sales, "store_returns": returns})
    for _ in range(2):
        found = settlement.settle_returns(spark, source, "t_settled", f"{scratch}/db", buckets=4).collect()
    rows = {(row.item_sk, row.order_number): (row.returned, row.net_quantity, row.net_amount) for row in found}
    assert len(found) == 4
    assert rows == {(1, 1): (True, 3, Decimal("5.50")), (2, 1): (True, 3, None), (3, 1): (True, None, Decimal(-5)), (1, 2): (False, 1, Decimal(1))}
    assert [row.item_sk for row in spark.table("t_settled.unsettled_returns").collect()] == [9]
    account = {row["channel"]: tuple(row)[1:] for row in spark.table("t_settled.returns_account").collect()}
    assert account == {"store": (5, 3, 1, 1), "catalog": (0, 0, 0, 0), "web": (0, 0, 0, 0)}


def test_matching_again_moves_neither_sales_nor_returns(spark, sf001, scratch):
    settlement.settle_returns(spark, sf001, "t_buckets", f"{scratch}/db", buckets=4)
    assert "Exchange" in plan_of(spark.range(9).groupBy(F.expr("id % 3")).count())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for channel in CHANNELS:
            assert "Exchange" not in plan_of(settlement.match_returns(spark, "t_buckets", channel))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pairs_equal_a_plain_count(spark, sf001):
    wh = Warehouse(spark, sf001)
    names = {row["i_item_sk"]: row["i_item_id"] for row in wh["item"].collect()}
    orders = defaultdict(set)
    for channel in CHANNELS:
        for item, number in wh[channel.sales_table].select(channel.s("item_sk"), channel.s("order_number")).collect():
            if names.get(item) is not None:
                orders[channel.name, number].add(names[item])
    single, together = Counter(), Counter()
    for items in orders.values():
        single.update(items)
        together.update(combinations(sorted(items), 2))
    found = {(row["item_a"], row["item_b"]): row for row in pairs.items_bought_together(spark, sf001).collect()}
    assert {pair: row["orders_together"] for pair, row in found.items()} == together
    for (a, b), row in found.items():
        assert (row["orders_a"], row["orders_b"]) == (single[a], single[b])
        assert abs(row["lift"] - together[a, b] * len(orders) / (single[a] * single[b])) < 1e-9 * row["lift"]


def test_analyses_of_partitioned_tables_skip_days(spark, sf001, scratch):
    build.build_warehouse(spark, sf001, "t_pruned", f"{scratch}/db", tables=("store_sales", "item", "date_dim"))
    for job in (star_summaries.brand_revenue, star_summaries.category_revenue, star_summaries.brand_by_year):
        stored = job(spark, "t_pruned")
        assert "dynamicpruning" in plan_of(stored)
        assert stored.collect() == job(spark, sf001).collect()
