"""Small checks of the relational behaviour the analyses rely on."""

import datetime
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import first_chars, safe_ratio
from ledgerline.functions.ordering import top
from ledgerline.operators.groups import with_global_aggregate, with_group_mean, with_group_total
from ledgerline.operators.hierarchy import rank_within_parent, rollup_sums
from ledgerline.plans.cohorts import channel_presence


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_filters_between_in_prefix_and_null(spark):
    df = spark.createDataFrame([(1, "Kalo"), (5, " Kalo"), (10, None), (None, "Ka")], "x int, s string")
    assert rows(df.filter(F.col("x").between(1, 5)).select("x").orderBy("x")) == [(1,), (5,)]
    assert rows(df.filter(F.col("x").isin([5, 10])).select("x").orderBy("x")) == [(5,), (10,)]
    assert rows(df.filter(F.col("s").startswith("Ka")).select("s").orderBy("s")) == [("Ka",), ("Kalo",)]
    assert rows(df.filter(F.col("s").isNull()).select("x")) == [(10,)]


def test_group_mean_ignores_null_keys_unless_asked(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 10), (None, 20)], "k string, v int")
    strict = with_group_mean(df, ["k"], "v", "m", null_safe=False)
    assert sorted(rows(strict.select("k", "m"))) == [("a", 2.0), ("a", 2.0)]
    grouped = with_group_mean(df, ["k"], "v", "m")
    assert sorted(rows(grouped.select("v", "m"))) == [(1, 2.0), (3, 2.0), (10, 15.0), (20, 15.0)]
    share = with_group_total(df, ["k"], "v", "t").select("v", (F.col("v") / F.col("t")).alias("share"))
    assert sorted(rows(share))[0] == (1, 0.25)


def test_one_row_aggregate_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], "v decimal(7,2)")
    df = spark.createDataFrame([(1,)], "x int")
    assert rows(with_global_aggregate(df, "mean", F.avg("v"), source=empty)) == [(1, None)]
    assert rows(empty.agg(F.count(F.lit(1)), F.sum("v"))) == [(0, None)]


def test_joins_keep_or_drop_rows_as_declared(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z")], "k int, r string")
    assert sorted(rows(left.join(right, "k", "left_semi").select("l"))) == [("a",)]
    assert sorted(rows(left.join(right, "k", "left_anti").select("l"))) == [("b",), ("c",)]
    assert len(rows(left.join(right, "k", "left"))) == 4
    full = left.join(right, "k", "full").select(F.coalesce("l", F.lit("-")), F.coalesce("r", F.lit("-")))
    assert sorted(rows(full)) == [("-", "z"), ("a", "x"), ("a", "y"), ("b", "-"), ("c", "-")]
    theta = left.alias("a").join(right.alias("b"), (F.col("a.k") == F.col("b.k")) & (F.col("b.r") > "x"))
    assert rows(theta.select("l", "r")) == [("a", "y")]
    zips = spark.createDataFrame([("12345",), ("12999",)], "z string")
    stores = spark.createDataFrame([("12000",)], "s string")
    assert len(rows(zips.join(stores, first_chars("z", 2) == first_chars("s", 2)))) == 2


def test_set_operations_match_nulls(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2), ("x", 2)], "n string, v int")
    b = spark.createDataFrame([(None, 1)], "n string, v int")
    assert rows(a.intersect(b)) == [(None, 1)]
    assert rows(a.subtract(b)) == [("x", 2)]
    assert len(rows(a.unionByName(b))) == 4 and len(rows(a.unionByName(b).distinct())) == 2
    tagged = a.withColumn("channel", F.lit("store")).unionByName(b.withColumn("channel", F.lit("web")))
    flags = channel_presence(tagged, ["n", "v"], ("store", "web"))
    assert sorted(rows(flags), key=lambda r: r[1]) == [(None, 1, True, True), ("x", 2, True, False)]


def test_rollup_levels_and_ranks_within_parent(spark):
    df = spark.createDataFrame([("A", "a1", 5), ("A", "a2", 3), ("B", "b1", 3), (None, "n", 1)], "c string, k string, v int")
    rolled = rollup_sums(df, ["c", "k"], {"total": "v"})
    ranked = rolled.withColumn("rk", rank_within_parent("c", "k", "total", descending=True))
    got = {(r["c"], r["k"], r["__level"]): (r["total"], r["rk"]) for r in ranked.collect()}
    assert got[(None, None, 2)] == (12, 1)
    assert got[("A", None, 1)] == (8, 1) and got[("B", None, 1)] == (3, 2) and got[(None, None, 1)] == (1, 3)
    assert got[("A", "a1", 0)] == (5, 1) and got[("A", "a2", 0)] == (3, 2) and got[("B", "b1", 0)] == (3, 1)


def test_windows_rank_ties_running_values_and_neighbours(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 5), (4, None)], "d int, v int")
    ranked = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())))
    assert rows(ranked.orderBy("d").select("r")) == [(2,), (2,), (4,), (1,)]
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    out = df.select("d", F.sum("v").over(running), F.max("v").over(running), F.lag("v").over(Window.orderBy("d")))
    assert rows(out.orderBy("d")) == [(1, 10, 10, None), (2, 20, 10, 10), (3, 25, 10, 10), (4, 25, 10, 5)]


def test_sort_nulls_largest_and_top_k(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert rows(top(df, None, "x")) == [(1,), (3,), (None,)]
    assert rows(top(df, 2, "-x")) == [(None,), (3,)]


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("abcdef", None, Decimal("2.345"), 7, 0, datetime.date(2000, 2, 28))],
        "s string, n string, m decimal(7,3), a int, z int, d date",
    )
    out = df.select(
        F.substring("s", 2, 3),
        F.concat(F.coalesce("n", F.lit("")), F.lit(", "), F.upper("s")),
        F.round("m", 2),
        F.abs(F.lit(-3)),
        safe_ratio("a", "z"),
        (F.col("a") / 2),
        F.date_add("d", 30),
        F.datediff(F.date_add("d", 2), "d"),
        F.col("m").cast("int"),
    )
    assert rows(out) == [("bcd", ", ABCDEF", Decimal("2.35"), 3, None, 3.5, datetime.date(2000, 3, 29), 2, 2)]
