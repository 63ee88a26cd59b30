"""Facts made to meet their declared keys: repeated rows go, orphans are set aside with their reasons.

Spark takes declared keys on trust, so joins and counts go wrong where data breaks them. Sales are cleaned
before returns, as a return is an orphan too if its sale was not kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerline.plans.audits import present_foreign_keys
from ledgerline.schema import PRIMARY_KEYS, schema_of
from ledgerline.session import work_root
from ledgerline.sources import Warehouse

#: Facts in the order of their dependency, and the tables that their keys point to.
FACTS = ("store_sales", "catalog_sales", "web_sales", "inventory", "store_returns", "catalog_returns", "web_returns")
PARENTS = ("date_dim", "item", "store", "customer_dim", "customer_address", "ship_mode", "warehouse", "call_center", "web_site")


def orphan_keys(fact: DataFrame, keys: list[tuple[str, str]], wh: Warehouse) -> DataFrame:
    """``column_name, key`` for values in the fact that their dimension lacks; ``keys`` names columns and dimensions.

    Each task sends every value once, so a key that most rows share costs no more than a rare one.
    """
    values = [F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), F.col(column).alias("key")) for column, parent in keys]
    used = fact.select(F.inline(F.array(*values))).where("key is not null").distinct()
    parents = [wh[parent].select(F.lit(parent).alias("parent"), F.col(PRIMARY_KEYS[parent][0]).alias("key")) for parent in sorted({p for _, p in keys})]
    return used.join(reduce(DataFrame.union, parents), ["parent", "key"], "left_anti").select("column_name", "key")


def mark_orphans(fact: DataFrame, orphans: DataFrame, sales: DataFrame | None, sale_key: tuple[str, ...]) -> DataFrame:
    """Add ``broken_keys``, the names of the keys that a row breaks.

    ``orphans`` are stored values of :func:`orphan_keys`; as their size is known, Spark broadcasts them if they are few.
    ``sales`` has the item and number of the kept sales, under the names in ``sale_key``, if the fact holds returns.
    """
    marks = []
    for column in sorted(row[0] for row in orphans.select("column_name").distinct().collect()):  # names of columns
        of_column = orphans.where(F.col("column_name") == column).select(F.col("key").alias(f"__{column}"))
        fact = fact.join(of_column, F.col(column) == F.col(f"__{column}"), "left")
        marks.append(F.when(F.col(f"__{column}").isNotNull(), F.lit(column)))
    if sales is not None:
        fact = fact.join(sales.withColumn("__sold", F.lit(True)), list(sale_key), "left")
        marks.append(F.when(F.col("__sold").isNull(), F.lit(",".join(sale_key))))
    names = F.array_compact(F.array(*marks)) if marks else F.array().cast(ArrayType(StringType()))
    return fact.withColumn("broken_keys", names)


def enforce_constraints(
    spark: SparkSession, source: str | Warehouse, database: str = "retail_clean", location: str | None = None
) -> DataFrame:
    """Write each fact's rows that meet the declared keys to ``<database>.<fact>``, and orphans to ``<fact>_orphans``.

    Of rows with one primary key, one stays. A staying row is an orphan if a key that is not null has no row
    in its dimension, or if it is a return without a kept sale; ``broken_keys`` names what it breaks. Dimensions that the
    source lacks are not checked. A second run over the kept rows removes nothing, and one after a stopped run
    replaces what that left.

    Returns ``table_name, input_rows, repeated_rows, orphan_rows, kept_rows`` for each fact; the last three add up to the first.
    """
    wh = Warehouse(spark, source)
    root = location or f"{work_root(spark).rstrip('/')}/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    foreign = present_foreign_keys({*FACTS, *(table for table in PARENTS if wh.has(table))})
    counts = []
    for table in FACTS:
        key, columns = PRIMARY_KEYS[table], schema_of(table).names
        to_dimensions = [(own[0], parent) for child, own, parent in foreign if child == table and len(own) == 1]
        orphan_keys(wh[table], to_dimensions, wh).write.mode("overwrite").parquet(f"{root}/{table}/orphan_keys")
        orphans = spark.read.schema("column_name string, key bigint").parquet(f"{root}/{table}/orphan_keys")
        sales = None
        for child, _, parent in foreign:
            if child == table and parent in FACTS:
                sales = spark.table(f"{database}.{parent}").select([F.col(a).alias(b) for a, b in zip(PRIMARY_KEYS[parent], key)])
        marked = mark_orphans(wh[table].dropDuplicates(list(key)), orphans, sales, key)
        state = F.when(F.size("broken_keys") == 0, "kept").otherwise("orphan").alias("state")
        marked.select(*columns, "broken_keys", state).write.mode("overwrite").partitionBy("state").parquet(f"{root}/{table}/rows")
        for name, part, schema in (
            (table, "kept", schema_of(table)), (f"{table}_orphans", "orphan", schema_of(table).add("broken_keys", ArrayType(StringType())))
        ):
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
            spark.catalog.createTable(f"{database}.{name}", path=f"{root}/{table}/rows/state={part}", source="parquet", schema=schema)
        kept, lost, total = (frame.count() for frame in (spark.table(f"{database}.{table}"), spark.table(f"{database}.{table}_orphans"), wh[table]))
        counts.append((table, total, total - kept - lost, lost, kept))
    return spark.createDataFrame(counts, "table_name string, input_rows bigint, repeated_rows bigint, orphan_rows bigint, kept_rows bigint")
