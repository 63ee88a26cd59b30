"""Table preparation: export, text registration, partitioned and clustered loads, partition recovery.

These jobs write data. Each one replaces its target completely, so a run
that was stopped (or lost executors) is repaired by running it again, and
each returns a small DataFrame describing what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.channels import CHANNELS
from ledgerline.session import settings, work_root
from ledgerline.schema import CLUSTER_KEYS, CORE_TABLES, PARTITION_KEYS, schema_of
from ledgerline.sources import Warehouse
from ledgerline.sources.text import register_text_tables
from ledgerline.sources.writers import replace_table, write_catalog_table, write_table

EXPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("format", StringType(), False),
        StructField("rows_written", LongType(), False),
    ]
)


def export_tables(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    fmt: str = "parquet",
    tables=CORE_TABLES,
    delimiter: str = "|",
    provider: str = "parquet",
    properties: dict | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite each table to ``<root>/<table>`` as text, Parquet or ORC, or to catalog table
    ``<database>.<table>`` (``fmt="catalog"``, by default in ``retail_export``); empty tables are skipped.

    Returns one row per written table with its source row count. Without
    ``root`` the tables go to ``<work root>/export_<fmt>`` (see
    :func:`ledgerline.session.work_root`).
    """
    wh = Warehouse(spark, source)
    if root is None:
        root = f"{work_root(spark).rstrip('/')}/export_{fmt}"
    written = []
    if fmt == "catalog":
        database = database or "retail_export"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for table in tables:
        df = wh[table]
        rows = df.count()
        if rows == 0:
            continue
        if fmt == "catalog":
            write_catalog_table(spark, df, f"{database}.{table}", provider, properties)
        else:
            write_table(df, f"{root}/{table}", fmt, delimiter)
        written.append((table, fmt, rows))
    return spark.createDataFrame(written, EXPORT_SCHEMA)


def register_text_warehouse(
    spark: SparkSession, root: str, database: str, tables=CORE_TABLES, database_location: str | None = None
) -> DataFrame:
    """Register the text directories under ``root`` as typed tables of ``database`` and return store sales."""
    register_text_tables(spark, database, root, tables, database_location=database_location)
    return spark.table(f"{database}.store_sales")


def _create_database(spark: SparkSession, database: str, location: str | None) -> None:
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{clause}")


def partitioned_fact(df: DataFrame, date_key: str) -> DataFrame:
    """The fact with its date key last, rebalanced by that key for a partitioned write.

    A rebalance (rather than a plain repartition) lets adaptive execution
    split a large date, such as the NULL-date rows, over several tasks and
    files instead of writing it from one task.
    """
    others = [c for c in df.columns if c != date_key]
    return df.select(*others, date_key).hint("rebalance", date_key)


def facts_by_day(wh: Warehouse, folder: str, least_rows: int = 2_000_000) -> Warehouse:
    """The data set with its sales and inventory copied to ``folder`` in one partition per date, for many analyses in a row.

    An analysis that joins these facts with some dates then reads those dates only. Rows, columns and types stay as they
    were. Tables of fewer than ``least_rows`` rows aren't copied: reading them whole is quicker than opening a file per date.
    """
    keys = {c.sales_table: PARTITION_KEYS[c.sales_table] for c in CHANNELS} | {"inventory": CLUSTER_KEYS["inventory"]}
    # By default every folder is listed in a task of its own.
    listing = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * wh.spark.sparkContext.defaultParallelism)}
    copies = {}
    for table, key in keys.items():
        if wh.has(table) and wh[table].count() >= least_rows:
            rows, path = wh[table], f"{folder}/{table}"
            partitioned_fact(rows, key).write.partitionBy(key).parquet(path)
            with settings(wh.spark, listing):
                copies[table] = wh.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    return wh.with_tables(**copies)


def load_partitioned_facts(
    spark: SparkSession,
    source: str,
    database: str = "retail_partitioned",
    location: str | None = None,
    fmt: str = "parquet",
    tables=tuple(PARTITION_KEYS),
) -> DataFrame:
    """Rebuild the sales and returns facts as tables partitioned by their date key.

    Rows with a NULL date key go to the default partition. Returns one row
    per (table_name, date_sk) read back through the catalog with its row count.
    """
    wh = Warehouse(spark, source)
    _create_database(spark, database, location)
    results = []
    for table in tables:
        key = PARTITION_KEYS[table]
        name = f"{database}.{table}"
        replace_table(spark, partitioned_fact(wh[table], key).write.format(fmt).partitionBy(key), name)
        results.append(
            spark.table(name).groupBy(F.col(key).cast("bigint").alias("date_sk")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "date_sk", "rows")
        )
    out = results[0]
    for frame in results[1:]:
        out = out.unionByName(frame)
    return out


DIMENSION_LOADS = ("date_dim", "item", "store", "customer_dim", "customer_address", "inventory")


def clustered(df: DataFrame, key: str) -> DataFrame:
    """Range-distribute by ``key`` and sort each partition by it.

    Range distribution gives every file a disjoint key range, so the file
    min/max statistics skip files on key lookups and key-range filters.
    """
    return df.repartitionByRange(key).sortWithinPartitions(key)


def load_dimensions(
    spark: SparkSession,
    source: str,
    database: str = "retail_optimised",
    location: str | None = None,
    fmt: str = "parquet",
    tables=DIMENSION_LOADS,
) -> DataFrame:
    """Copy dimensions and inventory into tables of ``fmt``; store, item, customer and address are clustered
    by their surrogate key and inventory by date. Returns (table_name, rows, cluster_key) per table."""
    wh = Warehouse(spark, source)
    _create_database(spark, database, location)
    summary = []
    for table in tables:
        df = wh[table]
        key = CLUSTER_KEYS.get(table)
        replace_table(spark, (clustered(df, key) if key else df).write.format(fmt), f"{database}.{table}")
        summary.append((table, df.count(), key))
    schema = "table_name string, rows bigint, cluster_key string"
    return spark.createDataFrame(summary, schema)


def register_partitioned_tables(
    spark: SparkSession,
    database: str,
    root: str,
    fmt: str = "parquet",
    tables=tuple(PARTITION_KEYS),
    database_location: str | None = None,
) -> dict[str, str]:
    """Declare the sales and returns facts under ``<root>/<table>`` as external tables of ``database``,
    partitioned by their date key (stored last), without touching the data.

    The catalog knows no partition yet; :func:`recover_partitions` registers
    those found on storage. Returns the qualified names with their partition
    column.
    """
    _create_database(spark, database, database_location)
    names = {}
    for table in tables:
        key = PARTITION_KEYS[table]
        fields = [f for f in schema_of(table).fields if f.name != key] + [schema_of(table)[key]]
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
        name = f"{database}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} PARTITIONED BY ({key}) LOCATION '{root}/{table}'")
        names[name] = key
    return names


def recover_partitions(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Register partition folders found on storage for partitioned catalog tables.

    ``tables`` maps a qualified table name to its partition column. Asking
    for an unpartitioned table raises an error. Returns one row per
    (table_name, date_sk) partition read through the catalog, with its rows.
    """
    results = []
    for name, key in tables.items():
        spark.catalog.recoverPartitions(name)
        results.append(
            spark.table(name).groupBy(F.col(key).cast("bigint").alias("date_sk")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name.split(".")[-1]).alias("table_name"), "date_sk", "rows")
        )
    out = results[0]
    for frame in results[1:]:
        out = out.unionByName(frame)
    return out

