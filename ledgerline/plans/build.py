"""The optimised warehouse, built from all source tables in one run that can be resumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.layout import clustered, partitioned_fact
from ledgerline.plans.profiling import refresh_catalog_statistics
from ledgerline.schema import CLUSTER_KEYS, CORE_TABLES, PARTITION_KEYS, PRIMARY_KEYS
from ledgerline.sources import Warehouse
from ledgerline.sources.writers import replace_table

TABLES = (*CORE_TABLES, "ship_mode", "warehouse", "call_center", "web_site")
#: Table property that names the run which finished a table.
FINISHED = "ledgerline.finished_by"


def layout_of(table: str) -> tuple[str, str | None]:
    """How a table is stored, and by which column."""
    if table in PARTITION_KEYS:
        return "partitioned", PARTITION_KEYS[table]
    return ("clustered", CLUSTER_KEYS[table]) if table in CLUSTER_KEYS else ("plain", None)


def load_table(spark: SparkSession, rows: DataFrame, name: str, fmt: str) -> None:
    """Replace a table by ``rows`` in its layout and gather statistics for every column."""
    layout, key = layout_of(name.split(".")[-1])
    if layout == "partitioned":
        writer = partitioned_fact(rows, key).write.partitionBy(key)
    else:
        writer = (clustered(rows, key) if key else rows).write
    replace_table(spark, writer.format(fmt), name)
    refresh_catalog_statistics(spark, name)


def account(loaded: DataFrame, table: str) -> DataFrame:
    """``loaded_rows`` and ``key_violations``, the rows beyond the first of each primary key, in one aggregation."""
    keys = loaded.groupBy(*PRIMARY_KEYS[table]).agg(F.count("*").alias("n"))
    zero = F.lit(0).cast("bigint")
    return keys.agg(F.coalesce(F.sum("n"), zero).alias("loaded_rows"), F.coalesce(F.sum(F.col("n") - 1), zero).alias("key_violations"))


def _finished_by(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(FINISHED)


def build_warehouse(
    spark: SparkSession,
    source: str,
    database: str = "retail_warehouse",
    location: str | None = None,
    fmt: str = "parquet",
    tables=TABLES,
    run: str | None = None,
) -> DataFrame:
    """Copy every table to ``database`` in its layout, gather statistics, check primary keys and count all rows.

    Sales and returns are partitioned by date, large dimensions and the inventory are clustered, and the rest is stored as it
    comes. Every run replaces all tables, whatever an earlier one left of them. Runs that are given the
    same name in ``run`` share their work: a table that one of them finished is not loaded again.

    Returns ``table_name, layout, layout_key, source_rows, loaded_rows, partitions, key_violations``.
    """
    wh = Warehouse(spark, source)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION '{location}'" if location else ""))
    report = []
    for table in tables:
        name, (layout, key) = f"{database}.{table}", layout_of(table)
        if run is None or _finished_by(spark, name) != run:
            load_table(spark, wh[table], name, fmt)
        loaded = spark.table(name)
        rows, violations = account(loaded, table).first()
        partitions = loaded.select(key).distinct().count() if layout == "partitioned" else None
        source_rows = wh[table].count()
        if rows != source_rows:
            raise RuntimeError(f"{name} has {rows} rows, but its source has {source_rows}")
        if run is not None:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{FINISHED}' = '{run}')")
        report.append((table, layout, key, source_rows, rows, partitions, violations))
    schema = "table_name string, layout string, layout_key string, source_rows bigint, loaded_rows bigint, partitions bigint, key_violations bigint"
    return spark.createDataFrame(report, schema)
