"""Writing warehouse tables to files or to the session catalog.

Every write replaces what was there (overwrite, never append), so a job
that is stopped part-way can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerline.sources.text import write_text_table

FILE_FORMATS = ("text", "parquet", "orc")
BUILT_IN_PROVIDERS = ("parquet", "orc", "csv", "json")


def write_table(df: DataFrame, path: str, fmt: str, delimiter: str = "|") -> None:
    """Overwrite ``path`` with ``df`` as delimited text, Parquet or ORC."""
    if fmt == "text":
        write_text_table(df, path, delimiter)
    elif fmt in ("parquet", "orc"):
        df.write.mode("overwrite").format(fmt).save(path)
    else:
        raise ValueError(f"unknown file format {fmt!r}")


def replace_table(spark: SparkSession, writer: DataFrameWriter, name: str) -> None:
    """Create table ``database.table`` in its folder below the database's, also over files that a stopped run left there."""
    database, table = name.split(".")
    folder = spark.catalog.getDatabase(database).locationUri
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer.mode("overwrite").option("path", f"{folder}/{table}").saveAsTable(name)


def write_catalog_table(
    spark: SparkSession, df: DataFrame, name: str, provider: str = "parquet", properties: dict | None = None
) -> None:
    """Create or replace catalog table ``name`` with the contents of ``df``.

    Built-in providers go through the session catalog; other providers
    (table formats with their own catalog) are replaced atomically through
    the v2 writer, with ``properties`` as table properties.
    """
    if provider in BUILT_IN_PROVIDERS:
        writer = df.write.format(provider)
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        replace_table(spark, writer, name)
        return
    writer = df.writeTo(name).using(provider)
    for key, value in (properties or {}).items():
        writer = writer.tableProperty(key, value)
    writer.createOrReplace()
