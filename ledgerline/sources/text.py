"""Headerless delimited text, the warehouse's raw exchange format.

Fields are separated by a single character (``|`` by default), there is no
quoting, the encoding is ISO-8859-1 (Latin-1) and an empty field means NULL.
Tables are always read with their fixed schema; a field that does not parse
as its column's type becomes NULL instead of failing the load.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import schema_of

LATIN_1 = "ISO-8859-1"


def text_options(delimiter: str = "|", encoding: str = LATIN_1) -> dict[str, str]:
    """Reader and writer options of the raw format (quoting off, empty field = NULL)."""
    return {
        "sep": delimiter,
        "encoding": encoding,
        "quote": "",
        "escape": "",
        "header": "false",
        "nullValue": "",
        "emptyValue": "",
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
    }


def read_text_table(spark: SparkSession, path: str, table: str, delimiter: str = "|", encoding: str = LATIN_1) -> DataFrame:
    """A text directory (or file) of ``table`` as a typed DataFrame."""
    return spark.read.schema(schema_of(table)).options(**text_options(delimiter, encoding)).csv(path)


def write_text_table(df: DataFrame, path: str, delimiter: str = "|", encoding: str = LATIN_1) -> None:
    """Overwrite ``path`` with ``df`` as headerless delimited text; NULL becomes an empty field."""
    df.write.mode("overwrite").options(**text_options(delimiter, encoding)).csv(path)


def register_text_tables(
    spark: SparkSession, database: str, root: str, tables, delimiter: str = "|", encoding: str = LATIN_1,
    database_location: str | None = None,
) -> list[str]:
    """Register ``<root>/<table>`` text directories as typed external tables of ``database``.

    The table definitions are replaced if they exist; the data stays where it is.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location}")
    names = []
    for table in tables:
        name = f"{database}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            name, path=f"{root}/{table}", source="csv", schema=schema_of(table), **text_options(delimiter, encoding)
        )
        names.append(name)
    return names


def raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as undecoded bytes (``line``) with their file (``file``).

    The text source splits large files across tasks; the bytes are kept as
    they are so that any single-byte encoding can be decoded afterwards.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("file"), F.col("value").cast("binary").alias("line")
    )


def split_fields(line: Column, delimiter: str = "|", encoding: str = LATIN_1) -> Column:
    """Decode raw line bytes, strip surrounding white space and split at every ``delimiter``.

    Inner blanks of a value stay; an empty field is an empty string.
    """
    text = F.decode(line, encoding) if encoding else line
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.split(stripped, re.escape(delimiter), -1)


def parse_delimited_lines(lines: DataFrame, delimiter: str = "|", encoding: str = LATIN_1) -> DataFrame:
    """Replace the raw ``line`` bytes by its ``fields`` and their count ``n_fields``; other columns
    (a line number, the source file) are kept."""
    fields = split_fields(F.col("line"), delimiter, encoding)
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields")).drop("line")
