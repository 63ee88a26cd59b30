"""Access to the warehouse tables of one data set.

A data set is either a folder holding one Parquet file or folder per table
(``<root>/<table>.parquet`` or ``<root>/<table>``), or a database in the
session catalog. Tables are always read with their fixed schema, so column
types never depend on what a file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import TABLE_DDL, schema_of


class Warehouse:
    """Lazy accessor for the tables of one data set."""

    def __init__(self, spark: SparkSession, source, fmt: str = "parquet"):
        if isinstance(source, Warehouse):
            self.spark, self.source, self.fmt = spark, source.source, source.fmt
            self._frames = dict(source._frames)
            self._given = dict(source._given)
            return
        self.spark = spark
        self.source = source
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}
        self._given: dict[str, DataFrame] = {}

    def with_tables(self, **frames: DataFrame) -> "Warehouse":
        """A copy of this data set in which the named tables are the given DataFrames
        (tables a data set lacks, or derived versions of its tables)."""
        out = Warehouse(self.spark, self)
        out._given.update(frames)
        out._frames.update(frames)
        return out

    @property
    def is_catalog(self) -> bool:
        return "/" not in self.source and ":" not in self.source

    def _exists(self, path: str) -> bool:
        """Whether ``path`` exists on its file system (local, HDFS, object store), asked through Hadoop."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def path_of(self, table: str) -> str:
        single = f"{self.source}/{table}.{self.fmt}"
        return single if self._exists(single) else f"{self.source}/{table}"

    def has(self, table: str) -> bool:
        if table in self._given:
            return True
        if self.is_catalog:
            return self.spark.catalog.tableExists(f"{self.source}.{table}")
        return self._exists(f"{self.source}/{table}.{self.fmt}") or self._exists(f"{self.source}/{table}")

    def table(self, table: str) -> DataFrame:
        if table not in self._frames:
            if self.is_catalog:
                df = self.spark.table(f"{self.source}.{table}")
            else:
                reader = self.spark.read.format(self.fmt)
                if table in TABLE_DDL:
                    reader = reader.schema(schema_of(table))
                df = reader.load(self.path_of(table))
            self._frames[table] = df
        return self._frames[table]

    __getitem__ = table
