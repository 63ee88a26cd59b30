"""Files and folders in whatever store a path names, asked through Hadoop."""

from __future__ import annotations

from pyspark.sql import SparkSession


def store_of(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as that file system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    store, place = store_of(spark, path)
    return bool(store.exists(place))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that says that something is done."""
    store, place = store_of(spark, path)
    store.create(place, True).close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Only for what the caller has written itself."""
    store, place = store_of(spark, path)
    store.delete(place, True)
