"""The warehouse jobs.

Every job is a function ``(spark, source, **parameters) -> DataFrame``.
``source`` names the data set: a folder with one Parquet file or folder per
table, or a catalog database (see :class:`ledgerline.sources.Warehouse`).
Parameters default to the values of the warehouse's first query stream.
"""
