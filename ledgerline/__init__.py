"""Retail warehouse analytics on Spark.

``ledgerline`` reads, lays out, audits and profiles the tables of a retail
warehouse (store, catalog and web sales and returns, inventory and their
dimensions) and answers the warehouse's parameterised business questions.
Every job is a lazy Spark DataFrame plan; nothing is computed on the driver.

Sub-packages:

* :mod:`ledgerline.sources` - reading and writing tables (Parquet, ORC,
  delimited text, catalog tables) and the table accessor used by all jobs.
* :mod:`ledgerline.functions` - column expressions shared by the jobs.
* :mod:`ledgerline.operators` - reusable relational building blocks
  (channel unions, group shares, rollup ranks, period outliers).
* :mod:`ledgerline.plans` - the jobs themselves: table preparation, audits,
  statistics, data generation and the business analyses.
"""

__version__ = "0.1.0"
