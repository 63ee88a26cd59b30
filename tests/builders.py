"""Small hand-built warehouses for tests: named rows, every other column NULL."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import SparkSession

from ledgerline.schema import CORE_TABLES, schema_of


def write_warehouse(spark: SparkSession, folder: str, rows: dict[str, list[dict]], tables=CORE_TABLES) -> str:
    """Write one Parquet folder per table under ``folder``; unlisted tables are empty."""
    os.makedirs(folder, exist_ok=True)
    for table in tables:
        schema = schema_of(table)
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(table, [])]
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/{table}")
    return folder


def calendar(first: str, last: str) -> list[dict]:
    """date_dim rows for every day from ``first`` to ``last``, with the warehouse's key rules:
    the key is the Julian day number, months and Sunday-based weeks count on across years."""
    start, end = datetime.date.fromisoformat(first), datetime.date.fromisoformat(last)
    names = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    rows = []
    day = start
    base_sunday = datetime.date(1900, 1, 7)
    while day <= end:
        dow = (day.weekday() + 1) % 7
        rows.append(
            {
                "d_date_sk": day.toordinal() + 1721425,
                "d_date_id": f"D{day.isoformat()}",
                "d_date": day,
                "d_month_seq": (day.year - 1900) * 12 + day.month - 1,
                "d_week_seq": (day - base_sunday).days // 7 + 1,
                "d_quarter_seq": (day.year - 1900) * 4 + (day.month - 1) // 3,
                "d_year": day.year,
                "d_dow": dow,
                "d_moy": day.month,
                "d_dom": day.day,
                "d_qoy": (day.month - 1) // 3 + 1,
                "d_day_name": names[dow],
                "d_quarter_name": f"{day.year}Q{(day.month - 1) // 3 + 1}",
            }
        )
        day += datetime.timedelta(days=1)
    return rows


def date_key(iso: str) -> int:
    return datetime.date.fromisoformat(iso).toordinal() + 1721425
