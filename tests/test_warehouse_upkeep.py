"""Merged deliveries, enforced keys and the warehouse build, each also run a second time."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import build, constraints, deliveries
from ledgerline.schema import schema_of
from ledgerline.sources import Warehouse
from tests.builders import calendar, date_key, write_warehouse


def line(item, ticket, day, paid="1.00"):
    return {"ss_item_sk": item, "ss_ticket_number": ticket, "ss_sold_date_sk": day, "ss_net_paid": paid and Decimal(paid)}


def frame(spark, table, rows):
    schema = schema_of(table)
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def files_of(folder):
    return {path: os.stat(os.path.join(path, name)).st_mtime_ns for path, _, names in os.walk(folder) for name in names if name.endswith("parquet")}


def sales_by_day(rows):
    return {row["sold_date_sk"]: (row["line_count"], row["net_paid"], row["rewritten"]) for row in rows.collect() if row["channel"] == "store"}


def test_a_delivery_rewrites_only_its_days_and_counts_lines_once(spark, scratch):
    base = [line(1, 1, 10), line(2, 1, 10), line(1, 1, 10), line(1, 2, 11), line(3, 3, None, None), line(5, 5, 12)]
    late = [line(1, 1, 10), line(4, 1, 10, "0.50"), line(3, 3, None, None), line(4, 4, None, "2.00"), line(9, 9, 13), line(9, 9, 13)]
    for table in ("store_sales", "catalog_sales", "web_sales"):
        deliveries.hold_by_day(frame(spark, table, base if table == "store_sales" else []), scratch, table)
    before = files_of(f"{scratch}/store_sales")
    want = {10: (3, Decimal("2.50"), True), 11: (1, Decimal(1), False), 12: (1, Decimal(1), False), None: (2, Decimal(2), True), 13: (1, Decimal(1), True)}
    for rows in (late, late[::-1]):
        assert sales_by_day(deliveries.merge_sales_delivery(spark, {"store_sales": frame(spark, "store_sales", rows)}, scratch)) == want
    after = files_of(f"{scratch}/store_sales")
    untouched = {path for path in before if path.endswith(("=11", "=12"))}
    assert len(untouched) == 2 and all(after[path] == before[path] for path in untouched)
    assert deliveries.merge_delivery(frame(spark, "store_sales", []), scratch, "store_sales") == []


def test_more_lines_get_more_tasks(spark):
    rows = [line(n, n, n % 100 if n % 5 else None) for n in range(2500)]
    once = deliveries.once_by_day(frame(spark, "store_sales", rows + rows), "store_sales", rows_per_file=50)
    counts = [row["count"] for row in once.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(counts) == 2500 and max(counts) <= 150


def test_a_merge_that_was_stopped_is_finished_by_the_next(spark, scratch):
    """The stop is made up: the new contents of a day are written, and the old ones are gone."""
    deliveries.hold_by_day(frame(spark, "store_sales", [line(1, 1, 10), line(2, 2, 11)]), scratch, "store_sales")
    deliveries.merge_delivery(frame(spark, "store_sales", [line(3, 3, 10)]), scratch, "store_sales")
    os.remove(f"{scratch}/store_sales_merged/{deliveries.APPLIED}")
    day = f"{scratch}/store_sales/ss_sold_date_sk=10"
    for name in os.listdir(day):
        os.remove(os.path.join(day, name))
    deliveries.merge_delivery(frame(spark, "store_sales", [line(4, 4, 12)]), scratch, "store_sales")
    held = {row["ss_item_sk"] for row in deliveries.held_lines(spark, scratch, "store_sales").collect()}
    assert held == {1, 2, 3, 4}


def test_rows_that_break_keys_are_set_aside_with_reasons(spark, scratch):
    day = date_key("2000-01-01")
    sales = [
        {"ss_item_sk": 1, "ss_ticket_number": 1, "ss_sold_date_sk": day, "ss_customer_sk": 7}, {"ss_item_sk": 1, "ss_ticket_number": 1, "ss_sold_date_sk": day, "ss_customer_sk": 7},
        {"ss_item_sk": 1, "ss_ticket_number": 2, "ss_cdemo_sk": 99}, {"ss_item_sk": 2, "ss_ticket_number": 3, "ss_customer_sk": 8},
    ]
    returns = [{"sr_item_sk": item, "sr_ticket_number": ticket} for item, ticket in ((1, 1), (2, 3), (1, 9), (1, 9))]
    source = write_warehouse(
        spark, f"{scratch}/shop",
        {"store_sales": sales, "store_returns": returns, "item": [{"i_item_sk": 1}], "customer_dim": [{"c_customer_sk": 7}], "date_dim": calendar("2000-01-01", "2000-01-02")},
    )
    found = {row[0]: tuple(row)[1:] for row in constraints.enforce_constraints(spark, source, "t_clean", f"{scratch}/clean").collect()}
    assert found["store_sales"] == (4, 1, 1, 2) and found["store_returns"] == (4, 1, 2, 1) and found["inventory"] == (0, 0, 0, 0)
    reasons = {row["ss_ticket_number"]: sorted(row["broken_keys"]) for row in spark.table("t_clean.store_sales_orphans").collect()}
    assert reasons == {3: ["ss_customer_sk", "ss_item_sk"]}
    reasons = {row["sr_ticket_number"]: sorted(row["broken_keys"]) for row in spark.table("t_clean.store_returns_orphans").collect()}
    assert reasons == {3: ["sr_item_sk", "sr_item_sk,sr_ticket_number"], 9: ["sr_item_sk,sr_ticket_number"]}


def test_kept_rows_of_a_data_set_pass_a_second_time(spark, sf001, scratch):
    first = constraints.enforce_constraints(spark, sf001, "t_once", f"{scratch}/once").collect()
    assert all(row.input_rows == row.repeated_rows + row.orphan_rows + row.kept_rows for row in first)
    assert sum(row.repeated_rows for row in first) and sum(row.orphan_rows for row in first)
    kept = Warehouse(spark, sf001).with_tables(**{table: spark.table(f"t_once.{table}") for table in constraints.FACTS})
    for row in constraints.enforce_constraints(spark, kept, "t_twice", f"{scratch}/twice").collect():
        assert row.repeated_rows == row.orphan_rows == 0


def test_warehouse_is_complete_also_after_a_stopped_run(spark, sf001, scratch, monkeypatch):
    tables = ("web_returns", "store", "warehouse", "inventory")
    loaded = []

    def load(spark, rows, name, fmt, to=build.load_table):
        if len(loaded) == 2:
            loaded.append(None)
            raise KeyboardInterrupt  # the run is stopped here
        loaded.append(name)
        to(spark, rows, name, fmt)

    monkeypatch.setattr(build, "load_table", load)
    run = lambda: build.build_warehouse(spark, sf001, "t_built", f"{scratch}/db", tables=tables, run="night").collect()
    with pytest.raises(KeyboardInterrupt):
        run()
    report = {row["table_name"]: row for row in run()}
    assert loaded == ["t_built.web_returns", "t_built.store", None, "t_built.warehouse", "t_built.inventory"]
    wh = Warehouse(spark, sf001)
    for table in tables:
        columns = wh[table].columns
        assert spark.table(f"t_built.{table}").select(columns).exceptAll(wh[table]).count() == 0
        assert report[table].loaded_rows == report[table].source_rows == wh[table].count()
    days = wh["web_returns"].select("wr_returned_date_sk").distinct().count()
    repeated = wh["web_returns"].count() - wh["web_returns"].select("wr_item_sk", "wr_order_number").distinct().count()
    assert (report["web_returns"].partitions, report["web_returns"].key_violations) == (days, repeated)
    assert (report["store"].layout, report["store"].layout_key, report["store"].partitions) == ("clustered", "s_store_sk", None)
    assert (report["warehouse"].layout, report["warehouse"].layout_key) == ("plain", None)
    described = spark.sql("DESCRIBE TABLE EXTENDED t_built.store s_store_sk").collect()
    assert any(row[0] == "distinct_count" and row[1] not in (None, "NULL") for row in described)
