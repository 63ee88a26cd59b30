"""Round trips through every format, partitioned and clustered loads, Latin-1 text."""

import os

from pyspark.sql import functions as F

from ledgerline.plans import layout
from ledgerline.schema import PARTITION_KEYS, schema_of
from ledgerline.sources import Warehouse
from ledgerline.sources.text import parse_delimited_lines, read_text_table
from tests.builders import calendar, write_warehouse


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_round_trip_in_every_format_and_rerun_replaces(spark, sf001, scratch):
    wh = Warehouse(spark, sf001)
    for fmt in ("parquet", "orc", "text"):
        root = f"{scratch}/{fmt}"
        for _ in range(2):
            summary = {r.table_name: r.rows_written for r in layout.export_tables(spark, sf001, root, fmt, tables=("store", "customer_dim")).collect()}
        assert summary == {"store": wh["store"].count(), "customer_dim": wh["customer_dim"].count()}
        for table in ("store", "customer_dim"):
            if fmt == "text":
                back = read_text_table(spark, f"{root}/{table}", table)
            else:
                back = spark.read.schema(schema_of(table)).format(fmt).load(f"{root}/{table}")
            assert back.schema == schema_of(table)
            assert _bag(back) == _bag(wh[table])


def test_export_skips_empty_tables(spark, scratch):
    src = write_warehouse(spark, f"{scratch}/src", {"store": []})
    out = layout.export_tables(spark, src, f"{scratch}/out", "parquet", tables=("store",)).collect()
    assert out == [] and not os.path.exists(f"{scratch}/out/store")


def test_partitioned_load_keeps_null_dates_and_puts_the_key_last(spark, scratch):
    sales = [{"ss_item_sk": 1, "ss_ticket_number": n, "ss_sold_date_sk": d} for n, d in enumerate((2451000, 2451000, None))]
    src = write_warehouse(spark, f"{scratch}/src", {"store_sales": sales})
    rows = layout.load_partitioned_facts(
        spark, src, database="t_partitioned", location=f"{scratch}/db", tables=("store_sales",)
    ).collect()
    assert sorted(((r.date_sk is None, r.date_sk or 0, r.rows) for r in rows)) == [(False, 2451000, 2), (True, 0, 1)]
    table = spark.table("t_partitioned.store_sales")
    assert table.columns[-1] == PARTITION_KEYS["store_sales"] and table.count() == 3


def test_dimension_load_clusters_and_keeps_content(spark, sf001, scratch):
    rows = {r.table_name: r for r in layout.load_dimensions(spark, sf001, database="t_dims", location=f"{scratch}/db").collect()}
    assert rows["store"].cluster_key == "s_store_sk" and rows["date_dim"].cluster_key is None
    wh = Warehouse(spark, sf001)
    assert _bag(spark.table("t_dims.item")) == _bag(wh["item"])


def test_latin1_text_decodes_and_empty_field_is_null(spark, scratch):
    folder = f"{scratch}/reason"
    os.makedirs(folder)
    # Made-up store row: Latin-1 byte 0xD4 in the id, then an empty date field.
    with open(f"{folder}/part-0.txt", "wb") as fh:
        fh.write(b"7|S\xd4||\n")
    df = read_text_table(spark, folder, "store").select("s_store_sk", "s_store_id", "s_rec_start_date")
    assert [tuple(r) for r in df.collect()] == [(7, "SÔ", None)]


def test_raw_lines_are_decoded_trimmed_and_split(spark):
    lines = spark.createDataFrame([(1, "  a| b ||é \t".encode("latin-1"))], "line_no bigint, line binary")
    r = parse_delimited_lines(lines).first()
    assert (r.fields, r.n_fields) == (["a", " b ", "", "é"], 4)


def test_unified_view_keeps_every_row(spark, sf001):
    from ledgerline.plans.channel_totals import unified_channel_sales

    wh = Warehouse(spark, sf001)
    view = unified_channel_sales(spark, sf001)
    assert view.count() == sum(wh[t].count() for t in ("store_sales", "catalog_sales", "web_sales"))
    assert view.filter(F.col("channel") == "catalog").agg(F.sum("net_profit")).first()[0] == wh["catalog_sales"].agg(F.sum("cs_net_profit")).first()[0]


def test_raw_text_files_split_into_fields(spark, scratch):
    from ledgerline.sources.text import raw_lines

    # Made-up lines: Latin-1 accents, a padded line and an empty last field.
    with open(f"{scratch}/part-0.dat", "wb") as fh:
        fh.write("1|Zoë|x\n  2|Ôtto|\t\n".encode("latin-1"))
    rows = parse_delimited_lines(raw_lines(spark, scratch)).select("fields", "n_fields").collect()
    assert sorted((r.fields, r.n_fields) for r in rows) == [(["1", "Zoë", "x"], 3), (["2", "Ôtto", ""], 3)]


def test_partition_folders_written_outside_the_catalog_are_recovered(spark, scratch):
    sales = [{"ss_item_sk": 1, "ss_ticket_number": n, "ss_sold_date_sk": d} for n, d in enumerate((2451000, 2451001, None))]
    src = write_warehouse(spark, f"{scratch}/src", {"store_sales": sales})
    fact = layout.partitioned_fact(Warehouse(spark, src)["store_sales"], "ss_sold_date_sk")
    fact.write.partitionBy("ss_sold_date_sk").parquet(f"{scratch}/facts/store_sales")
    names = layout.register_partitioned_tables(
        spark, "t_recover", f"{scratch}/facts", tables=("store_sales",), database_location=f"{scratch}/db"
    )
    assert spark.table("t_recover.store_sales").count() == 0
    rows = layout.recover_partitions(spark, names).collect()
    assert sorted((r.date_sk is None, r.date_sk or 0, r.rows) for r in rows) == [(False, 2451000, 1), (False, 2451001, 1), (True, 0, 1)]


def test_loads_run_again_over_what_a_stopped_run_left(spark, sf001, scratch):
    """The left-over file is made up for the test."""
    for number, (load, table) in enumerate(((layout.load_dimensions, "store"), (layout.load_partitioned_facts, "web_returns"))):
        folder = f"{scratch}/db{number}"
        os.makedirs(f"{folder}/{table}")
        with open(f"{folder}/{table}/part-left-over.parquet", "w") as file:
            file.write("cut off")
        for _ in range(2):
            load(spark, sf001, database=f"rerun_{number}", location=folder, tables=(table,))
            assert spark.table(f"rerun_{number}.{table}").count() == Warehouse(spark, sf001)[table].count()


def test_facts_by_day_hold_the_same_rows_and_are_read_for_the_dates_asked_about(spark, scratch):
    days = calendar("2001-01-01", "2001-01-06")
    sales = [{"ss_sold_date_sk": day["d_date_sk"], "ss_item_sk": n, "ss_ticket_number": n} for n, day in enumerate(days)]
    sales += [{"ss_item_sk": 9, "ss_ticket_number": 9}] * 2  # no date, delivered twice
    stock = [{"inv_date_sk": days[0]["d_date_sk"], "inv_item_sk": 1, "inv_warehouse_sk": 1, "inv_quantity_on_hand": 5}]
    wh = Warehouse(spark, write_warehouse(spark, f"{scratch}/src", {"date_dim": days, "store_sales": sales, "inventory": stock}))
    copy = layout.facts_by_day(wh, f"{scratch}/by_day", least_rows=2)
    assert copy["store_sales"].schema == wh["store_sales"].schema and _bag(copy["store_sales"]) == _bag(wh["store_sales"])
    assert sorted(os.listdir(f"{scratch}/by_day")) == ["store_sales"]  # the other facts are too small
    assert _bag(copy["inventory"]) == _bag(wh["inventory"])
    wanted = wh["date_dim"].filter(F.col("d_dom") == 3).select("d_date_sk")
    found = copy["store_sales"].join(wanted, F.col("ss_sold_date_sk") == F.col("d_date_sk"))
    assert [row.ss_item_sk for row in found.collect()] == [2]
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
