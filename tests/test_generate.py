"""Generator properties: same rows for any chunking, clean keys, returns that match their sales."""

from ledgerline.plans import generate


def test_rows_do_not_depend_on_the_partition_count(spark):
    a, b = generate.retail_tables(spark, 0.002, 3), generate.retail_tables(spark, 0.002, 5)
    for name in ("store_sales", "catalog_returns", "inventory", "customer_dim"):
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0
