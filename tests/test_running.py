"""Running totals over ranges equal those of one sorted list; scratch folders go after use."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.running import with_running_totals
from ledgerline.sources.scratch import scratch_folder


def test_positions_and_totals_equal_a_sorted_list(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["a", "b", None]), pick.choice([None, *range(40)]), n, pick.randint(0, 9)) for n in range(500)]
    frame = spark.createDataFrame(rows, "name string, at int, n int, amount int").repartition(5)
    totals = {"position": F.lit(1), "so_far": F.col("amount")}
    for groups in ((), ("name",)):
        found = {row["n"]: (row["position"], row["so_far"]) for row in with_running_totals(frame, "at", totals, groups, ["n"]).collect()}
        assert len(found) == 500
        seen: dict = {}
        for name, _, n, amount in sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2])):
            own = seen.setdefault(name if groups else "all", [0, 0])
            own[0] += 1
            own[1] += amount
            assert found[n] == tuple(own)
    assert with_running_totals(frame.limit(0), "at", totals).count() == 0


def test_scratch_folder_is_deleted_also_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "trial") as folder:
        spark.range(3).write.parquet(folder)
        place = folder.removeprefix("file:")
        assert os.path.exists(place)
        1 / 0
    assert not os.path.exists(place)
