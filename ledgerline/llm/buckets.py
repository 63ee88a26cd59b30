"""Comparison of rows that share a bucket key, with very full buckets split over many tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 4096


def whole_keys(frames: Iterable[pd.DataFrame], most: int = MOST) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by ``key`` so that no key is cut.

    Of a key with more than ``most`` rows, at least ``most + 1`` rows are
    kept, which is enough to see that it is too full.
    """
    held = None
    for frame in frames:
        if not len(frame):
            continue
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        cut = np.searchsorted(frame["key"].to_numpy(), frame["key"].iloc[-1])
        held = frame.iloc[cut : cut + most + 1]
        if cut:
            yield frame.iloc[:cut]
    if held is not None:
        yield held


def compare_buckets(
    rows: Callable[[], DataFrame], item: str, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str, most: int = MOST
) -> DataFrame:
    """Apply ``compare`` to the rows of each bucket and return all that it returns.

    ``rows`` gives rows with a long ``key`` and the column ``item``. ``compare``
    gets whole buckets, sorted by ``key``, with two more columns: of two rows
    with equal ``key``, those with different ``block`` are to be compared where
    ``across`` is true, else all.

    A bucket of more than ``most`` rows is first only reported. Its rows are then dealt
    to blocks by ``item``, and each pair of blocks is compared in a bucket of its
    own, so no task holds more than about two blocks of one key.
    """

    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_keys(frames, most):
            _, start, size = np.unique(frame["key"].to_numpy(), return_index=True, return_counts=True)
            full = np.repeat(size > most, size)
            found = compare(frame[~full & np.repeat(size > 1, size)]).assign(full_key=None)
            yield found
            if full.any():
                keys = pd.DataFrame({"full_key": frame["key"].to_numpy()[start[size > most]]})
                yield keys.reindex(columns=found.columns)

    def second(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_keys(frames, 1 << 40):
            yield compare(frame)

    plain = rows().withColumns({"block": F.lit(0), "across": F.lit(False)})
    once = sorted_by_key(plain).mapInPandas(first, f"{schema}, full_key long").checkpoint()
    found = once.where("full_key is null").drop("full_key")
    full = once.where("full_key is not null").select(F.col("full_key").alias("key")).distinct()
    if full.isEmpty():
        return found
    full_rows = rows().join(full, "key")
    blocks = full_rows.groupBy("key").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    cells = (
        full_rows.join(blocks, "key")
        .withColumn("block", F.expr(f"cast(pmod(xxhash64({item}), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("across", F.col("block") != F.col("other"))
        .withColumn("key", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
        .drop("blocks", "other")
    )
    return found.union(sorted_by_key(cells).mapInPandas(second, schema))


def sorted_by_key(rows: DataFrame) -> DataFrame:
    """Deal rows to tasks by ``key``, each task's rows sorted by it."""
    return rows.repartition("key").sortWithinPartitions("key")
