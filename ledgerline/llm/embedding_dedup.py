"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random normal directions, shifted, and cut into
steps of fixed width. Several such numbers together are a vector's bucket in one table.
Near vectors fall in the same bucket of at least one of the tables with high
probability; all pairs that share a bucket are checked by their exact cosine.

More vectors get finer buckets and more tables, so that a vector meets about as many
unrelated ones in a bucket whatever the size of the input, and the share of pairs compared falls.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.buckets import compare_buckets
from ledgerline.llm.components import connected_components, star_links

WIDTH = 2.0
#: Part of the pairs exactly at the least cosine that share a bucket in some table; nearer pairs do more often.
RECALL = 0.995
MOST = 2048
#: Buckets up to this size are compared together, larger ones each by a matrix product.
SMALL = 32


def same_step(cosine: float, width: float = WIDTH) -> float:
    """Probability that one projection puts two unit vectors of this cosine in the same step."""
    steps = width / sqrt(max(2 - 2 * cosine, 1e-12))
    return erf(steps / sqrt(2)) - sqrt(2 / pi) / steps * (1 - exp(-(steps**2) / 2))


def table_sizes(vectors: int, least_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Number of tables, and of projections in each, for so many different vectors.

    A vector shares a bucket with one unrelated (orthogonal) vector at most, on average.
    """
    projections = max(4, ceil(log(max(vectors, 1)) / -log(same_step(0.0))))
    return ceil(log(1 - recall) / log(1 - same_step(least_cosine) ** projections)), projections


def bucket_codes(vectors: np.ndarray, tables: int, projections: int, seed: int) -> np.ndarray:
    """A bucket code of 32 bits for each unit vector (row) in each table (column)."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(vectors.shape[1], tables * projections))
    steps = np.floor((vectors @ directions + rng.uniform(0, WIDTH, tables * projections)) / WIDTH).astype(np.int64)
    factors = rng.integers(1 << 62, size=(tables, projections)) | 1
    return ((steps.reshape(-1, tables, projections) * factors).sum(axis=2) >> 32).astype(np.int32)


def near_pairs(unit: np.ndarray, keys: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows with equal key (``keys`` is sorted) whose cosine is high enough."""
    _, start, size = np.unique(keys, return_index=True, return_counts=True)
    large = size > SMALL
    first, second = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for low, n in zip(start[large], size[large], strict=True):
        part = unit[low : low + n]
        a, b = np.nonzero(np.triu(part @ part.T >= least_cosine, 1))
        first.append(a + low)
        second.append(b + low)
    # The other buckets: each row with the next of its bucket, then with the one after that, and so on.
    left = np.repeat(np.where(large, 0, start + size), size) - np.arange(len(keys)) - 1
    for step in range(1, SMALL):
        a = np.flatnonzero(left >= step)
        if not len(a):
            break
        a = a[np.einsum("ij,ij->i", unit[a], unit[a + step]) >= least_cosine]
        first.append(a)
        second.append(a + step)
    return np.concatenate(first), np.concatenate(second)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, recall: float = RECALL, seed: int = 17) -> DataFrame:
    """Link the rows of ``vec_id, embedding`` whose cosine is at least ``least_cosine``.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row: the number of other rows
    linked directly, the smallest ``vec_id`` reachable by links, and whether that is the row's own.
    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing,
    nor do vectors of different length. Equal vectors are searched for once and
    counted as often as they occur. A null ``vec_id`` stays null and is not kept.

    ``recall`` is the least probability that a pair which should be linked is found.
    """
    usable = """embedding is not null and exists(embedding, x -> x != 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    rows = vectors.select("vec_id", F.when(F.expr(usable), F.col("embedding")).alias("embedding"))
    classes = (
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("item", F.monotonically_increasing_id())
        .checkpoint()
    )
    tables, projections = table_sizes(classes.count(), least_cosine, recall)

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame["embedding"].map(len)):
                yield part.assign(codes=list(bucket_codes(unit_rows(part["embedding"]), tables, projections, seed)))

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((3, 0), np.int64)]
        for _, part in bucket.groupby(bucket["embedding"].map(len)):
            codes = np.stack(part["codes"].to_numpy())
            key, item, copies, block, across, table = (
                part[name].to_numpy() for name in ("key", "item", "copies", "block", "across", "table")
            )
            a, b = near_pairs(unit_rows(part["embedding"]), key, least_cosine)
            wanted = ~across[a] | (block[a] != block[b])
            a, b = a[wanted], b[wanted]
            # A pair counts in the first table where it meets.
            first = np.argmax(codes[a] == codes[b], axis=1) == table[a]
            a, b = a[first], b[first]
            near = np.zeros(len(part), np.int64)
            np.add.at(near, a, copies[b])
            np.add.at(near, b, copies[a])
            own = np.flatnonzero(near)
            child, root = star_links(item[a], item[b])
            found += [np.array([item[own], item[own], near[own]]), np.array([child, root, np.zeros_like(child)])]
        a, b, n = np.concatenate(found, axis=1)
        return pd.DataFrame({"a": a, "b": b, "n": n})

    kind = classes.schema["embedding"].dataType.simpleString()
    coded = classes.drop("first").mapInPandas(hashed, f"embedding {kind}, copies long, item long, codes array<int>").checkpoint()
    keys = coded.select("item", F.posexplode("codes").alias("table", "code"))
    keys = keys.select("item", "table", F.expr("shiftleft(cast(table as bigint), 32) | (code & 4294967295L)").alias("key"))
    # Most buckets hold one vector. Only the others' vectors are sent to be compared.
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    meetings = keys.join(shared.checkpoint(), "key").checkpoint()
    links = compare_buckets(lambda: meetings.join(coded, "item"), "item", compare, "a long, b long, n long", MOST).checkpoint()
    counts = links.groupBy(F.col("a").alias("item")).agg(F.sum("n").alias("near"))
    roots = connected_components(links.where("a != b").select("a", "b")).withColumnRenamed("id", "item")
    groups = classes.join(counts, "item", "left").join(roots, "item", "left").withColumn("root", F.coalesce("root", "item"))
    names = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(names, "root").select("embedding", "component_id", F.expr("copies - 1 + coalesce(near, 0)").alias("n_links"))
    found = rows.join(groups, "embedding", "left")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, to keep one example of each."""
    return near_duplicate_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
