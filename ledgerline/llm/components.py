"""Connected components of links between ids, without gathering a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by the fewest that join the same ids: each id to the smallest it reaches.

    Tasks call this on the links that they find, so that a dense group leaves one
    link for each id and not one for each pair.
    """
    ids, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    label = np.arange(len(ids))
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link.

    ``links`` has two columns of ids. Returns ``id, root`` without the roots
    themselves; nulls and links of an id with itself are left out.

    Each step joins every id's larger neighbours, then its smaller ones, to its
    smallest neighbour, until every component is a star. Ids with very many
    neighbours are aggregated by partial sums, and the joins can be split by
    adaptive execution. Each step is kept in ``spark.checkpoint.dir``.
    """
    a, b = (F.col(name) for name in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).distinct().checkpoint()
    state = _state(stars)
    while state[0]:
        stars = _join_smaller(_join_larger(stars)).checkpoint()
        previous, state = state, _state(stars)
        if state == previous:
            break
    return stars


def _state(links: DataFrame) -> tuple:
    """Number of links and a digest of them, which stay the same once all components are stars."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first())


def _join_larger(links: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest of the id and its neighbours."""
    both = links.union(links.select("root", "id")).toDF("id", "other")
    lowest = both.groupBy("id").agg(F.least("id", F.min("other")).alias("root"))
    return both.where("other > id").join(lowest, "id").select(F.col("other").alias("id"), "root").distinct()


def _join_smaller(links: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("id").agg(F.min("root").alias("lowest"))
    moved = links.join(lowest, "id").where("root > lowest").select(F.col("root").alias("id"), F.col("lowest").alias("root"))
    return moved.union(lowest).distinct()
