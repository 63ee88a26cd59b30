"""Near-duplicate documents by SimHash fingerprints, matched through a Golay code.

Fingerprints are linked when few of their 64 bits differ. They are cut into three
segments of 21, 21 and 22 bits, each read as a word of the perfect (23, 12) Golay
code. Every word lies within three bits of exactly one of its 4096 codewords.
The codewords nearest to a segment and to its one-bit neighbours are the segment's keys:

* two segments at most two bits apart share a key, since a word lies between them;
* of two segments one bit apart, each one's own codeword is a key of the other.

Up to four differing bits, spread over three segments, leave two segments in which
at most two bits differ. Either one of those is equal and the other shares a key, or both
are one bit apart. Joining on these pairs of keys therefore misses no link, and each
pair that meets is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.buckets import compare_buckets
from ledgerline.llm.components import connected_components, star_links

MOST_BITS = 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def text_fingerprint(text: str, words: int = 4) -> int:
    """SimHash of a text's shingles as a signed 64-bit number.

    Letters A-Z count as lower case, and ASCII white space separates words. A bit is set
    if it is set in over half of the shingles' hashes. A text with fewer words is one
    shingle; a text without words has fingerprint zero.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    if len(found) <= words:
        hashes = [xxh64_intdigest(b" ".join(found), 42)]
    else:
        joined = b" ".join(found)
        ends = np.cumsum([len(word) + 1 for word in found]) - 1
        starts = [0, *(ends[:-words] + 1).tolist()]
        hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[words - 1 :].tolist(), strict=True)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at : at + (1 << 16)], np.uint64).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, words: int = 4) -> Column:
    """SimHash fingerprint of a text column; null counts as empty. See :func:`text_fingerprint`."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, words) for text in texts], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")))


def _remainder(word: int) -> int:
    """Remainder of a 23-bit word divided by the code's generator polynomial; zero for codewords."""
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@lru_cache(maxsize=1)
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and of the high 11 bits, and the error of each remainder."""
    low = np.array([_remainder(i) for i in range(1 << 12)])
    high = np.array([_remainder(i << 12) for i in range(1 << 11)])
    bits = [0, *(1 << i for i in range(23))]
    errors = np.array(sorted({a | b | c for a in bits for b in bits for c in bits}))
    by_remainder = np.zeros(1 << 11, np.int64)
    by_remainder[low[errors & 0xFFF] ^ high[errors >> 12]] = errors
    return low, high, by_remainder


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each 23-bit word."""
    low, high, error = _code()
    return (words ^ error[low[words & 0xFFF] ^ high[words >> 12]]) >> 11


def segment_keys(segment: np.ndarray, width: int) -> np.ndarray:
    """Codewords nearest to each segment (first column) and to its one-bit neighbours; repeats are -1."""
    near = segment[:, None] ^ np.array([0, *(1 << i for i in range(width))])
    keys = nearest_codeword(near)
    own = keys[:, :1].copy()
    rest = np.sort(np.where(keys[:, 1:] == own, -1, keys[:, 1:]), axis=1)
    rest[:, 1:][rest[:, 1:] == rest[:, :-1]] = -1
    return np.concatenate([own, rest], axis=1)


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints: positions in ``fingerprints`` and a key for each."""
    bits = fingerprints.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [segment_keys(part, n) for part, (_, n) in zip(parts, SEGMENTS, strict=True)]
    at, keys = [], []

    def add(kind: int, exact: np.ndarray, codewords: np.ndarray) -> None:
        row, column = np.nonzero(codewords >= 0)
        at.append(row)
        keys.append(kind << 36 | exact[row] << 12 | codewords[row, column])

    for i in range(3):
        for j in range(3):
            if i != j:
                # Segment i equal and j at most two bits apart; or both one bit apart, where the
                # lower segment's own codeword meets the higher one's keys, and the other way round.
                add(3 * i + j, parts[i], near[j])
                own, other = near[i][:, 0], near[j]
                if i < j:
                    add(9 + 3 * i + j, own, other)
                else:
                    row, column = np.nonzero(other >= 0)
                    at.append(row)
                    keys.append(9 + 3 * j + i << 36 | other[row, column] << 12 | own[row])
    return np.concatenate(at), np.concatenate(keys)


def link_fingerprints(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Groups of distinct fingerprints that links of at most ``most_bits`` differing bits join.

    ``fingerprints`` has one long column ``fingerprint`` without repeats. Returns ``id, root``
    for each fingerprint that is not the smallest of its group.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"keys find links of at most {MOST_BITS} bits")

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy()
            at, keys = fingerprint_keys(values)
            yield pd.DataFrame({"key": keys, "fingerprint": values[at]})

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        key, value = bucket["key"].to_numpy(), bucket["fingerprint"].to_numpy()
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        at, step = np.arange(len(key)), 1
        while len(at := at[at + step < len(key)]) and len(at := at[key[at] == key[at + step]]):
            near = at[np.bitwise_count((value[at] ^ value[at + step]).view(np.uint64)) <= most_bits]
            left.append(value[near])
            right.append(value[near + step])
            step += 1
        a, b = star_links(np.concatenate(left), np.concatenate(right))
        return pd.DataFrame({"a": a, "b": b})

    keys = lambda: fingerprints.mapInPandas(expand, "key long, fingerprint long")
    return connected_components(compare_buckets(keys, "fingerprint", compare, "a long, b long"))


def _grouped(documents: DataFrame, words: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id, text_hash, fingerprint``, and for each fingerprint its group's smallest one, ``root``.

    The groups also have ``component_id``, the smallest ``doc_id`` in the group.
    """
    text = F.coalesce("text", F.lit(""))
    marked = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), simhash(text, words).alias("fingerprint")).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = link_fingerprints(firsts.select("fingerprint"), most_bits).withColumnRenamed("id", "fingerprint")
    rooted = firsts.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked, rooted.join(names, "root").select("fingerprint", "root", "component_id")


def near_duplicates(documents: DataFrame, words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates that it belongs to.

    Returns ``doc_id, fingerprint, component_id``, one row per input row: the fingerprint as a
    long, and the smallest ``doc_id`` reachable through links, its own included. Null and
    empty texts have fingerprint zero and are linked like any other. Rows with a null
    ``doc_id`` link others but never name a group; a group of such rows has a null ``component_id``.

    Documents with equal fingerprints are one entry in the search, so a group of exact
    copies costs no more than one document.
    """
    marked, groups = _grouped(documents, words, most_bits)
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of each group of near duplicates.

    That is the row with the smallest ``doc_id``, and of several texts with that id the one with the smallest
    hash. Rows without an id come last. Of rows that agree in id and text, one stays, whichever it is.
    """
    marked, groups = _grouped(documents, words, most_bits)
    texts = marked.groupBy("doc_id", "text_hash", "fingerprint").agg(F.count("*").alias("copies")).join(groups, "fingerprint")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    best = texts.groupBy("root").agg(F.min(order).alias("best"))
    judged = texts.join(best, "root").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "copies", (order != F.col("best")).alias("goes")
    )
    judged = judged.where("goes or copies > 1").checkpoint()
    hashed = documents.withColumn("_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    same = F.expr("doc_id <=> _doc_id and _hash = _text_hash")
    kept = hashed.join(judged, same, "left_anti")
    repeated = judged.where("not goes")
    if not repeated.isEmpty():
        kept = kept.union(hashed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_hash"]))
    return kept.select(documents.columns)


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all documents, to keep one text of each in training data."""
    found = near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
