"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, the phrases into longer ones, and so on. Where a
phrase begins depends only on the few symbols around it: deterministic coin tossing
labels each symbol by the lowest bit in which it differs from its left neighbour, until few
labels are left, and phrases begin at the labels' local maxima. A phrase's name is a
hash of the names in it. Equal substrings are therefore parsed alike but for their
ends, wherever they stand, and have the names of their inner phrases in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.word_table import text_blocks

LEVELS = 2
SLOTS = 128


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; different numbers stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing: neighbours with different labels keep different ones, from a smaller range."""
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[first] = ~labels[first]
    differ = labels ^ left
    place = np.bitwise_count((differ & -differ) - differ.dtype.type(1))
    return 2 * place + (labels >> place & labels.dtype.type(1)).astype(np.uint8)


def merge_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turn each run of one name into a single name, so that neighbours differ. ``first`` has each text's start."""
    fresh = np.ones(len(names), bool)
    fresh[1:] = names[1:] != names[:-1]
    fresh[first] = True
    starts = np.flatnonzero(fresh)
    if len(starts) == len(names):
        return names, first
    length = np.diff(starts, append=len(names)).astype(np.uint64)
    merged = np.where(length > 1, mix(names[starts] + length * np.uint64(0x9E3779B97F4A7C15)), names[starts])
    return merged, np.searchsorted(starts, first)


def parse(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of one level's phrases and where each text's phrases start among them."""
    names, first = merge_runs(names, first)
    labels = toss(names, first)
    for _ in range(3):
        labels = toss(labels, first)
    start = np.zeros(len(names), bool)
    start[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    start[first[1:] - 1] = False  # what follows a text's last symbol is another text
    start[first] = True
    second = first[first + 1 < len(names)] + 1
    start[np.setdiff1d(second, first, assume_unique=True)] = False  # no phrase of a text's first symbol alone
    starts = np.flatnonzero(start)
    place = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names)))
    factors = mix(np.arange(1, place.max() + 2, dtype=np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(mix(names) * factors[place], starts)), np.searchsorted(starts, first)


def fingerprints(texts: list[str], levels: int = LEVELS, slots: int = SLOTS) -> np.ndarray:
    """A row of ``slots`` bytes for each text: in each slot, a hash of the smallest name that falls there, or zero."""
    out = np.zeros((len(texts), slots), np.uint8)
    some = [at for at, text in enumerate(texts) if text]
    if not some:
        return out
    joined = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    names = joined.astype(np.uint64)
    first = np.cumsum([0, *(len(texts[at]) for at in some[:-1])])
    for _ in range(levels):
        names, first = parse(names, first)
    owner = np.repeat(np.arange(len(some)), np.diff(first, append=len(names)))
    least = np.full(len(some) * slots, np.iinfo(np.uint64).max)
    names = mix(names)
    np.minimum.at(least, owner * slots + (names % np.uint64(slots)).astype(np.int64), names)
    filled = least != np.iinfo(np.uint64).max
    out[some] = np.where(filled, 1 + (least >> np.uint64(32)) % np.uint64(255), 0).reshape(-1, slots)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of slots that agree, of those filled in either fingerprint; 1 for two empty ones."""
    filled = ((one != 0) | (other != 0)).sum(axis=1)
    agree = ((one == other) & (one != 0)).sum(axis=1)
    return np.where(filled, agree / np.maximum(filled, 1), 1.0)


def text_fingerprint(text: Column) -> Column:
    """The fingerprint of a text column in hexadecimal; null counts as empty."""

    @F.pandas_udf("string")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes().hex() for block in text_blocks(texts) for row in fingerprints(block)], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def in_order(rows: DataFrame, key: str, ties: str) -> DataFrame:
    """Deal rows to tasks by ranges of ``key`` so that each task also has the row after its last.

    Adds ``part`` and ``after``, which is true for that extra row: the first row of the next task,
    and for the last task the first of all. Rows with equal keys are ordered by ``ties``; if the extra row is one of
    them, the others come with it. Only range bounds and each range's first key reach the driver.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [at / parts for at in range(1, parts)]
    bounds = sorted(set(rows.select(key).approxQuantile(key, shares, 0.1 / parts) if shares else []))
    splits = [float("-inf"), *(bounds or [0.0]), float("inf")]
    number = rows.withColumn("_number", F.col(key).cast("double"))
    cut = Bucketizer(splits=splits, inputCol="_number", outputCol="_part").transform(number)
    cut = cut.withColumn("part", F.col("_part").cast("int")).drop("_number", "_part")
    firsts = sorted((row["first"], row["part"]) for row in cut.groupBy("part").agg(F.min(key).alias("first")).collect())
    before = {first: firsts[at - 1][1] for at, (first, _) in enumerate(firsts)}
    pairs = [x for first, part in before.items() for x in (F.lit(first).cast("long"), F.lit(part))]
    home = F.struct("part", F.lit(False).alias("after"))
    extra = F.struct(F.create_map(*pairs)[F.col(key)].alias("part"), F.lit(True).alias("after")) if pairs else home
    dealt = cut.withColumn("to", F.explode(F.filter(F.array(home, extra), lambda x: x["part"].isNotNull())))
    dealt = dealt.drop("part").select("*", "to.part", "to.after").drop("to")
    return dealt.repartitionById(len(splits) - 1, F.col("part")).sortWithinPartitions("part", "after", key, ties)


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text with its last quarter replaced by the start of the next document.

    Documents follow one another by ``doc_id``, and the first comes after the last. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, the last two being
    the likeness of the text's fingerprint to the edited text's and to the next document's.

    Null texts count as empty. Rows with a null ``doc_id`` have no place in the order and are left out.
    Rows that share a ``doc_id`` follow one another by their text.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, str]] = []
        beyond = 0
        for frame in frames:
            if beyond:
                continue
            beyond = int(frame["after"].sum())
            frame = frame.iloc[: len(frame) - beyond + 1] if beyond else frame
            for texts in text_blocks(frame["text"]):
                ids = frame["doc_id"].iloc[: len(texts)].tolist()
                frame = frame.iloc[len(texts) :]
                held += zip(ids, texts, strict=True)
                if len(held) > 1:
                    yield _compared(held)
                    held = held[-1:]

    return in_order(rows, "doc_id", "text").select("doc_id", "text", "after").mapInPandas(compare, schema)


def _compared(rows: list[tuple[int, str]]) -> pd.DataFrame:
    """Results for all rows but the last, which is only the next of the one before."""
    ids, texts = zip(*rows, strict=True)
    edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for text, after in zip(texts, texts[1:])]
    own, changed = fingerprints(list(texts)), fingerprints(edited)
    return pd.DataFrame(
        {
            "doc_id": ids[:-1],
            "n_chars": [len(text) for text in texts[:-1]],
            "edited_sha256": [hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited],
            "fingerprint": [row.tobytes().hex() for row in own[:-1]],
            "edited_fingerprint": [row.tobytes().hex() for row in changed],
            "near_edited": likeness(own[:-1], changed),
            "near_next": likeness(own[:-1], own[1:]),
        }
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited version and to an unrelated text."""
    return compare_with_next(spark.read.parquet(f"{source}/documents.parquet"))
