"""Packing of tokenised documents into training sequences of fixed length.

A document longer than a sequence is cut into full sequences and a shorter first
piece; only pieces shorter than a sequence are packed. That is bin packing,
solved by a grouping genetic algorithm on islands:

* pieces are dealt at random to shards of about ``SHARD`` pieces, and several
  islands evolve packings of each shard from different starts;
* a crossover copies well-filled sequences whole from one parent into the other, drops
  the other's sequences that repeat a piece, and puts the pieces displaced by that
  where they fit best, longest first;
* after each epoch, an island's best packing also moves to the next island;
* sequences that a shard leaves partly empty are taken apart, and their pieces are
  packed together with those of other shards.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.token_counts import byte_letters
from ledgerline.llm.word_table import WordTable, spaced_words

SHARD = 2000
ISLANDS = 3
EPOCHS = 2
CHILDREN = 8
#: Pattern by which byte-level vocabularies of this family cut texts before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelEncoder:
    """Ids of texts under a byte-level tokenizer file, each distinct word encoded once.

    Raises ``ValueError`` for files whose ids don't follow the merge ranks or that
    prepare texts in another way.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["pre_tokenizer"]
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        if spec["normalizer"] or steps["type"] != "ByteLevel" or steps["add_prefix_space"] or merged != sorted(merged):
            raise ValueError(f"{path} does not describe plain byte-level encoding")
        byte = {letter: value for value, letter in enumerate(byte_letters())}
        ranks = {bytes(byte[letter] for letter in token): rank for token, rank in model["vocab"].items()}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special = list(special)
        self._library = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._first = WordTable(lambda words: map(self._segment, words))
        self._words = WordTable(lambda words: [self._segment(f" {word}") for word in words])

    def _segment(self, word: str) -> bytes:
        return array("I", self._library.encode_ordinary(word)).tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers. A special token's string counts as that token."""
        for text in texts:
            if any(token in text for token in self._special):
                yield np.array(self._library.encode(text, allowed_special="all"), "<u4").tobytes()
            else:
                first, *words = spaced_words(text)
                yield self._first[first] + b"".join(self._words.values_of(words))


@lru_cache(maxsize=2)
def _encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Tokenise texts and cut those longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``, the piece's
    ``ids``. Null texts count as empty; every document ends with ``end_id``.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    end = np.array([end_id], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"], encoder.encode(frame["text"]), strict=True):
                ids += end
                n = len(ids) // 4
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    own = ids[4 * start : 4 * stop]
                    row = (doc_id, piece, start, stop - start, zlib.crc32(own))
                    rows.append((*row, np.frombuffer(own, "<u4").astype("int32")) if keep_ids else row)
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, schema)


def best_fit(order: np.ndarray, lengths: list[int], capacity: int, bins: list[list[int]]) -> list[list[int]]:
    """Put items, in the order given, each into the fullest of ``bins`` with room for it, or into a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for at, own in enumerate(bins):
        room = capacity - sum(lengths[item] for item in own)
        by_room[room].append(at)
        rooms |= 1 << room
    for item in order:
        length = lengths[item]
        if wide := rooms >> length:
            room = length + (wide & -wide).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


def fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first; then the more uneven their fill, the better."""
    return len(bins), -sum(sum(lengths[item] for item in own) ** 2 for own in bins)


def crossover(one: list[list[int]], other: list[list[int]], lengths: list[int], capacity: int, rng) -> list[list[int]]:
    """A packing with about half of ``one``'s well-filled bins and what fits with them of ``other``."""
    full = [own for own in one if sum(lengths[item] for item in own) >= 0.995 * capacity]
    chosen = [own for own, take in zip(full, rng.random(len(full)) < 0.5, strict=True) if take]
    taken = set(chain.from_iterable(chosen))
    child, displaced = [list(own) for own in chosen], []
    for own in other:
        left = [item for item in own if item not in taken]
        if len(left) == len(own) and sum(lengths[item] for item in own) >= 0.9 * capacity:
            child.append(list(own))
        else:
            displaced += left
    return best_fit(sorted(displaced, key=lengths.__getitem__, reverse=True), lengths, capacity, child)


def evolve(lengths: np.ndarray, start: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing found from the given ones, as the bin of each item.

    Without a given packing, the population starts from best fit over the items sorted by
    length, exactly for one member and with noise for the others.
    """
    rng, sizes = np.random.default_rng(seed), lengths.tolist()
    people = []
    for bin_of in start:
        order = np.argsort(bin_of, kind="stable")
        people.append([own.tolist() for own in np.split(order, np.flatnonzero(np.diff(bin_of[order])) + 1)])
    for noise in (0, 40, 160) if not start else (80,):
        order = np.argsort(-(lengths + rng.normal(0, 1, len(lengths)) * noise), kind="stable")
        people.append(best_fit(order.tolist(), sizes, capacity, []))
    least = -(-int(lengths.sum()) // capacity)
    people = sorted(((fitness(own, sizes), at, own) for at, own in enumerate(people)))
    for at in range(CHILDREN):
        if people[0][0][0] == least:
            break
        one, other = rng.permutation(len(people))[:2]
        child = crossover(people[one][2], people[other][2], sizes, capacity, rng)
        people = sorted([*people, (fitness(child, sizes), len(people) + at, child)], key=lambda x: x[:2])[:4]
    bin_of = np.empty(len(lengths), np.int32)
    for at, own in enumerate(people[0][2]):
        bin_of[own] = at
    return bin_of


def island_epoch(capacity: int, epoch: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """One epoch of an island: evolve the packings that it holds, and send the best one on to the next island."""

    def live(key: tuple, packings: pd.DataFrame) -> pd.DataFrame:
        shard, island = map(int, key)
        items, lengths = packings["items"].iloc[0], packings["lengths"].iloc[0]
        start = [own for own in packings["bin_of"] if own is not None]
        best = evolve(lengths, start, capacity, seed=(shard * ISLANDS + island) * EPOCHS + epoch)
        homes = [island] if epoch == EPOCHS - 1 else [island, (island + 1) % ISLANDS]
        rows = [(shard, home, items, lengths, best) for home in homes]
        return pd.DataFrame(rows, columns=["shard", "island", "items", "lengths", "bin_of"])

    return live


def pack_items(items: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Pack ``item, length`` rows into bins of ``capacity`` within each of ``shards`` random shards.

    Returns ``item, length, shard, bin, place`` with the item's offset in its bin and the bin's ``fill``.
    """
    schema = "shard int, island int, items array<long>, lengths array<int>, bin_of array<int>"
    packings = (
        items.groupBy(F.expr(f"cast(pmod(xxhash64(item), {shards}) as int)").alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("item", F.col("length").cast("int").alias("length")))).alias("all"))
        .select("shard", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "all.item", "all.length")
        .selectExpr("shard", "island", "item as items", "length as lengths", "cast(null as array<int>) as bin_of")
    )
    for epoch in range(EPOCHS):
        packings = packings.groupBy("shard", "island").applyInPandas(island_epoch(capacity, epoch), schema)
    best = packings.groupBy("shard").agg(F.min_by(F.struct("items", "lengths", "bin_of"), F.struct(F.array_max("bin_of"), "island")).alias("best"))

    @F.pandas_udf("array<struct<item long, length int, bin int, place int, fill int>>")
    def places(best: pd.DataFrame) -> pd.Series:
        return pd.Series([bin_places(*row) for row in zip(best["items"], best["lengths"], best["bin_of"], strict=True)])

    return best.select("shard", F.inline(places("best")))


def bin_places(items: np.ndarray, lengths: np.ndarray, bin_of: np.ndarray) -> list[dict]:
    """Each item's offset in its bin, bins filled without gaps, and the fill of the bin."""
    order = np.argsort(bin_of, kind="stable")
    items, lengths, bin_of = items[order], lengths[order], bin_of[order]
    fill = np.bincount(bin_of, weights=lengths).astype(int)
    place = np.cumsum(lengths) - lengths - (np.cumsum(fill) - fill)[bin_of]
    rows = zip(*(column.tolist() for column in (items, lengths, bin_of, place, fill[bin_of])), strict=True)
    return [dict(zip(("item", "length", "bin", "place", "fill"), row, strict=True)) for row in rows]


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Pack each row's ``text`` into as few sequences of ``capacity`` tokens as the search finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    and, with ``keep_ids``, ``ids``. ``start`` counts the document's ids before the piece, and ``offset``
    the sequence's before it. Null and empty texts are a piece that holds only ``end_id``; repeated
    rows and rows with a null ``doc_id`` are packed like any other.
    """
    pieces = token_pieces(documents, tokenizer, capacity, end_id, keep_ids)
    pieces = pieces.withColumn("item", F.monotonically_increasing_id()).checkpoint()
    short = pieces.where(F.col("length") < capacity).select("item", "length")
    shards = max(1, round(short.count() / SHARD))
    packed = pack_items(short, capacity, shards).checkpoint()
    loose = packed.where(F.col("fill") < 0.99 * capacity)
    again = pack_items(loose.select("item", "length"), capacity, max(1, round(loose.count() / SHARD)))
    number = "3 * (shard * 4294967296L + bin)"
    sequences = (
        packed.where(F.col("fill") >= 0.99 * capacity)
        .selectExpr("item", f"{number} as sequence_id", "place as offset")
        .union(again.selectExpr("item", f"{number} + 1 as sequence_id", "place as offset"))
    )
    return (
        pieces.join(sequences, "item", "left")
        .withColumns({"sequence_id": F.expr("coalesce(sequence_id, 3 * item + 2)"), "offset": F.expr("cast(coalesce(offset, 0) as long)")})
        .drop("item")
    )


def document_sequences(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 1024 tokens that hold all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{source}/documents.parquet"), f"{folder}/byte_bpe_50k.json")
