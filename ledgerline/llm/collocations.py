"""Collocations: phrases whose words stand together more often than apart.

Phrases are counted by dynamic itemset counting. The texts are cut into shards, which are scanned in turn,
again and again. Single words are counted from the first scan on. A longer phrase becomes active
as soon as the phrases without its last and without its first word have both reached the threshold, and
is then counted for one full cycle of shards, while shorter ones may still be under way. Its
count is exact, since the cycle takes in every shard once.

What the scans need to know of the phrases that reached the threshold is the number of the scan after
which each did. A table of fixed size holds these numbers by the phrases' hashes. Where
two phrases share a place in it, one may be counted without need, never missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.word_table import text_blocks
from ledgerline.session import settings
from ledgerline.sources.files import delete
from ledgerline.sources.scratch import scratch_folder

LEAST = 30
LONGEST = 4
SHARDS = 2
TOP = 2000
COUNTS = "lang string, phrase string, words int, start int, n long"
UNKNOWN = "und"
#: Each scan's shuffle files go once its counts are written.
CLEAN = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Places for phrases in the table that scans share.
PLACE_BITS = 24
NEVER = 255
CUT = b"\xff"  # occurs in no UTF-8 text
SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", CUT * 10)


def word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    """A number for each word in a language."""
    seed = xxh64_intdigest(lang.encode()) & 0xFFFFFFFF
    return np.fromiter((xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def lengthen(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers of phrases with one more word each."""
    mixed = (phrases ^ (phrases >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words
    return mixed ^ (mixed >> np.uint64(32))


def place(phrases: np.ndarray) -> np.ndarray:
    """Each phrase's place in the shared table."""
    return (phrases * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def phrase_counts(texts: list[str], lang: str, since: np.ndarray, scan: int, shards: int, longest: int) -> Iterator[tuple]:
    """Count the phrases of some texts that are active in a scan.

    Gives lists of phrases of one length, with that length, the scans in which they became active, and their counts.
    The phrase of no words has the number of all words. ``since`` tells after how many scans the phrase
    at each place reached the threshold.
    """
    tokens = CUT.join([text.encode() for text in texts]).lower().translate(SIGNS).replace(CUT, b" \xff ").split()
    words = list(dict.fromkeys([CUT, *tokens]))
    number = dict(zip(words, range(len(words))))
    at = np.fromiter(map(number.__getitem__, tokens), np.int32, len(tokens))
    if scan < shards:
        counts = np.bincount(at, minlength=len(words))
        yield [b""], 0, np.zeros(1, np.int32), counts[1:].sum(keepdims=True)
        yield words[1:], 1, np.zeros(len(words) - 1, np.int32), counts[1:]
    hashes = word_hashes(words, lang)
    reached = since[place(hashes)]
    reached[0] = NEVER  # no phrase holds a sign that cuts
    hashes, reached = hashes[at], reached[at]
    single = hashes
    for length in range(2, longest + 1):
        start = np.maximum(reached[:-1], reached[1:])
        if not (start < NEVER).any():
            return
        hashes = lengthen(hashes[:-1], single[length - 1 :])
        active = np.flatnonzero((start <= scan) & (start > scan - shards))
        if len(active):
            active = active[np.argsort(hashes[active], kind="stable")]
            fresh = np.ones(len(active), bool)
            fresh[1:] = hashes[active[1:]] != hashes[active[:-1]]
            for offset in range(length):
                word = at[active + offset]
                fresh[1:] |= word[1:] != word[:-1]
            firsts = np.flatnonzero(fresh)
            found = active[firsts]
            phrases = [b" ".join(tokens[i : i + length]) for i in found.tolist()]
            yield phrases, length, start[found].astype(np.int32), np.diff(firsts, append=len(active))
        reached = np.maximum(since[place(hashes)], start)


def frequent_phrases(documents: DataFrame, folder: str, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences in texts of one language.

    Letters A-Z count as lower case. Signs of punctuation and line ends cut a text into pieces, and spaces and tabs
    cut those into words; phrases don't reach beyond a piece, and overlapping occurrences all count.
    Null texts count as empty, and a null ``lang`` as ``und``.

    Returns ``lang, phrase, words, n``. The phrase of no words, which every language has, counts all
    words. Intermediate tables are kept in ``folder``, from which the result is read.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.withColumn("shard", F.monotonically_increasing_id() % shards)
    dealt.write.partitionBy("shard").parquet(f"{folder}/texts")
    stored = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")
    since = np.full(1 << PLACE_BITS, NEVER, np.uint8)
    counted = None
    last = scan = 0
    while scan < last + shards:
        if scan + shards >= NEVER:
            raise ValueError(f"{shards} shards need too many scans")
        shared = spark.sparkContext.broadcast(since)
        found = stored.where(F.col("shard") == scan % shards).mapInArrow(_scanner(shared, scan, shards, longest), COUNTS)
        total = (found if counted is None else found.union(counted)).groupBy("lang", "phrase", "words", "start").agg(F.sum("n").alias("n"))
        # Rare phrases stay only as long as their cycle isn't complete.
        kept = total.where((F.col("n") >= least) | (F.col("words") == 0) | (F.col("start") + shards > scan + 1))
        kept.write.parquet(f"{folder}/counts-{scan}")
        shared.destroy()
        counted = spark.read.schema(COUNTS).parquet(f"{folder}/counts-{scan}")
        if scan:
            delete(spark, f"{folder}/counts-{scan - 1}")
        scan += 1
        fresh = _places(counted.where((F.col("n") >= least) & F.col("words").between(1, longest - 1))) & (since == NEVER)
        if fresh.any():
            since[fresh] = last = scan
    return counted.drop("start")


def _scanner(shared, scan: int, shards: int, longest: int):
    types = pa.schema({"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "start": pa.int32(), "n": pa.int64()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in batch.to_pandas().groupby("lang")["text"]:
                for block in text_blocks(texts, 4_000_000):
                    for phrases, words, start, n in phrase_counts(block, lang, shared.value, scan, shards, longest):
                        names = pa.array(phrases, pa.binary()).cast(pa.string())
                        columns = [[lang] * len(phrases), names, np.full(len(phrases), words), start, n]
                        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types.types)], types)

    return count


def _places(phrases: DataFrame) -> np.ndarray:
    """Which places of the shared table some phrases take, as a mask. Only its bits reach the driver."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, own in frame.groupby("lang")["phrase"]:
                words = own.map(lambda phrase: phrase.encode().split(b" "))
                for _, same in words.groupby(words.map(len)):
                    first, *later = (word_hashes(list(column), lang) for column in zip(*same))
                    found = reduce(lengthen, later, first)
                    yield pd.DataFrame({"place": place(found)})

    bits = (
        phrases.select("lang", "phrase")
        .mapInPandas(find, "place long")
        .groupBy(F.expr("place div 64").alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
        .toArrow()
    )
    mask = np.zeros(1 << (PLACE_BITS - 6), np.int64)
    mask[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return np.unpackbits(mask.view(np.uint8), bitorder="little").astype(bool)


def score_collocations(phrases: DataFrame, inside: int = 80) -> DataFrame:
    """Score the phrases of two words and more that :func:`frequent_phrases` returns.

    A cut divides a phrase into two parts. With ``a``, ``l`` and ``r`` occurrences of the phrase and its parts,
    the cut scores two million times ``a / (l + r)``, rounded down; a million means that neither part occurs without the
    other. The lowest score counts, and of equal ones that of the shortest first part.

    A phrase is left out if a longer one that holds it has at least ``inside`` percent of its
    occurrences. Returns ``lang, phrase, a, l, r, score``.
    """
    long = phrases.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"))
    part = phrases.where("words >= 1").select(F.col("lang").alias("of"), F.col("phrase").alias("part"), "n")
    cuts = long.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("array_join(slice(split(phrase, ' '), 1, k), ' ')"))
    cuts = cuts.withColumn("rest", F.expr("array_join(slice(split(phrase, ' '), k + 1, words), ' ')"))
    for name, column in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(part.withColumnRenamed("n", name), F.expr(f"lang = of and {column} = part")).drop("of", "part")
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    within = (
        long.where("words >= 3")
        .select("lang", "a", "words", F.split("phrase", " ").alias("all"), F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
        .select("lang", "a", F.explode(F.expr("transform(sequence(1, words - size + 1), i -> array_join(slice(all, i, size), ' '))")).alias("held"))
        .groupBy(F.col("lang").alias("of"), "held")
        .agg(F.max("a").alias("longer"))
    )
    covered = F.expr(f"longer is not null and cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {inside}")
    joined = scored.join(within, F.expr("lang = of and phrase = held"), "left").where(~covered)
    return joined.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(
    documents: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, inside: int = 80, shards: int = SHARDS
) -> DataFrame:
    """The ``top`` collocations of each language, by score, then by number of occurrences, then by phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts all words of the language. Repeated rows count
    each time. Languages without a phrase of ``least`` occurrences give no row. See :func:`frequent_phrases` for
    words, phrases and nulls, and :func:`score_collocations` for the scores.
    """
    with scratch_folder(documents.sparkSession, "phrases") as folder, settings(documents.sparkSession, CLEAN):
        phrases = frequent_phrases(documents, folder, least, longest, shards)
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = score_collocations(phrases, inside).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        words = phrases.where("words = 0").select("lang", "n")
        return best.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score").checkpoint()


def document_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The best collocations of all documents in each language, for vocabularies and for spotting boilerplate."""
    return mine_collocations(spark.read.parquet(f"{source}/documents.parquet"))
