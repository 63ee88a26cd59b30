"""Removal of lines that many documents repeat, decided from hashes alone.

Lines are compared by a key: stripped of ASCII white space, with A-Z in lower case. Only
the keys' 128-bit hashes travel. They are partitioned by ranges of hash and document and sorted
by hash, document and position, so even a line that stands in a third of all documents is spread
over several tasks. Each task streams through its range, takes a line's first occurrence in each document and
sums these up to one row for each hash; only such rows meet those of other ranges. What comes back for
a document is a sparse bitmap of the lines to keep, in words of 64 lines; lines of words that it lacks
are all kept. All work is in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    inner = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    plain = F.octet_length(inner) == F.char_length(inner)
    return F.when(plain, F.lower(inner)).otherwise(F.translate(inner, UPPER, LOWER))


def first_occurrences(spots: DataFrame) -> DataFrame:
    """The first line of each hash in each document, from ranges that are sorted by hash, document and position."""
    ranges = spots.repartitionByRange("hash", "check", "doc_id").sortWithinPartitions("hash", "check", "doc_id", "line")
    lines = Window.partitionBy("hash", "check", "doc_id").orderBy("line")
    return ranges.withColumn("nth", F.row_number().over(lines)).where("nth = 1").drop("nth")


def repeated_line_bitmaps(
    documents: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """Which lines of each text to keep.

    A key of at least ``least_chars`` characters that stands in at least ``least_documents``
    documents loses all its lines, except those in the largest ``doc_id`` that holds it.

    Returns ``doc_id, text_hash, kept, n_dropped`` for texts with lines to drop: ``kept`` maps
    a word's number to its bits, of which bit i stands for line ``64 * word + i``. ``text_hash`` tells apart
    texts that share a ``doc_id``. Rows with a null ``doc_id`` are neither counted nor changed.
    """
    lines = documents.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "value")
    )
    keyed = lines.withColumn("value", line_key(F.col("value"))).where(F.char_length("value") >= least_chars)
    spots = keyed.select(
        "doc_id", "text_hash", "line", F.xxhash64("value").alias("hash"), F.xxhash64(F.lit(1), "value").alias("check")
    ).checkpoint()
    repeated = (
        first_occurrences(spots)
        .groupBy("hash", "check")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= least_documents)
        .checkpoint()  # stored, so that the join below can be split where a third of all documents have one line
    )
    words = (
        spots.join(repeated, ["hash", "check"])
        .where("doc_id < keeper")
        .groupBy("doc_id", "text_hash", F.expr("line div 64").cast("int").alias("word"))
        .agg(F.expr("~bit_or(shiftleft(1L, line % 64))").alias("bits"))
    )
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("kept"),
        F.sum(64 - F.bit_count("bits")).alias("n_dropped"),
    )


def without_repeated_lines(
    documents: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """Each row with the lines that stay in ``text``, and the numbers of its lines and of those dropped.

    Adds ``n_lines`` and ``n_dropped``. A null text stays null and counts as one empty line. See
    :func:`repeated_line_bitmaps` for what is dropped.
    """
    bitmaps = repeated_line_bitmaps(documents, least_chars, least_documents).withColumnsRenamed(
        {"doc_id": "_doc_id", "text_hash": "_text_hash", "kept": "_kept", "n_dropped": "_n_dropped"}
    )
    kept = "array_join(filter(split(text, '\\n'), (line, i) -> getbit(coalesce(_kept[i div 64], -1L), i % 64) = 1), '\\n')"
    return (
        documents.withColumn("_hash", F.xxhash64("text"))
        .join(bitmaps, F.expr("doc_id = _doc_id and _hash = _text_hash"), "left")
        .withColumns(
            {
                "n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(1)).cast("long"),
                "n_dropped": F.coalesce("_n_dropped", F.lit(0)).cast("long"),
                "text": F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.expr(kept)),
            }
        )
        .drop("_hash", *bitmaps.columns)
    )


def document_line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Line counts of all documents before and after dropping repeated lines, with a digest of what stays."""
    kept = without_repeated_lines(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
