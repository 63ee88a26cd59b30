"""Token counts of texts under a byte-pair vocabulary, without producing ids.

A word starts as one symbol per UTF-8 byte. Adjacent symbols are merged in the
order of the vocabulary's merge ranks: a heap gives the pair of lowest rank, and
a linked list of the symbols gives its neighbours. Every merge removes one
symbol, so a word's token count is its number of bytes less its merges, and a
word of n bytes takes O(n log n) steps whatever its length.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.word_table import WordTable


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the code
    points from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = [], 256
    for byte in range(256):
        letters.append(chr(byte) if byte in printable else chr(spare))
        spare += byte not in printable
    return letters


class TokenCounter:
    """Counts tokens as a tokenizer file's own library does.

    The file must describe byte-pair encoding over lower-cased words without
    white space; other layouts raise ``ValueError``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError(f"{path} does not describe lower-cased words without white space")
        self._piece = regex.compile(split["pattern"]["Regex"])
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self._special = regex.compile("|".join(special)) if special else None
        self._suffix = spec["model"]["end_of_word_suffix"] or ""
        self._rank = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self._letters = byte_letters()
        self._pieces = WordTable(lambda pieces: map(self.count_piece, pieces))
        self._words = WordTable(lambda words: map(self._count_word, words), 12_000_000)

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as that token."""
        if self._special is None or "<" not in text:
            return sum(self._words.values_of(text.split(" ")))
        parts = self._special.split(text)
        return len(parts) - 1 + sum(sum(self._words.values_of(part.split(" "))) for part in parts)

    def _count_word(self, word: str) -> int:
        if not word.isascii():
            # Letters are lowered one by one, so a capital sigma never becomes the final form.
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        return sum(self._pieces.values_of(self._piece.findall(word.lower())))

    def count_piece(self, piece: str) -> int:
        """Symbols left of one piece after all its merges."""
        symbols = [self._letters[byte] for byte in piece.encode()]
        symbols[-1] += self._suffix
        n, rank = len(symbols), self._rank
        if n == 1:
            return 1
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank.get(pair)) is not None]
        heapify(heap)
        merges = 0
        while heap:
            r, left = heappop(heap)
            right = after[left]
            if right >= n or rank.get((symbols[left], symbols[right])) != r:
                continue  # one of the two has been merged since
            symbols[left] += symbols[right]
            symbols[right] = None
            merges += 1
            beyond = after[left] = after[right]
            if beyond < n:
                before[beyond] = left
                if (r := rank.get((symbols[left], symbols[beyond]))) is not None:
                    heappush(heap, (r, left))
            if (first := before[left]) >= 0 and (r := rank.get((symbols[first], symbols[left]))) is not None:
                heappush(heap, (r, first))
        return n - merges


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column; null counts as empty.

    ``tokenizer`` is the path of the tokenizer file, the same on every machine.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(tokenizer).count)

    return count(F.coalesce(text, F.lit("")))


def count_document_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of each row's ``text``, and whether it exceeds ``limit`` tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row, repeated
    rows included. Null and empty texts have no bytes and no tokens; a null ``doc_id`` stays null.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, to plan context lengths and spot documents that exceed one."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_document_tokens(spark.read.parquet(f"{source}/documents.parquet"), f"{folder}/word_bpe_49k.json")
