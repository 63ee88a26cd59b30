"""SentencePiece encoding and decoding through a table of distinct words.

The library joins characters into pieces over a whole text. When no piece of a
vocabulary has a white-space marker after another character, no merge crosses
the start of a marked word, so each distinct word can be segmented once. A text's
ids are then its words' ids joined by position, and its decoded text their
decoded words.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.word_table import WordTable, text_blocks

MARKER = "▁"


class PieceCodec:
    """Encodes and decodes texts with a model file.

    Raises ``ValueError`` for a model in which pieces cross white-space markers.
    """

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError(f"{path} has pieces that cross white-space markers")
        self._marker_id = self._model.piece_to_id(MARKER)
        self._words = WordTable(self._segment, 12_000_000)

    def _segment(self, words: list[str]) -> list[tuple[str, str]]:
        """Each word's ids, in decimal and joined by commas, and the text that they decode to.

        The library puts a marker before what it encodes and drops it when it decodes; it is the word's own.
        """
        found = [ids or [self._marker_id] for ids in self._model.encode(words, num_threads=1)]
        texts = self._model.decode(found, num_threads=1)
        return [
            (",".join(map(str, ids)), word if text == word else text)
            for ids, text, word in zip(found, texts, words, strict=True)
        ]

    def encode_and_decode(self, texts: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Each text's ids, in decimal and joined by commas, and the text that they decode to."""
        for block in text_blocks(texts):
            words = [marked_words(text) if text else [] for text in block]
            self._words.learn(chain.from_iterable(words))
            for own in words:
                found = self._words.values_of(own)
                yield ",".join([ids for ids, _ in found]), " ".join([text for _, text in found])

    def decode(self, lists: Iterable) -> list[str]:
        """The text of each list of ids."""
        return self._model.decode([list(map(int, ids)) for ids in lists], num_threads=1)


def marked_words(text: str) -> list[str]:
    """Cut a text before each run of markers; a word stands for ``MARKER + word``.

    A space and the marker character mean the same to the library.
    """
    text = text.replace(MARKER, " ")
    words = text.split(" ")
    if "  " not in text and text[0] != " ":
        return words
    out, spaces = [], -1  # spaces that wait for a word, without the one it stands for
    for word in words:
        spaces += 1
        if word:
            out.append(" " * spaces + word)
            spaces = -1
    if spaces >= 0:
        out.append(" " * spaces)
    return out


@lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def piece_ids(text: Column, model: str) -> Column:
    """The ids of a text column as ``array<int>``; null encodes as empty."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([list(map(int, ids.split(","))) if ids else [] for ids, _ in _codec(model).encode_and_decode(texts)])

    return encode(F.coalesce(text, F.lit("")))


def piece_text(ids: Column, model: str) -> Column:
    """The text of a column of ids; null and empty lists decode to an empty text."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return pd.Series(_codec(model).decode(lists))

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def digest_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Encode each row's ``text``, decode the ids, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per input row,
    repeated rows included. Null and empty texts have no ids and decode to an empty text.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (ids.count(",") + 1 if ids else 0, sha256(ids), sha256(text))
            for ids, text in _codec(model).encode_and_decode(texts)
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests(F.coalesce("text", F.lit(""))).alias("digest")).select("doc_id", "digest.*")


def sha256(text: str) -> str:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return hashlib.sha256(text.encode()).hexdigest()


def document_pieces(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece counts and digests of all documents, to verify that encoded training data is complete and reversible."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest_pieces(spark.read.parquet(f"{source}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
