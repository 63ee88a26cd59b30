"""Encoding and decoding with byte-level BPE ranks, from tables of prefixes.

Byte-pair merging gives each prefix of a piece exactly one possible last token: the one that
ends there and that merging would leave beside the last token of the prefix before it. These
last tokens are found from left to right and stored, one for each byte, and the piece's tokens are read
back from its end. A table is continued when bytes are appended. After an edit, it is filled
again only until as many last tokens in a row agree with the old ones as the longest token has bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.word_table import WordTable, text_blocks

#: Pieces of a text that are encoded separately: English contractions, letters, digits, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(dict):
    """Ranks of tokens by their bytes. A pair of symbols merges into a token in the order of ranks.

    Every token must be what merging makes of its own bytes, and rank after the two parts that it is made of.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.beyond = max(self.tokens) + 1
        self._ends: dict[int, tuple[list, list]] = {}
        self.beside = PairTable(self._stay)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """A file with a token in base 64 and its rank on each line."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def _last_merge(self, token: bytes) -> tuple[bytes, bytes]:
        """The two symbols that merge into a token."""
        symbols = [token[at : at + 1] for at in range(len(token))]
        while len(symbols) > 2:
            merges = [self.get(a + b, self.beyond) for a, b in zip(symbols, symbols[1:])]
            at = merges.index(min(merges))
            if merges[at] == self.beyond:
                raise ValueError(f"merging never gives the token {token!r}")
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols[0], symbols[1]

    def _ends_of(self, rank: int) -> tuple[list, list]:
        """The symbols that stood at a token's left and right end while it was merged.

        Each comes with the rank of the merge that took it up.
        """
        if rank not in self._ends:
            token = self.tokens[rank]
            ends = ([(token, self.beyond)], [(token, self.beyond)])
            if len(token) > 1:
                for side, part in enumerate(self._last_merge(token)):
                    ends[side].extend([(part, rank), *self._ends_of(self[part])[side][1:]])
            self._ends[rank] = ends
        return self._ends[rank]

    def _stay(self, pair: int) -> bool:
        """Whether merging leaves two tokens as they are when they stand side by side."""
        left, right = divmod(pair, self.beyond)
        for a, taken_a in self._ends_of(left)[1]:
            for b, taken_b in self._ends_of(right)[0]:
                merge = self.get(a + b)
                if merge is not None and merge < taken_a and merge <= taken_b:
                    return False
        return True


class PairTable(dict):
    """Remembers a function's value for each number, and starts anew when it holds too many."""

    def __init__(self, compute: Callable[[int], bool], most: int = 3_000_000):
        super().__init__()
        self._compute, self._most = compute, most

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self._most:
            self.clear()
        self[pair] = value = self._compute(pair)
        return value


class PrefixTokens:
    """A piece of bytes and, for each of its prefixes, the rank of the last token."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self.data = b""
        self._last: list[int] = []
        self.append(data)

    def _fill(self, stop: int) -> None:
        """Find the last tokens of further prefixes, up to the one of ``stop`` bytes."""
        known, data, last = self._vocabulary, self.data, self._last
        rank_of, beside, longest, beyond = known.get, known.beside, known.longest, known.beyond
        for end in range(len(last) + 1, stop + 1):
            for start in range(end - longest if end > longest else 0, end):
                rank = rank_of(data[start:end])
                if rank is not None and (start == 0 or beside[last[start - 1] * beyond + rank]):
                    last.append(rank)
                    break
            else:
                raise ValueError(f"no token for the byte {data[end - 1]}")

    def append(self, data: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        self.data += data
        self._fill(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put other bytes in place of a range. Returns how many prefixes were looked at again."""
        old, moved = self._last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self._last = old[:start]
        self._fill(start + len(data))
        agreed = 0
        while len(self._last) < len(self.data) and agreed < self._vocabulary.longest:
            at = len(self._last)
            self._fill(at + 1)
            agreed = agreed + 1 if self._last[at] == old[at - moved] else 0
        filled = len(self._last) - start
        self._last += old[len(self._last) - moved :]
        return filled

    def ids(self) -> list[int]:
        """The ranks of the tokens of all the bytes."""
        found, stop, tokens = [], len(self.data), self._vocabulary.tokens
        while stop:
            found.append(self._last[stop - 1])
            stop -= len(tokens[found[-1]])
        return found[::-1]


class BytePairCodec:
    """Encodes texts with a vocabulary and a pattern of pieces, and decodes ids."""

    def __init__(self, path: str, pattern: str = PATTERN):
        self.vocabulary = Vocabulary.read(path)
        self._piece = regex.compile(pattern)
        self._pieces = WordTable(self._convert, 12_000_000)

    def encode_pieces(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """The ids of each piece. Pieces in sorted order share the work on the bytes that they begin with."""
        table = PrefixTokens(self.vocabulary)
        for piece in pieces:
            shared = 0
            for a, b in zip(piece, table.data):
                if a != b:
                    break
                shared += 1
            table.replace(shared, len(table.data), piece[shared:])
            yield table.ids()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))

    def _convert(self, pieces: list[str]) -> list[tuple[str, bytes]]:
        """Each piece's ids, in decimal and joined by commas, and the bytes that they decode to."""
        data = sorted(piece.encode() for piece in pieces)
        found = {piece: (",".join(map(str, ids)), self.decode(ids)) for piece, ids in zip(data, self.encode_pieces(data))}
        return [found[piece.encode()] for piece in pieces]

    def encode_and_decode(self, texts: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each text's ids, in decimal and joined by commas, and the bytes that they decode to."""
        for block in text_blocks(texts):
            cut = list(map(self._piece.findall, block))
            self._pieces.learn(chain.from_iterable(cut))
            for pieces in cut:
                found = self._pieces.values_of(pieces)
                yield ",".join([ids for ids, _ in found]), b"".join([data for _, data in found])


@lru_cache(maxsize=2)
def _codec(path: str, pattern: str) -> BytePairCodec:
    return BytePairCodec(path, pattern)


def byte_pair_ids(text: Column, ranks: str, pattern: str = PATTERN) -> Column:
    """The ids of a text column as ``array<int>``; null encodes as empty. ``ranks`` is the path of the rank file."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        found = _codec(ranks, pattern).encode_and_decode(texts)
        return pd.Series([list(map(int, ids.split(","))) if ids else [] for ids, _ in found])

    return encode(F.coalesce(text, F.lit("")))


def byte_pair_text(ids: Column, ranks: str) -> Column:
    """The text of a column of ids; null and empty lists decode to an empty text, broken characters to U+FFFD."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        codec = _codec(ranks, PATTERN)
        return pd.Series([codec.decode(own).decode(errors="replace") for own in lists], dtype=object)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def digest_byte_pairs(documents: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """Encode each row's ``text``, decode the ids, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per input row,
    repeated rows included. Null and empty texts have no ids and decode to an empty text.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(data).hexdigest())
            for ids, data in _codec(ranks, pattern).encode_and_decode(texts)
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests(F.coalesce("text", F.lit(""))).alias("digest")).select("doc_id", "digest.*")


def document_byte_pairs(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under a multilingual vocabulary, to verify that encoding is reversible."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest_byte_pairs(spark.read.parquet(f"{source}/documents.parquet"), f"{folder}/byte_bpe_multi_50k.tiktoken")
