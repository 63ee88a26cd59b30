"""Byte-level BPE against the library, exact round trips, appends and edits."""

import hashlib
import os
import random

import pytest
import tiktoken

from ledgerline.llm.byte_pairs import PATTERN, BytePairCodec, PrefixTokens, byte_pair_ids, byte_pair_text, digest_byte_pairs
from tests.llm.test_tokens import texts

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(RANKS)


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=dict(codec.vocabulary), special_tokens={})


def test_ids_equal_the_library_and_decode(spark, library):
    rows = [(number, text, "x") for number, text in enumerate(texts())] + [(None, "no id", "x"), (3, "again", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for number, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        want.append((number, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())))
    found = digest_byte_pairs(documents, RANKS)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert digest_byte_pairs(documents.limit(0), RANKS).count() == 0
    back = documents.select("text", byte_pair_text(byte_pair_ids(documents["text"], RANKS), RANKS).alias("back"))
    assert all((row["text"] or "") == row["back"] for row in back.collect())


def test_every_token_encodes_to_itself(codec):
    for token in codec.vocabulary:
        assert PrefixTokens(codec.vocabulary, token).ids() == [codec.vocabulary[token]]


def test_appends_and_edits_equal_a_fresh_encoding(codec):
    pick = random.Random(7)
    for _ in range(300):
        letters = pick.choice(["ab", "the an in", "éü漢字", "    \n"])
        make = lambda n: "".join(pick.choice(letters) for _ in range(pick.randint(0, n))).encode()
        table = PrefixTokens(codec.vocabulary, make(60))
        table.append(make(20))
        assert table.ids() == PrefixTokens(codec.vocabulary, table.data).ids()
        start = pick.randint(0, len(table.data))
        table.replace(start, pick.randint(start, len(table.data)), make(9))
        assert table.ids() == PrefixTokens(codec.vocabulary, table.data).ids()


def test_an_edit_costs_no_more_than_its_surroundings(codec):
    table = PrefixTokens(codec.vocabulary, b"internationalisation" * 500)
    assert table.replace(100, 103, b"xyz") < 200
    assert table.ids() == PrefixTokens(codec.vocabulary, table.data).ids()
