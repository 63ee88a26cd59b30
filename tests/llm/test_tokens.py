"""Token counts, SentencePiece ids and packing against the tokenizers' own libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.packing import best_fit, evolve, pack_documents
from ledgerline.llm.sentence_pieces import digest_pieces, piece_ids, piece_text
from ledgerline.llm.token_counts import count_document_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "  ", "a  b", " a ", "a\n b", "\tx  y z", "ΑΣ Σ ΟΔΟΣ", "İstanbul ẞ ŉ ﬁ", "a\x1cb \x1f", "é É ́x",
    "don't I'LL we'Ve 12345", "a<|startoftext|> b <|endoftext|>c", "x▁y ▁ ▁▁z", "日本語 テキスト 🎉👩‍👩‍👧", "\x00a\x00",
    "<s> </s> <unk> <0x41>", "a" * 5000, "\r\n\r\n", "word " * 6000,
]


def texts():
    """Odd texts, random mixtures of awkward characters made up for the test, and a repeated row."""
    pick = random.Random(3)
    letters = "aA bé Σσς▁\n\t'sİ1٣́\x1c🎉!,.<|>"
    mixed = ["".join(pick.choice(letters) for _ in range(pick.randint(1, 40))) for _ in range(400)]
    return [*ODD, *mixed, "again", "again"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(number, text, "x") for number, text in enumerate(texts())] + [(None, "no id", "x"), (1, "again", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def by_id(rows):
    return {row["doc_id"]: row for row in rows if row["doc_id"] not in (None, 1)}


def test_token_counts_equal_the_library(documents):
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    found = count_document_tokens(documents, f"{FOLDER}/word_bpe_49k.json", limit=2048).collect()
    assert len(found) == len(texts()) + 2
    rows = by_id(found)
    for number, text in enumerate(texts()):
        if number != 1:
            n = len(library.encode(text or "", add_special_tokens=False).ids)
            own = rows[number]
            assert (own["n_tokens"], own["n_bytes"], own["over_limit"]) == (n, len((text or "").encode()), n > 2048), text


def test_pieces_equal_the_library_and_decode(documents):
    model = f"{FOLDER}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = by_id(digest_pieces(documents, model).collect())
    for number, text in enumerate(texts()):
        if number != 1:
            ids = library.encode(text or "")
            own = rows[number]
            assert own["n_tokens"] == len(ids)
            assert own["ids_sha256"] == digest(",".join(map(str, ids))), text
            assert own["decoded_sha256"] == digest(library.decode(ids)), text
    ids = documents.where("doc_id = 15").select(piece_ids(documents["text"], model).alias("ids"))
    assert ids.select(piece_text(ids["ids"], model)).first()[0] == texts()[15]


def test_packing_holds_every_token_once(documents):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = pack_documents(documents, f"{FOLDER}/byte_bpe_50k.json", capacity=1024, end_id=2).collect()
    sequences, pieces = {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append(row)
        pieces.setdefault(row["doc_id"], []).append(row)
    for own in sequences.values():
        end = 0
        for row in sorted(own, key=lambda row: row["offset"]):
            assert row["offset"] == end
            end += row["length"]
        assert end <= 1024
    for number, text in enumerate(texts()):
        if number == 1:
            continue
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[number], key=lambda row: row["piece"])
        assert [row["piece"] for row in own] == list(range(-(-len(ids) // 1024)))
        assert sum(row["length"] for row in own) == len(ids)
        for row in own:
            part = ids[row["start"] : row["start"] + row["length"]]
            assert row["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes()), text
            assert row["piece"] == 0 or row["length"] == 1024
    assert len(sequences) <= -(-sum(row["length"] for row in rows) // 1024) + 1


def test_packing_of_no_documents(documents):
    assert pack_documents(documents.limit(0), f"{FOLDER}/byte_bpe_50k.json").count() == 0


def test_evolution_is_no_worse_than_best_fit():
    lengths = np.random.default_rng(5).integers(200, 700, 500)
    packed = evolve(lengths, [], 1024, seed=1)
    assert np.bincount(packed, weights=lengths).max() <= 1024
    assert packed.max() + 1 <= len(best_fit(np.argsort(-lengths).tolist(), lengths.tolist(), 1024, []))
