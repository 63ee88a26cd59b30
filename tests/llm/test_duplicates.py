"""Near duplicates of texts, lines and vectors against brute force."""

import collections
import hashlib
import itertools
import random

import numpy as np
import pytest
import xxhash

from ledgerline.llm import buckets
from ledgerline.llm.components import connected_components
from ledgerline.llm.embedding_dedup import near_duplicate_vectors
from ledgerline.llm.line_dedup import first_occurrences, without_repeated_lines
from ledgerline.llm.simhash import drop_near_duplicates, fingerprint_keys, link_fingerprints, near_duplicates, text_fingerprint


def groups_of(nodes, links):
    """Smallest node reachable from each node."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def flipped(value: int, bits) -> int:
    for bit in bits:
        value ^= 1 << int(bit)
    return int(np.uint64(value % 2**64).astype(np.int64))


def test_fingerprint_follows_its_definition():
    text = "One two\tTHREE four É five\x0bsix"
    words = [word for word in text.translate({65 + i: 97 + i for i in range(26)}).replace("\t", " ").replace("\x0b", " ").split(" ")]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(text) % 2**64 == bits
    assert text_fingerprint("Two Words") % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert text_fingerprint(" \n") == 0


def test_keys_meet_for_all_patterns_of_four_bits():
    pick = np.random.default_rng(1)
    one = pick.integers(-(2**63), 2**63, 4000, dtype=np.int64)
    other = np.array([flipped(int(x), pick.choice(64, n % 5, replace=False)) for n, x in enumerate(one)])
    keys = [set(zip(*(column.tolist() for column in fingerprint_keys(side)), strict=True)) for side in (one, other)]
    assert {at for at, _ in keys[0] & keys[1]} == set(range(len(one)))


@pytest.mark.parametrize("most", [4096, 20])
def test_linked_fingerprints_equal_brute_force(spark, monkeypatch, most):
    """Also with buckets so small that crowded ones are split over tasks."""
    monkeypatch.setattr(buckets.compare_buckets, "__defaults__", (most,))
    pick = np.random.default_rng(2)
    values = {0}
    for _ in range(6):
        centre = int(pick.integers(2**63))
        values |= {flipped(centre, pick.choice(64, pick.integers(0, 6), replace=False)) for _ in range(60)}
    values = sorted(values)
    near = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 4]
    frame = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    found = {row["id"]: row["root"] for row in link_fingerprints(frame).collect()}
    assert {value: found.get(value, value) for value in values} == groups_of(values, near)


def test_near_duplicate_documents(spark):
    words = [f"word{i}" for i in range(400)]
    text = " ".join(words)
    rows = [
        (5, text), (3, text.upper()), (9, text + " more"), (4, " ".join(reversed(words))), (7, None), (6, ""), (8, " \t"), (None, text), (4, "other text"),
    ]
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, fingerprint string")
    found = {(row["doc_id"], row["component_id"]) for row in near_duplicates(documents).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (4, 4), (7, 6), (6, 6), (8, 6), (None, 3)}
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [3, 4, 4, 6]
    assert near_duplicates(documents.limit(0)).count() == 0


def test_one_row_of_each_group_stays_also_where_ids_repeat(spark):
    first, second, third = ("".join(f"{word}{n} " for n in range(400)) for word in ("one", "two", "three"))
    rows = [(3, first), (5, first), (5, second), (7, second + "more"), (8, third), (8, third), (None, third), (None, None), (None, "")]
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, root string").repartition(4)
    kept = sorted(((row["doc_id"], row["text"] or "") for row in drop_near_duplicates(documents).collect()), key=repr)
    assert kept == sorted([(3, first), (5, second), (8, third), (None, "")], key=repr)
    assert drop_near_duplicates(documents.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(500, 501), (7, 7), (None, 3)]
    found = {row["id"]: row["root"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 301)}, 501: 500}


def test_repeated_lines_go_from_all_but_the_largest_id(spark):
    line, short = "A line that is long enough to be compared É", "short line"
    rows = [(i, f"  {line.upper().replace('É', 'É')}\t\n{short}\nown {i}\n{line}") for i in range(6)]
    rows += [(10, line.replace("É", "é")), (11, None), (12, ""), (None, line), (2, "another text\n" + line), (3, rows[3][1])]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_lines int")
    found = sorted((row["doc_id"], row["n_lines"], row["n_dropped"], row["text"]) for row in without_repeated_lines(documents).where("doc_id is not null").collect() if row["text"] is not None)
    kept = {i: f"{short}\nown {i}" for i in range(5)}
    expected = [(i, 4, 2, kept[i]) for i in range(5)] + [(5, 4, 0, rows[5][1]), (10, 1, 0, line.replace("É", "é")), (12, 1, 0, "")]
    expected += [(2, 2, 1, "another text"), (3, 4, 2, kept[3])]
    assert found == sorted(expected)
    rest = without_repeated_lines(documents).where("doc_id is null or doc_id = 11").collect()
    assert {(row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in rest} == {(None, line, 1, 0), (11, None, 1, 0)}
    assert without_repeated_lines(documents.limit(0)).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    """Random texts over few lines, one of which stands in almost all of them, often more than once."""
    draw = random.Random(5)
    common = "this line is found in nearly every document of the corpus"
    pool = [f"line number {n} of a pool that the documents draw their text from" for n in range(60)] + ["short"]
    texts = {i: [common] * draw.randrange(3) + draw.choices(pool, k=draw.randrange(150 if i % 9 == 0 else 6)) for i in range(300)}
    for lines in texts.values():
        draw.shuffle(lines)
    holders = collections.defaultdict(set)
    for i, lines in texts.items():
        for line in lines:
            holders[line].add(i)
    gone = lambda line, i: len(line) >= 40 and len(holders[line]) >= 5 and i != max(holders[line])
    expected = {i: "\n".join(line for line in lines if not gone(line, i)) for i, lines in texts.items()}
    documents = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in texts.items()], "doc_id long, text string")
    assert {row["doc_id"]: row["text"] for row in without_repeated_lines(documents).collect()} == expected


def test_lines_are_sorted_once_and_only_sums_leave_their_range(spark):
    spots = spark.range(1000).selectExpr("id div 3 as doc_id", "id % 3 as line", "id % 7 as hash", "id % 7 as check")
    plan = first_occurrences(spots)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    assert plan.count("Sort [") == 1


def test_lines_beyond_the_first_word_of_a_bitmap(spark):
    shared = "this line stands in five of the documents, far down"
    text = "\n".join(f"{i}" for i in range(150))
    documents = spark.createDataFrame([(i, f"{text}\n{shared}\nend") for i in range(5)], "doc_id long, text string")
    found = {row["doc_id"]: hashlib.sha256(row["text"].encode()).hexdigest() for row in without_repeated_lines(documents).collect()}
    without = hashlib.sha256(f"{text}\nend".encode()).hexdigest()
    assert [found[i] == without for i in range(5)] == [True] * 4 + [False]


def test_near_duplicate_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(40, 32))
    near = base[:20].repeat(4, axis=0) + pick.normal(size=(80, 32)) * 0.12
    vectors = np.concatenate([base, near, base[:3], base[:3] * 2]).astype(np.float32)
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows += [(1000 + i, vector, "x") for i, vector in enumerate(odd)] + [(None, [1.0] * 32, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links string")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    cosine = unit @ unit.T >= 0.95
    links = list(zip(*np.nonzero(np.triu(cosine, 1)), strict=True))
    root = groups_of(range(len(vectors)), links)
    found = {row["vec_id"]: row for row in near_duplicate_vectors(frame).collect()}
    assert len(found) == len(rows)
    share = sum(found[i]["n_links"] for i in range(len(vectors))) / (cosine.sum() - len(vectors))
    assert 0.99 <= share <= 1
    assert sum(found[i]["component_id"] == root[i] for i in range(len(vectors))) >= 0.98 * len(vectors)
    for i in range(len(odd)):
        assert tuple(found[1000 + i]) == (1000 + i, 0, 1000 + i, True)
    assert tuple(found[None]) == (None, 0, None, False)
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
