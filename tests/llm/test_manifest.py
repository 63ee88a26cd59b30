"""The manifest against trees built with plain lists."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerline.llm.manifest import verify_texts


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = ["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, source, lang, n_chars, text)]
    return digest("".join(values))


def grow(nodes):
    """The root over some digests, and for each of them its siblings level by level, with its place among them."""
    ways = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for owner in owners[i]:
                    ways[owner].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        owners = [[owner for i in run for owner in owners[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], ways


def expected(rows):
    """Result rows for texts of which every copy is in lower case."""
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is None, row[0] or 0, leaf(*row)))
        trees[lang] = own, *grow([leaf(*row) for row in own])
    root, tops = grow([trees[lang][1] for lang in langs])
    out = []
    for lang, top in zip(langs, tops):
        own, subroot, ways = trees[lang]
        for row, way in zip(own, ways):
            copy = None if row[4] is None else re.sub("[A-Z]", lambda found: found[0].lower(), row[4])
            folded = leaf(*row[:4], copy)
            for before, after in way + top:
                folded = digest("".join([*before, folded, *after]))
            proof = digest("".join("".join(before + after) for before, after in way + top))
            out.append((row[0], leaf(*row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


def test_manifest_equals_trees_of_plain_lists(spark):
    many = [(n * 3, "web", "en", n, f"{'Text' if n % 5 else 'text'} {n}") for n in range(600)]
    odd = [(7, None, None, None, None), (8, "", "", 0, ""), (9, "é", "zh", 2, "漢É"), (None, "x", "en", 1, "No id"), (9, "é", "zh", 2, "漢É"), (9, "é", "zh", 3, "Other")]
    langs = [(n, "s", f"l{n:02}", 1, "A") for n in range(12)]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for rows in (many + odd + langs, many[:9], many[:8], odd[:1], [*odd[:1], *odd[:1]], langs[:2]):
        frame = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, source string, lang string, n_chars int, text string, leaf string")
        found = verify_texts(frame.repartition(3), lower)
        assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)
    assert verify_texts(frame.limit(0), lower).count() == 0
