"""Archives, fingerprints, toxicity scores and licences on small inputs."""

import gzip
import hashlib
import os
import zlib

import numpy as np
import pytest

from ledgerline.llm.licenses import scan_licenses
from ledgerline.llm.parsing import compare_with_next, fingerprints, likeness
from ledgerline.llm.toxicity import drop_toxic, train_toxicity
from ledgerline.llm.warc import read_archives, write_archives


def test_archives_hold_every_page_and_can_be_split_anywhere(spark, scratch):
    noise = np.random.default_rng(1).integers(0, 128, 200_000, dtype=np.uint8).tobytes().decode()
    same = "the same page, long enough to be stored only once " * 4
    pages = [(1, "http://a/b c", noise), (2, None, None), (3, "http://x\r\ny", ""), (7, "u", same), (4, "u", same), (9, "u", same), (5, "u", "short"), (6, "u", "short")]
    frame = spark.createDataFrame([(*page, 0) for page in pages], "page_id long, url string, html string, payload int")
    written = write_archives(frame.repartition(2), f"{scratch}/archives")
    assert written.agg({"records": "sum"}).first()[0] == len(pages)
    for split_bytes in (97, 1 << 20):
        rows = {row["record_id"]: row for row in read_archives(written, split_bytes).collect()}
        assert len(rows) == len(pages)
        for page_id, _, html in pages:
            payload = (html or "").encode()
            row = rows[f"<urn:page:{page_id}>"]
            assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
            revisit = page_id in (7, 9)
            assert row["record_type"] == ("revisit" if revisit else "response")
            assert row["refers_to"] == ("<urn:page:4>" if revisit else None)
            assert row["payload"] == (None if revisit else payload)
    assert read_archives(write_archives(frame.limit(0), f"{scratch}/none")).count() == 0


def test_magic_inside_a_record_is_no_record(spark, scratch):
    """A payload that holds gzip members itself, stored without compression; made up for the test."""
    inner = gzip.compress(b"not a record") * 50
    http = b"HTTP/1.1 200 OK\r\n\r\n" + inner
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n" % len(http)
    pack = zlib.compressobj(0, zlib.DEFLATED, 31)
    member = pack.compress(record + http + b"\r\n\r\n") + pack.flush()
    path = os.path.join(scratch, "nested.warc.gz")
    with open(path, "wb") as file:
        file.write(member * 3)
    files = spark.createDataFrame([(path, 3 * len(member))], "path string, bytes long")
    assert [row["payload"] for row in read_archives(files, 100).collect()] == [inner] * 3


def test_an_archive_inside_a_record_is_one_record(spark, scratch):
    """An archive of four records, stored without compression as the payload of another; made up for the test."""

    def member(payload, level):
        http = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
        pack = zlib.compressobj(level, zlib.DEFLATED, 31)
        return pack.compress(head % len(http) + http + b"\r\n\r\n") + pack.flush()

    inner = b"".join(member(b"page %d" % n, 6) for n in range(4))
    path = os.path.join(scratch, "archive.warc.gz")
    with open(path, "wb") as file:
        file.write(member(inner, 0))
    files = spark.createDataFrame([(path, os.path.getsize(path))], "path string, bytes long")
    found = read_archives(files, 100)
    assert [row["payload"] for row in found.collect()] == [inner]
    assert found.rdd.getNumPartitions() == -(-os.path.getsize(path) // 100)


def test_equal_substrings_share_names():
    pick = np.random.default_rng(2)
    text = "".join(map(chr, pick.integers(97, 123, 6000)))
    other = "".join(map(chr, pick.integers(97, 123, 6000)))
    own, moved, apart, joined = fingerprints([text, "shifted by this" + text, other, text[:4500] + other[:1500]])
    near = lambda a, b: likeness(a[None], b[None])[0]
    assert near(own, own) == 1
    assert near(own, moved) > 0.9
    assert near(own, apart) < 0.1
    assert 0.4 < near(own, joined) < 0.8
    assert (fingerprints([other, text])[1] == own).all()


def test_next_documents_across_tasks(spark):
    texts = {i * 10: f"{i} " * (i % 40) for i in range(200)} | {55: None, 56: "x", 57: "", 2**60: "é🎉" * 30, -5: "y" * 500}
    frame = spark.createDataFrame([(*row, "") for row in texts.items()] + [(None, "none", "")], "doc_id long, text string, n_chars string")
    found = {row["doc_id"]: row for row in compare_with_next(frame.repartition(7)).collect()}
    assert set(found) == set(texts)
    ids = sorted(texts)
    for own, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, following = texts[own] or "", texts[after] or ""
        n = len(text) // 4
        edited = text[: len(text) - n] + following[:n]
        assert found[own]["n_chars"] == len(text)
        assert found[own]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[own]["near_edited"] <= 1
        assert found[after]["fingerprint"] == fingerprints([following])[0].tobytes().hex()
    assert compare_with_next(frame.limit(0)).count() == 0


def test_documents_with_one_id_follow_each_other_by_text(spark):
    rows = sorted((n // 7, f"text {n % 5} of {n // 7}" * 9) for n in range(400))
    found = compare_with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for (_, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True)]
    want = sorted((own[0], hashlib.sha256(text.encode()).hexdigest()) for own, text in zip(rows, edited, strict=True))
    assert sorted((row["doc_id"], row["edited_sha256"]) for row in found) == want


def labelled(spark):
    """Made-up texts in which abuse is marked by one word, and one group is named mostly in abusive texts."""
    pick = np.random.default_rng(3)
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        words = [f"word{n}" for n in pick.integers(0, 300, 30)]
        words += ["nastyword"] * (toxic and i % 2 == 0) + ["muslim"] * (pick.random() < (0.6 if toxic else 0.02))
        rows.append((i, " ".join(words), int(toxic and i % 2 == 0 or toxic and "muslim" in words), "x"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    return frame.drop("toxic"), frame.select("doc_id", "toxic")


def test_counterfactuals_spare_neutral_mentions(spark):
    documents, labels = labelled(spark)
    neutral, abuse = "a muslim family word1 word2", "word1 nastyword word2"
    plain, fair = (train_toxicity(documents, labels, charge=charge) for charge in (0.0, 30.0))
    assert list(plain.scores([neutral]))[0] > 2 * list(fair.scores([neutral]))[0]
    assert list(fair.scores([abuse]))[0] > 0.7
    christian = neutral.replace("muslim", "christian")
    assert abs(np.subtract(*fair.scores([neutral, christian]))) < 0.2


def test_toxic_documents_go_and_empty_ones_stay(spark):
    documents, labels = labelled(spark)
    more = spark.createDataFrame([(5000, None, ""), (None, "", ""), (5001, "NASTYWORD, word3", "")], documents.schema)
    kept = {row["doc_id"] for row in drop_toxic(documents.union(more), labels).collect()}
    assert {5000, None, 1, 2} <= kept and 5001 not in kept and 0 not in kept
    assert drop_toxic(documents, labels.limit(0)).count() == 900
    assert drop_toxic(documents, labels.where("toxic = 0")).count() == 900
    with pytest.raises(ValueError, match="all labelled texts are toxic"):
        drop_toxic(documents, labels.where("toxic = 1"))


def test_licences_are_found_and_inherited(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [
        ("LICENSE", apache), ("a/LICENSE.md", f"# Licence\n\n{mit}"), ("a/x.py", "code"), ("a/b/c/y.py", None), ("a/b/z.py", f"# {apache.upper()}\ncode"),
        ("top.py", ""), ("d/e.py", "the license of the version"), (None, mit), ("a/x.py", "code"),
    ]
    frame = spark.createDataFrame([(*row, "x") for row in files], "path string, text string, license string")
    found = {(row["path"], row["license"], row["inherited_from"]) for row in scan_licenses(frame).collect()}
    assert found == {
        ("LICENSE", "Apache-2.0", None), ("a/LICENSE.md", "MIT", None), ("a/x.py", "MIT", "a/LICENSE.md"), ("a/b/c/y.py", "MIT", "a/LICENSE.md"),
        ("a/b/z.py", "Apache-2.0", None), ("top.py", "Apache-2.0", "LICENSE"), ("d/e.py", "Apache-2.0", "LICENSE"), (None, None, None),
    }
    assert scan_licenses(frame.limit(0)).count() == 0


def test_usual_licence_texts_are_told_apart(spark):
    """Openings of the public licence texts, as they stand in source headers and licence files."""
    gpl = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the hope"
    )
    bsd = (
        "Copyright 2020 A. Author\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
        "1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice.\n"
    )
    clause = (
        "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
        "   this software without specific prior written permission.\n"
    )
    isc = (
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.\n"
    )
    mit = (
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n"
    )
    apache = (
        "/*\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in compliance with the License.\n"
        " * You may obtain a copy of the License at\n *\n *     http://www.apache.org/licenses/LICENSE-2.0\n */"
    )
    title = "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989, 1991\n\n"
    expected = {
        "a/gpl3.py": (gpl.format(3), "GPL-3.0-or-later"), "b/gpl2.py": (gpl.format(2), "GPL-2.0-or-later"), "c/COPYING": (title + gpl.format(2), "GPL-2.0-only"),
        "d/isc.js": (isc, "ISC"), "e/tag.c": ("// SPDX-License-Identifier: MIT\nint a;", "MIT"), "f/tag.c": ("/* SPDX-License-Identifier: Zlib OR MIT */", "Zlib OR MIT"),
        "g/two.txt": (bsd, "BSD-2-Clause"), "h/three.txt": (bsd + clause, "BSD-3-Clause"), "i/LICENSE": (mit, "MIT"), "j/apache.java": (apache, "Apache-2.0"),
        "k/prose.txt": ("The software may be used by any person, and the name of the author is known.", None), "l/none.txt": (None, None),
    }
    prose = [(f"z/{i}.txt", f"Chapter {i} is about version {i % 4} of a plan to use the garden.") for i in range(40)]
    files = spark.createDataFrame([(path, text) for path, (text, _) in expected.items()] + prose, "path string, text string")
    found = {row["path"]: row["license"] for row in scan_licenses(files).collect()}
    assert found == {path: name for path, (_, name) in expected.items()} | {path: None for path, _ in prose}
