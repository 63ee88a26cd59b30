"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

from ledgerline.llm.collocations import mine_collocations


def expected(rows, least, longest, top):
    """All phrases of all texts, counted one by one."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                own.update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, own in counts.items():
        large = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        ranked = []
        for phrase, a in large.items():
            holders = [
                b for other, b in large.items()
                if len(other) > len(phrase) and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))
            ]
            if any(100 * b >= 80 * a for b in holders):
                continue
            cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_texts():
    """Random words with some fixed phrases, odd characters, repeated rows and nulls; made up for the test."""
    pick = random.Random(4)
    words = ["a", "B", "cc", "é", "ÿ", "\x1f", "d\x00", "漢字", "a", "a"]
    fixed = ["New York City Hall", "new york", "in spite of", "a a a", "x.y", "tab\there  there"]
    rows = []
    for n in range(300):
        parts = [pick.choice(fixed if pick.random() < 0.4 else words) for _ in range(pick.randint(0, 25))]
        text = "".join(part + pick.choice([" ", " ", " ", "  ", "\n", ", ", "\x0b"]) for part in parts)
        rows.append((pick.choice(["en", "en", "de", None]), text))
    return [*rows, ("en", None), ("fr", ""), ("it", "only once"), *rows[:20], ("en", "new york " * 3000)]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    for shards, top in ((3, 15), (1, 2000)):
        found = mine_collocations(frame, least=8, top=top, shards=shards)
        assert sorted(map(tuple, found.collect())) == expected(rows, 8, 4, top)
    assert mine_collocations(frame.limit(0)).count() == 0
