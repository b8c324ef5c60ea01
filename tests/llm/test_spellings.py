"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from vantage.llm import spellings


def edits(a, b):
    """Whether one edit turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute(counts):
    out = set()
    form = {}
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("part", [50_000, 60])
def test_forms_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(spellings, "PART", part)
    rnd, counts = random.Random(4), {}
    for _ in range(150):
        word = "".join(rnd.choices("aeinrstéö", k=rnd.randint(7, 10)))
        counts[word] = rnd.choice([3, 40, 900])
        for _ in range(4):
            k = rnd.randrange(len(word))
            word = word[:k] + rnd.choice(["", "a", "né", word[k] * 2]) + word[k + 1:]
            if len(word) >= 7:
                counts.setdefault(word, rnd.choice([2, 30, 30, 9000]))
    counts |= {"aaaaaaaa": 5, "aaaaaaaaa": 50, "aaaaaaaaaa": 500}
    if part < 1000:
        assert spellings.tree_parts(spark.createDataFrame(list(counts.items()), "word string, n long"))
    got = spellings.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == brute(counts)


def test_words_lose_letters_by_their_hash(spark):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choices(["Heißluft", "ÉCLAIRAGE", "window-pane", "gardening", "short"], k=80)) for _ in range(40)]
    want = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    rows = [*[(i, t, 1) for i, t in enumerate(texts)], (90, None, 1), (91, "", 1), (None, "12 ??", 1)]
    got = spellings.word_counts(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


def test_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert spellings.spelling_forms(spellings.word_counts(none)).count() == 0
