"""The context tree against a plain recursive version, and its use on held-out texts."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vantage.llm import likelihood


def spelled(word):
    """(the six bytes before, newest first, and all earlier ones; byte) of a word and its closing space."""
    text = word + b" "
    return [((*text[:k][::-1][:6].ljust(6, b"\0"), text[:max(0, k - 6)]), text[k]) for k in range(2, len(text))]


def plain_scores(counts):
    """Weighted context trees, one for each partial byte, built as dictionaries."""
    seen = defaultdict(lambda: [0, 0])
    below = defaultdict(set)
    for word, c in counts.items():
        for before, byte in spelled(word):
            for bit in range(8):
                node = 1 << bit | byte >> (8 - bit)
                for depth in range(8):
                    seen[before[:depth], node][byte >> (7 - bit) & 1] += c
                    if depth:
                        below[before[:depth - 1], node].add(before[:depth])

    def kt(a, b):
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def total(context, node):
        own = kt(*seen[context, node])
        if len(context) == 7:
            return own, 1.0
        deeper = sum(total(c, node)[0] for c in below[context, node])
        top = max(own, deeper)
        both = top + math.log(math.exp(own - top) + math.exp(deeper - top))
        return both - math.log(2), math.exp(own - both)

    def chance(before, byte, bit, depth=0):
        node = 1 << bit | byte >> (8 - bit)
        a, b = seen[before[:depth], node]
        p = ((b if byte >> (7 - bit) & 1 else a) + .5) / (a + b + 1)
        share = total(before[:depth], node)[1]
        return p if depth == 7 else share * p + (1 - share) * chance(before, byte, bit, depth + 1)

    return {w: sum(math.log10(chance(before, byte, bit)) for before, byte in spelled(w) for bit in range(8))
            for w in counts}


def test_word_scores_equal_a_plain_context_tree(spark):
    counts = {b"the": 50, b"then": 7, b"there": 9, b"otherwise": 3, b"unseenwords": 0, "né".encode(): 2, b"\n": 12}
    counts = {b"\0 " + w: c for w, c in counts.items()} | {b"\xa9 the": 4, b"\xa9 \n": 1}
    table = spark.createDataFrame([(bytearray(w), c) for w, c in counts.items()], "word binary, c long")
    got = {bytes(r.word): r.logp for r in likelihood.word_scores(table).collect()}
    want = plain_scores(counts)
    assert got.keys() == want.keys()
    for word in want:
        assert got[word] == pytest.approx(want[word], abs=1e-5)


@pytest.mark.parametrize("frequent", [100_000, 5])
def test_texts_add_up_and_languages_are_told_apart(spark, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    rnd = random.Random(6)
    # Two made-up languages, told apart by their accents; each text is in one of them.
    languages = [["".join(rnd.choices("aeinrst", k=5)) + rnd.choice([accent, "o"]) for _ in range(40)]
                 for accent in ("é", "ü")]
    texts = [" ".join(rnd.choices(languages[i // 2 % 2], k=60)) for i in range(80)]
    rows = [*enumerate(texts), (90, None), (91, ""), (92, " \t\n"), (92, "Ver\x0bver  X"), (None, "ver")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    got = likelihood.score_texts(docs, F.col("doc_id") % 4 != 1).toPandas()
    assert len(got) == len(rows)

    train = [t for i, t in rows if i is not None and i % 4 != 1]
    counts = defaultdict(int)
    for text in train:
        for token in likelihood.tokens_of(text):
            counts[token[2:]] += 1
    n = sum(counts.values())
    for (i, text), r in zip(rows[:80], got[got.doc_id < 80].sort_values("doc_id").itertuples()):
        tokens = [t[2:] for t in likelihood.tokens_of(text)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (61, sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / (n + sum(c > 0 for c in counts.values()) + 1)) for t in tokens))
    out = got[got.held_out & (got.doc_id < 80)]
    assert (out.score > out.base_score).all() and len(out) == 20
    assert got[got.doc_id.isin([90, 91])].n_tokens.eq(1).all()


def test_tokens_follow_the_last_foreign_letter():
    assert likelihood.tokens_of("A né\tb щ\n“B") == [
        b"\0 a", "\0 né".encode(), b"\xa9 b", "\udca9 щ".encode("utf-8", "surrogateescape"),
        b"\xd1 " + "“b".encode(), b"\xe2 \n"]


def test_no_texts(spark):
    assert likelihood.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
