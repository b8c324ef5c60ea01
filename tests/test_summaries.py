"""Intervals, item combinations and vocabulary summaries against plain computations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vantage.operators import intervals
from vantage.operators.itemsets import telling_combinations
from vantage.plans import text


def test_intervals_match_drawing_rows(spark):
    rnd = np.random.default_rng(4)
    rows = rnd.random((400, 3)) < [0.8, 0.9, 0.85]
    frame = spark.createDataFrame(rows.tolist(), "a boolean, b boolean, c boolean")
    kinds = intervals.count_kinds(frame, [F.col(c) for c in "abc"])
    drawn = intervals.redraw(kinds, 3, 20_000, 1) / 400
    plain = np.array([rows[rnd.integers(0, 400, 400)].mean(axis=0) for _ in range(10_000)]).T
    for got, want in ((drawn[0], plain[0]), (drawn[2], plain[2]), (drawn[1] - drawn[2], plain[1] - plain[2])):
        (low, high), (a, b) = intervals.interval(got), intervals.interval(want)
        assert abs(low - a) <= (b - a) / 10 + 1 / 400 and abs(high - b) <= (b - a) / 10 + 1 / 400


def test_draws_of_a_model_ignore_later_models():
    one = intervals.redraw({(True, True): 60, (False, True): 40}, 2, 100, 5)
    two = intervals.redraw({(True, False): 60, (False, True): 10, (False, False): 30}, 2, 100, 5)
    assert (one[0] == two[0]).all()


def test_combinations_equal_counting_every_one(spark):
    rnd = random.Random(3)
    rows = [([i for i in "abcd" if rnd.random() < 0.6], rnd.random() < 0.6) for _ in range(300)]
    got = telling_combinations(spark.createDataFrame(rows, "items array<string>, bad boolean"),
                               F.col("items"), F.col("bad"), 0.05, 0.55)
    want = {}
    for size in range(1, 5):
        for items in combinations("abcd", size):
            own = [bad for held, bad in rows if set(items) <= set(held)]
            if len(own) >= 15 and sum(own) / len(own) >= 0.55:
                want[items] = (len(own), sum(own))
    assert want and {tuple(r["items"]): (r.records, r.positives) for r in got.collect()} == want
    none = spark.createDataFrame([], "items array<string>, bad boolean")
    assert telling_combinations(none, F.col("items"), F.col("bad"), 0.0, 0.0).count() == 0


def test_folder_vocabulary_reads_only_new_files(spark, tmp_dir):
    files = {"a/x.txt": "One two\tTWO", "a/b/y.txt": "two three ", "/z.txt": " ", "top.txt": "four"}

    def store(held, folder):
        spark.createDataFrame(list(held.items()), "path string, line string").write.parquet(
            f"{tmp_dir}/{folder}/text_lines.parquet")
        got = text.distinct_words_by_folder(spark, f"{tmp_dir}/{folder}", f"{tmp_dir}/kept")
        return {r.folder: tuple(r)[1:] for r in got.collect()}

    assert store(files, "one") == {"": (4, 6, 4), "a": (2, 5, 3), "a/b": (1, 2, 2)}
    # The changed text of a known file is not read again.
    assert store(files | {"a/x.txt": "much more text here", "a/n.txt": "five"}, "two") == {
        "": (5, 7, 5), "a": (3, 6, 4), "a/b": (1, 2, 2)}


def test_folder_estimates_are_close(spark, sf01):
    exact = {}
    for r in text.word_counts_per_file(spark, sf01).collect():
        parts = r.path.split("/")
        for i in range(len(parts)):
            exact.setdefault("/".join(parts[:i]), set()).add(r.word)
    got = {r.folder: r.distinct_estimate for r in text.distinct_words_by_folder(spark, sf01).collect()}
    assert got.keys() >= exact.keys()
    assert all(abs(got[f] - len(words)) <= max(1, 0.05 * len(words)) for f, words in exact.items())


def test_pairs_of_lines_without_two_words(spark, tmp_dir):
    rows = [("",), ("one",), (None,), ("New York",)]
    for name, held in (("few", rows), ("none", [])):
        spark.createDataFrame(held, "line string").write.parquet(f"{tmp_dir}/{name}/text_lines.parquet")
    # A single pair is as frequent as its words explain.
    assert text.word_pairs(spark, f"{tmp_dir}/few").count() == 0
    assert text.word_pairs(spark, f"{tmp_dir}/none").count() == 0
