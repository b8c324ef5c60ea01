"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at most
two in all.  Words of one length form k-d trees over these counts, split at medians
with tight bounding boxes, and a search for words of the same or the next length
opens only leaves whose box is that near.  What it finds is compared letter by
letter.  Large trees are split over tasks; a word visits every part within reach.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.sources.tables import persisted, read_table

LEAST_LETTERS = 7
# Words to a part of a tree, and to a leaf.
PART, LEAF = 50_000, 64
BINS = 32
_RUN = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % LEAST_LETTERS)


# ------------------------------------------------------------------ words


def damaged_runs(doc_id, text: str) -> tuple[list[str], list[str], list[str]]:
    """The text's letter runs with A-Z lower-cased, those that lose a letter, and what is left of them.

    A run loses a letter if 31 divides the crc32 of ``<doc_id>:<run>``; its remainder
    by the run's length tells which.
    """
    runs = _RUN.findall(text.encode("utf-8", "replace").lower().decode("utf-8"))
    start = zlib.crc32(f"{doc_id}:".encode())
    hit, left = [], []
    for run in runs:
        h = zlib.crc32(run.encode(), start)
        if h % 31 == 0:
            k = h % len(run)
            hit.append(run)
            left.append(run[:k] + run[k + 1:])
    return runs, hit, left


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                held: int = 400_000) -> DataFrame:
    """``word`` and ``n`` of all words of at least seven letters that occur at least twice."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()

        def flush() -> pd.DataFrame:
            out = pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            counts.clear()
            return out[(out["n"] != 0) & (out["word"].str.len() >= LEAST_LETTERS)] if len(out) else out

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                runs, hit, left = damaged_runs(doc_id, text)
                counts.update(runs)
                counts.subtract(hit)
                counts.update(left)
                if len(counts) > held:
                    yield flush()
        if counts:
            yield flush()

    rows = docs.where(F.col(f"`{text_col}`").isNotNull()).select(
        F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("id"),
        F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where("n >= 2")


# ------------------------------------------------------------------ trees


def letters(words: list[str]) -> np.ndarray:
    """Equally long words as rows of letter codes, which all fit in a byte."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row; rare letters share a bin."""
    bins = np.where(codes < 128, codes - 97, 26 + codes % 6).astype(np.int64)
    at = np.arange(len(codes))[:, None] * BINS + bins
    return np.minimum(np.bincount(at.ravel(), minlength=len(codes) * BINS), 250).reshape(-1, BINS).astype(np.int16)


def packed(counts: np.ndarray) -> np.ndarray:
    """Counts up to two as two bits each; differing bits never exceed the counts' distance."""
    bits = np.concatenate([counts > 0, counts > 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


@dataclass
class Tree:
    """Words in leaf order, with each leaf's first word and bounding box."""

    order: np.ndarray
    first: np.ndarray
    low: np.ndarray
    high: np.ndarray
    codes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> Tree:
        counts, leaves, waiting = letter_counts(codes), [], [np.arange(len(codes))]
        while waiting:
            rows = waiting.pop()
            own = counts[rows]
            widest = int(own.var(axis=0).argmax())
            if len(rows) > LEAF and own[:, widest].min() < own[:, widest].max():
                middle = np.median(own[:, widest])
                below = own[:, widest] <= middle
                if below.all():
                    below = own[:, widest] < middle
                waiting += [rows[~below], rows[below]]
            else:
                leaves.append(rows)
        order = np.concatenate(leaves)
        first = np.cumsum([0] + [len(r) for r in leaves[:-1]])
        counts = counts[order]
        return cls(order, first, np.minimum.reduceat(counts, first), np.maximum.reduceat(counts, first),
                   codes[order], packed(counts))

    def near(self, other: Tree, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (own word, word of ``other``) that are one edit apart.

        ``other`` holds words as long as the own ones (``reach`` 2) or one letter longer (1).
        """
        found = []
        sizes = np.diff(np.append(other.first, len(other.order)))
        ends = np.append(self.first, len(self.order))
        for leaf, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            gap = (np.maximum(other.low - self.high[leaf], 0) + np.maximum(self.low[leaf] - other.high, 0)).sum(1)
            inside = np.flatnonzero(np.repeat(gap <= reach, sizes))
            if not len(inside):
                continue
            apart = np.bitwise_count(self.bits[a:b, None] ^ other.bits[inside])
            own, at = np.nonzero(apart <= reach)
            own, at = own + a, inside[at]
            # Words of one letter many times fill their leaf, so pairs are compared in parts.
            for k in range(0, len(own), 200_000):
                i, j = own[k:k + 200_000], at[k:k + 200_000]
                edit = one_edit(self.codes[i], other.codes[j])
                found.append((i[edit], j[edit]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return (self.order[np.concatenate([f[0] for f in found])],
                other.order[np.concatenate([f[1] for f in found])])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced or one inserted letter."""
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :n], axis=1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= n


# ------------------------------------------------------------ parts of trees


def splits_of(counts: np.ndarray, depth: int) -> tuple | None:
    """Median splits of a sample down to ``depth``: (bin, most below, below, above), None for a part."""
    if depth == 0 or len(counts) < 2:
        return None
    widest = int(counts.var(axis=0).argmax())
    value = int(np.median(counts[:, widest]))
    below = counts[:, widest] <= value
    if below.all():
        value, below = value - 1, counts[:, widest] < value
    if below.all() or not below.any():
        return None
    return widest, value, splits_of(counts[below], depth - 1), splits_of(counts[~below], depth - 1)


def parts_in_reach(tree: tuple | None, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part's number with the rows whose letter counts are at most ``reach`` from its region."""
    def walk(node, number, rows, gaps):
        if not len(rows):
            return
        if node is None:
            yield number, rows
            return
        at, most, below, above = node
        value = counts[rows, at]
        for side, child in ((0, below), (1, above)):
            gap = np.maximum(value - most, 0) if side == 0 else np.maximum(most + 1 - value, 0)
            # Splits of one bin on the way down bound the same distance, so the largest counts.
            new = {**gaps, at: np.maximum(gaps.get(at, 0), gap)}
            stay = sum(new.values()) <= reach
            yield from walk(child, 2 * number + side, rows[stay], {k: g[stay] for k, g in new.items()})

    yield from walk(tree, 1, np.arange(len(counts)), {})


def tree_parts(words: DataFrame, sample: int = 20_000) -> dict[int, tuple]:
    """Splits for every length with more than ``PART`` words, from a sample of them.

    Only where the parts lie depends on the sample, never what is found.
    """
    sizes = {r.k: r["count"] for r in words.groupBy(F.length("word").alias("k")).count()
             .where(F.col("count") > PART).collect()}
    out = {}
    for k, size in sizes.items():
        some = words.where(F.length("word") == k).sample(min(1.0, sample / size), seed=3).select("word")
        picked = [r.word for r in some.limit(2 * sample).collect()]
        out[k] = splits_of(letter_counts(letters(picked)), int(np.ceil(np.log2(size / PART)))) if picked else None
    return out


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: ``word``, ``n_near`` and ``best`` (``less``: -n, ``form``)."""
    trees = tree_parts(words)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, rows in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letters(rows["word"].tolist()))
                home = {}
                for number, at in parts_in_reach(trees.get(k), counts, 0):
                    home[number] = at
                    yield rows.iloc[at].assign(size=k, part=number, visits=False)
                for number, at in parts_in_reach(trees.get(k), counts, 2):
                    yield rows.iloc[np.setdiff1d(at, home.get(number, []))].assign(size=k, part=number, visits=True)
                for number, at in parts_in_reach(trees.get(k + 1), counts, 1):
                    yield rows.iloc[at].assign(size=k + 1, part=number, visits=True)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, waiting, tree, held = None, [], None, None
        for batch in batches:
            for (size, part, visits), rows in batch.groupby(["size", "part", "visits"]):
                if key != (size, part):
                    if waiting:
                        yield from own_pairs(pd.concat(waiting))
                    key, waiting, tree = (size, part), [], None
                if not visits:
                    waiting.append(rows)
                    continue
                if waiting:
                    held = pd.concat(waiting)
                    waiting, tree = [], Tree.of(letters(held["word"].tolist()))
                    yield from own_pairs(held, tree)
                if tree is None:
                    continue
                for k, guests in rows.groupby(rows["word"].str.len()):
                    i, j = Tree.of(letters(guests["word"].tolist())).near(tree, 2 if k == size else 1)
                    yield best(guests, i, held, j)
                    if k != size:
                        yield best(held, j, guests, i)
        if waiting:
            yield from own_pairs(pd.concat(waiting))

    def own_pairs(rows: pd.DataFrame, tree: Tree | None = None) -> Iterator[pd.DataFrame]:
        tree = tree or Tree.of(letters(rows["word"].tolist()))
        i, j = tree.near(tree, 2)
        yield best(rows, i, rows, j)

    def best(of: pd.DataFrame, i: np.ndarray, to: pd.DataFrame, j: np.ndarray) -> pd.DataFrame:
        pairs = pd.DataFrame({"i": i, "less": -to["n"].to_numpy()[j], "form": to["word"].to_numpy()[j]})
        pairs = pairs.sort_values(["i", "less", "form"])
        first = pairs.drop_duplicates("i")
        return pd.DataFrame({"word": of["word"].to_numpy()[first["i"]],
                             "n_near": np.bincount(i, minlength=1)[first["i"]] if len(i) else [],
                             "less": first["less"].to_numpy(), "form": first["form"].to_numpy()})

    sent = words.mapInPandas(send, "word string, n long, size int, part long, visits boolean")
    return (
        sent.repartition("size", "part").sortWithinPartitions("size", "part", "visits")
        .mapInPandas(search, "word string, n_near long, less long, form string")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    )


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """The more frequent form of every word that looks like a misspelling of it.

    ``words`` has distinct ``word`` and ``n``.  A word's ``form`` is its most frequent
    near word (ties: the first in code-point order) if that occurs at least ``times``
    as often, else NULL; ``root`` is where the forms lead in the end, the word itself if
    it has none.  Also returns ``n``, ``n_near`` (how many words are near) and ``form_n``.
    """
    words = persisted(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    form = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    found = persisted(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["form"].alias("form"),
        (-form["less"]).alias("form_n")), "forms")

    # Each step doubles how many forms ahead ``root`` lies; n grows with every form.
    most = words.agg(F.max("n")).first()[0] or 1
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    ahead = 1
    while times ** ahead < most:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = persisted(links.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
        ahead *= 2
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent forms of the misspelt words of all ``documents``; see ``spelling_forms``."""
    return spelling_forms(word_counts(read_table(spark, data_dir, "documents")))
