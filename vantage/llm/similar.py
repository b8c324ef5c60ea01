"""N-gram Jaccard join: documents that share most of their word five-grams.

Candidates come from chosen-path recursion.  Every set of five-grams is
sketched by sampled shared tokens (minimum hashes).  All sets are split by some
of these tokens; buckets that are still large are split again by further ones,
chosen by the path that led there; small buckets, and those that a split no
longer thins out, are compared by brute force.  Each run finds a similar pair
with a known chance, so the number of runs follows from the recall asked for.
Candidate groups are then compared exactly on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.sources.tables import persisted, read_table

WORDS = 5
TOKENS = 96
SMALL = 32
BRANCHES = 2
BLOCK = 48
HELD_ROWS = 200_000
# A task turns so many texts at a time into strings, and remembers the hashes of so many words.
HELD_TEXTS = 256
HELD_WORDS = 100_000
_RNG = np.random.default_rng(17)
_FACTORS = _RNG.integers(1, 1 << 62, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """word -> 64-bit hash, filled on first use."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of five lower-cased words.

    A shorter text is one run; a text without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(codes) - WORDS + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(codes))):
        rolled = (rolled ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)


def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The rows in small parts, each with the five-grams of its ``text`` column."""
    hashes = WordHashes()
    for batch in batches:
        for k in range(0, batch.num_rows, HELD_TEXTS):
            if len(hashes) > HELD_WORDS:
                hashes.clear()
            part = batch.slice(k, HELD_TEXTS)
            yield part, [shingles(t, hashes) for t in part.column("text").to_pylist()]


def sketch(items: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` orders of all five-grams, the set's first, as 32 bits."""
    low = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(items), 4096):
        np.minimum(low, (items[k:k + 4096, None] * _FACTORS).min(0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketched(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``set_id`` (digest of the whole set, NULL if empty) and ``tokens``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in shingled(batches):
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([sketch(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
            ], ["doc_id", "set_id", "tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, set_id binary, tokens array<int>")


def runs_for(recall: float, similarity: float) -> int:
    """Runs needed so that a pair at the threshold is found with chance ``recall``.

    A run splits all sets by one token, which the pair shares with the chance
    ``similarity``.  Below, it stays together if it does in any of the
    ``BRANCHES`` further splits; ``lost`` is the chance that all of them fail at
    whatever depth, the fixed point of one more level.
    """
    lost = 0.0
    for _ in range(200):
        lost = (1 - similarity * (1 - lost)) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * (1 - lost)))


def buckets(sets: DataFrame, similarity: float, recall: float, max_depth: int = 12) -> DataFrame:
    """Buckets of candidates: ``bucket``, ``set_id``, ``tokens``, ``bucket_size``."""
    def step(path: Column, token: Column) -> Column:
        """The path one level down, by the value of the token chosen for this path."""
        at = F.pmod(F.xxhash64(path, token), F.lit(TOKENS)).cast("int")
        return F.xxhash64(path, token, F.get("tokens", at))

    runs = F.explode(F.sequence(F.lit(1), F.lit(runs_for(recall, similarity)))).alias("run")
    level = sets.select("set_id", "tokens", runs).select(
        "set_id", "tokens", step(F.lit(0).cast("long"), F.col("run")).alias("bucket"),
        F.lit(None).cast("long").alias("from_size"))
    done = None
    for depth in range(max_depth):
        sizes = level.groupBy("bucket").agg(F.count("*").alias("bucket_size")).where("bucket_size > 1")
        level = persisted(level.join(sizes, "bucket"), "paths")
        # A bucket that kept most of its parent's sets holds similar texts.
        ready = (F.col("bucket_size") <= SMALL) | F.coalesce(
            F.col("bucket_size") > 0.7 * F.col("from_size"), F.lit(False))
        part = level if depth == max_depth - 1 else level.where(ready)
        done = part if done is None else done.unionByName(part)
        large = level.where(~ready)
        if depth == max_depth - 1 or large.isEmpty():
            break
        branch = F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))).alias("branch")
        level = large.select("set_id", "tokens", "bucket", "bucket_size", branch).select(
            "set_id", "tokens", step(F.col("bucket"), -F.col("branch")).alias("bucket"),
            F.col("bucket_size").alias("from_size"))
    return done.select("bucket", "set_id", "tokens", "bucket_size")


def compare_groups(rows: DataFrame, group: str, size: str, payload: str,
                   compare: Callable, schema: str) -> DataFrame:
    """Compare all members of each group, a block of members against another at a time.

    Members are dealt into blocks of about ``BLOCK``; ``compare(ids, payloads,
    weights, split)`` gets two blocks end to end (``split`` is where the second
    begins; 0 if it is the first again) and returns result columns.  A group of
    any size thus spreads over many tasks, and no pair becomes a row.  Results are
    merged before they leave the task.
    """
    blocks = (
        rows.withColumn("block", F.pmod(F.xxhash64("set_id"), F.ceil(F.col(size) / BLOCK)))
        .groupBy(F.col(group).alias("g"), "block")
        .agg(F.collect_list(F.struct("set_id", F.col(payload).alias("payload"), "weight")).alias("m"))
    )
    left = blocks.select("g", F.col("block").alias("a"), F.col("m").alias("ma"))
    right = blocks.select("g", F.col("block").alias("b"), F.col("m").alias("mb"))
    tiles = left.join(right, "g").where("a <= b").select(
        F.concat("ma", F.when(F.col("a") != F.col("b"), F.col("mb")).otherwise(
            F.array().cast(blocks.schema["m"].dataType))).alias("m"),
        F.when(F.col("a") != F.col("b"), F.size("ma")).otherwise(0).alias("split"))
    tiles = tiles.select("split", *[F.col(f"m.{c}").alias(c) for c in ("set_id", "payload", "weight")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            for t in batch.itertuples(index=False):
                if len(t.set_id) > 1:
                    held.append(compare(
                        list(t.set_id), list(t.payload), np.asarray(t.weight, np.int64), t.split))
                    rows += len(held[-1])
                if rows > HELD_ROWS:
                    yield merged(held)
                    held, rows = [], 0
        if rows:
            yield merged(held)

    return tiles.mapInPandas(run, schema)


def merged(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """All parts as one table: ``links`` added up for each ``a``, and the fewest edges.

    Every member is linked with the smallest id that edges connect it with, so
    that comparisons of the same group in other runs give the same edges.
    """
    rows = pd.concat([p for p in parts if len(p)], ignore_index=True)
    is_edge = rows["b"].notna()
    codes, ids = pd.factorize(np.concatenate([rows["a"][is_edge], rows["b"][is_edge]]), sort=True)
    a, b = np.split(codes, 2)
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    own = root != np.arange(len(ids))
    edges = pd.DataFrame({"a": ids[own], "b": ids[root[own]]})
    if "links" not in rows:
        return edges
    counts = rows[~is_edge].groupby("a", sort=False, as_index=False)["links"].sum().assign(b=None)
    return pd.concat([counts[["a", "b", "links"]], edges.assign(links=0)], ignore_index=True)


def roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected component."""
    root = np.arange(len(linked))
    while True:
        low = np.minimum(root, np.where(linked, root, len(root)).min(1))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def stars(ids: list[bytes], linked: np.ndarray, split: int) -> list[tuple[bytes, bytes]]:
    """Edges that connect what ``linked`` connects, towards each component's first member.

    What is connected inside one of two blocks is left to the comparison of that
    block with itself, so blocks of near copies are joined by a single edge.
    """
    root = roots(linked)
    known = roots(linked & ~between(split, len(ids))) if split else np.arange(len(ids))
    return [(ids[i], ids[r]) for i, r in enumerate(root) if i != r and known[i] == i]


def between(split: int, n: int) -> np.ndarray:
    """Which pairs of a tile are its own: those across the blocks, or all of one block."""
    side = np.arange(n) < split
    own = side[:, None] != side if split else np.ones((n, n), bool)
    np.fill_diagonal(own, False)
    return own


def components(edges: DataFrame) -> DataFrame:
    """``set_id`` and ``root``, the smallest member of its connected component.

    Labels spread along the edges and jump to their label's label, so chains
    shorten by half or more in each round.
    """
    edges = persisted(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = persisted(edges.groupBy(F.col("a").alias("set_id")).agg(
        F.least(F.min("b"), F.col("set_id")).alias("root")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.set_id).groupBy(F.col("a").alias("set_id")).agg(
            F.min("root").alias("near"))
        lower = labels.join(near, "set_id").select(
            "set_id", "root", F.least("root", "near").alias("low"))
        roots = labels.select(F.col("set_id").alias("low"), F.col("root").alias("up"))
        moved = persisted(lower.join(roots, "low").select(
            "set_id", F.col("root").alias("old"), F.least("low", "up").alias("root")), "labels")
        labels = moved.select("set_id", "root")
        if moved.where("old <> root").isEmpty():
            return labels


def similar_groups(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-duplicates of each document and its number of links.

    One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id that
    chains of similar texts connect with it) and ``links`` (how many other rows
    have a Jaccard similarity of at least ``similarity`` with it, exact copies
    included).  NULL, empty and blank texts are like no other: their class is
    their own id and they have no links.
    """
    rows = persisted(sketched(docs, id_col, text_col), "sketches")
    sets = persisted(rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.first("tokens").alias("tokens"), F.count("*").alias("weight"),
        F.min("doc_id").alias("least_id")), "sets")

    def close(ids, tokens, weight, split):
        # Loose enough that sampling error loses no pair at the threshold.
        t = np.array(tokens)
        same = np.zeros((len(t), len(t)), np.int16)
        for column in t.T:
            same += column[:, None] == column
        edges = stars(ids, same >= (similarity - 0.2) * TOKENS, split)
        return pd.DataFrame(edges, columns=["a", "b"])

    found = buckets(sets.select("set_id", "tokens"), similarity, recall).withColumn(
        "weight", F.lit(1).cast("long"))
    groups = components(compare_groups(
        found, "bucket", "bucket_size", "tokens", close, "a binary, b binary"))
    groups = groups.join(groups.groupBy("root").agg(F.count("*").alias("group_size")), "root")
    groups = persisted(groups.join(sets.select("set_id", "weight", "least_id"), "set_id"), "groups")

    # The full sets of candidates only, each once: from the row with the least id.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    members = rows.select("doc_id", "set_id").join(
        groups, "set_id").where(F.col("doc_id") == F.col("least_id")).dropDuplicates(["set_id"])
    full = texts.join(members, "doc_id")

    kept = ["root", "group_size", "set_id", "weight"]

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in shingled(batches):
            items = [s.tobytes() for s in sets]
            right = [xxhash.xxh3_128_digest(i) == own for i, own in zip(items, part.column("set_id").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in kept], pa.array(items, pa.binary())], [*kept, "items"]
            ).filter(pa.array(right, pa.bool_()))

    full = full.select("text", *kept).mapInArrow(
        with_sets, "root binary, group_size long, set_id binary, weight long, items binary"
    ).dropDuplicates(["set_id"])

    def exact(ids, items, weight, split):
        sets = [np.frombuffer(b, np.uint64) for b in items]
        size = np.array([len(s) for s in sets])
        shared = overlaps(sets)
        linked = shared >= similarity * (size[:, None] + size - shared) - 1e-9
        counts = pd.DataFrame({
            "a": ids, "b": None, "links": (linked & between(split, len(ids))) @ weight})
        edges = pd.DataFrame(stars(ids, linked, split), columns=["a", "b"]).assign(links=0)
        return pd.concat([counts[counts.links > 0], edges], ignore_index=True)

    compared = persisted(compare_groups(full, "root", "group_size", "items", exact,
                                        "a binary, b binary, links long"), "compared")
    links = compared.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = components(compared.where("b IS NOT NULL"))
    named = classes.join(sets.select("set_id", "least_id"), "set_id")
    names = named.groupBy("root").agg(F.min("least_id").alias("class_id"))
    known = sets.select("set_id", "weight", "least_id").join(
        classes.join(names, "root").select("set_id", "class_id"), "set_id", "left").join(
        links, "set_id", "left")
    known = known.select("set_id", F.coalesce("class_id", "least_id").alias("class_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    return rows.select("doc_id", "set_id").join(known, "set_id", "left").select(
        "doc_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(
            F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by counting the sets that hold each item."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Items of one set only touch nothing but its own size.
    shared = times > 1
    column = np.cumsum(shared) - 1
    keep = shared[at]
    total = np.zeros((len(sets), len(sets)))
    rows, columns = owner[keep], column[at[keep]]
    for low in range(0, int(shared.sum()), 8192):
        part = (columns >= low) & (columns < low + 8192)
        holds = np.zeros((len(sets), min(8192, int(shared.sum()) - low)), np.float32)
        holds[rows[part], columns[part] - low] = 1
        total += holds @ holds.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes and link counts of all documents at a five-gram similarity of 0.8."""
    return similar_groups(read_table(spark, data_dir, "documents"))
