"""Exact top-k search by inner product over KD-trees, one tree per shard.

Each tree halves its vectors at the median of the widest dimension and keeps a
tight box around every node.  The largest inner product that a box allows
bounds all vectors in it, so a leaf is compared only with the queries whose
k-th best score so far it can reach.  Queries are compared a block at a time.
A task searches the shards of a group one after the other, so that it returns
the k best of the whole group and each shard profits from the ones before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.vectors import ranked, shard_of, valid
from vantage.sources.tables import persisted, read_table

SHARD_ROWS = 2048
LEAF = 128
QUERIES_AT_ONCE = 1024
#: Numbers (rows times dimensions) in a group of shards, and in a block of queries.
GROUP_SIZE = 1 << 23
BLOCK_SIZE = 1 << 22
#: Below this many groups, shards are dealt out singly to keep all cores busy.
FEW_GROUPS = 64
#: Whole numbers up to here are exact in single precision.
SINGLE = float(1 << 24)
_TREE = ("dim int, shard int, ids array<long>, points binary, first array<int>, last array<int>, "
         "child array<int>, low binary, high binary")


def build(ids: np.ndarray, x: np.ndarray) -> dict:
    """Tree arrays: row range, first child (0: leaf; the second follows) and box of each node."""
    order, first, last, child, low, high = np.arange(len(x)), [0], [len(x)], [0], [], []
    node = 0
    while node < len(first):
        a, b = first[node], last[node]
        part = x[order[a:b]]
        low.append(part.min(0))
        high.append(part.max(0))
        wide = int((high[-1] - low[-1]).argmax())
        if b - a > LEAF and high[-1][wide] > low[-1][wide]:
            middle = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(part[:, wide], middle)]
            child[node] = len(first)
            first += [a, a + middle]
            last += [a + middle, b]
            child += [0, 0]
        else:
            order[a:b] = order[a:b][np.argsort(ids[order[a:b]])]
        node += 1
    kind = "<f4" if np.abs(x).max() < SINGLE else "<f8"
    return {"ids": ids[order], "points": x[order].astype(kind).tobytes(), "first": first,
            "last": last, "child": child, "low": np.array(low, "<f8").tobytes(),
            "high": np.array(high, "<f8").tobytes()}


def best_of(place: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best rows of each query ``place``, in order; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, place))
    place = place[order]
    new = np.flatnonzero(np.diff(place, prepend=-1))
    rank = np.arange(len(place)) - np.repeat(new, np.diff(new, append=len(place)))
    keep = order[rank < k]
    return [place[rank < k], ids[keep], scores[keep]]


def search_tree(tree, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> list[np.ndarray]:
    """Rows of a tree that may be among the ``k`` best of a query: place of the query, id and score.

    Scores below the query's floor are left out, and so is a query's own row.
    Products are exact while they stay below 2^53.
    """
    n, d = len(tree.ids), queries.shape[1]
    x = np.frombuffer(tree.points, "<f4" if len(tree.points) == 4 * n * d else "<f8").reshape(n, d)
    low, high = (np.frombuffer(b, "<f8").reshape(-1, d) for b in (tree.low, tree.high))
    ids, leaves = np.asarray(tree.ids), np.flatnonzero(np.asarray(tree.child) == 0)
    # No partial sum of a product exceeds the product of the lengths.
    longest = np.sqrt(np.square(queries).sum(1).max() * np.square(x, dtype=float).sum(1).max())
    kind = np.float32 if longest < SINGLE else np.float64
    x, q, floors = x.astype(kind, copy=False), queries.astype(kind), floors.astype(kind)
    if np.isneginf(floors).any() and n > k:
        # One of the k + 1 best may be the query itself.
        floors = np.maximum(floors, np.partition(q @ x.T, n - k - 1, axis=1)[:, n - k - 1])
    bounds = np.maximum(queries, 0) @ high[leaves].T + np.minimum(queries, 0) @ low[leaves].T
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for leaf, bound in zip(leaves, bounds.T):
        a, b = tree.first[leaf], tree.last[leaf]
        if (low[leaf] == high[leaf]).all():
            b = min(b, a + k + 1)  # copies of one vector: the smallest ids win
        near = np.flatnonzero(bound >= floors)
        some = len(near) < len(q)
        scores = (q[near] if some else q) @ x[a:b].T
        place, column = np.divmod(np.flatnonzero(scores >= (floors[near] if some else floors)[:, None]), b - a)
        out.append((near[place], ids[a:b][column], scores[place, column].astype(float)))
    place, found, scores = (np.concatenate(part) for part in zip(*out))
    other = found != query_ids[place]
    return [place[other], found[other], scores[other]]


def search_group(trees: pd.DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of several trees for each query."""
    parts = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        own, q = query_ids[start:start + QUERIES_AT_ONCE], queries[start:start + QUERIES_AT_ONCE]
        floors = np.full(len(q), -np.inf)
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for tree in trees.itertuples(index=False):
            found = search_tree(tree, own, q, floors, k)
            best = best_of(*[np.concatenate(both) for both in zip(best, found)], k)
            last = np.cumsum(np.bincount(best[0], minlength=len(q)))
            full = np.diff(last, prepend=0) == k
            floors[full] = best[2][last[full] - 1]
        parts.append(pd.DataFrame({"query_id": own[best[0]], "vec_id": best[1], "score": best[2]}))
    return pd.concat(parts)


def top_products(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has ``id`` and ``x`` (an array of whole numbers as doubles);
    ``is_query`` selects the queries.  Vectors are compared only with those of
    their own dimension.  Rows that repeat an id count as one.  Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    rows = persisted(vectors.dropDuplicates(["id"]).withColumn("dim", F.size("x")), "vectors")
    n, asked, dim = rows.agg(F.count(F.lit(1)), F.count_if(is_query), F.coalesce(F.max("dim"), F.lit(1))).first()
    shards = max(1, -(-n // SHARD_ROWS))
    groups = max(min(shards, FEW_GROUPS), -(-n * dim // GROUP_SIZE))
    blocks = max(1, -(-asked * dim // BLOCK_SIZE))

    def plant(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        tree = build(part["id"].to_numpy(), np.stack(part["x"]).astype(float))
        return pd.DataFrame([{"dim": key[0], "shard": key[1], **tree}])

    def search(trees: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if trees.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_group(trees, asking["id"].to_numpy(), np.stack(asking["x"]).astype(float), k)

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    trees = persisted(rows.withColumn("shard", shard_of(F.col("id"), n, SHARD_ROWS)).groupBy(
        "dim", "shard").applyInPandas(plant, _TREE), "trees")
    # Every group of shards meets every block of queries once.
    meeting = ["dim", "group", "block"]
    grouped = trees.withColumn("group", F.col("shard") % groups).withColumn("block", every(blocks))
    queries = rows.where(is_query).select(
        "dim", "id", "x", F.pmod(F.xxhash64("id", F.lit(9)), F.lit(blocks)).cast("int").alias("block"),
        every(groups).alias("group"))
    found = grouped.groupBy(*meeting).cogroup(queries.groupBy(*meeting)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding the ten others with the largest integer product.

    Components are scaled by 1024 and rounded down first.  Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score`` (long).  Vectors that are NULL or hold
    NULL or non-finite components take no part.
    """
    vectors = read_table(spark, data_dir, "embeddings").where(
        valid(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("x"))
    return top_products(vectors, F.col("id") % 100 == 0, 10).withColumn(
        "score", F.col("score").cast("long"))
