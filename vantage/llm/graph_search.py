"""Approximate nearest neighbours: an NN-descent graph and greedy search on it.

The graph links each vector with similar ones of its shard.  It starts from the
best of some random groups and improves by joins: the vectors that meet at a
common neighbour are compared with each other, since a neighbour's neighbours
are likely neighbours.  A query walks the graph of each shard, always expanding
the best vectors that it has not expanded yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.vectors import pieces, ranked, search_shards, shard_of, valid
from vantage.sources.tables import persisted, read_table

SHARD_ROWS = 16384
DEGREE = 20
STARTS = 4
ROUNDS = 3
GROUP = 128
BEAM = 256
_PROPOSALS = "id long, near array<long>, closeness array<float>"


def proposals(groups: DataFrame, degree: int) -> DataFrame:
    """Best partners of every member within its group.

    ``groups`` has arrays ``ids``, ``codes`` (vectors as signed bytes) and
    ``least`` (what a partner must exceed).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = ([], [], [])
            for ids, codes, least in zip(batch["ids"], batch["codes"], batch["least"]):
                ids, one = np.unique(np.asarray(ids), return_index=True)
                if len(ids) < 2:
                    continue
                x = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)[one]
                x = x.astype(np.float32)
                close = x @ x.T
                np.fill_diagonal(close, -np.inf)
                k = min(degree, len(ids) - 1)
                top = np.argpartition(-close, k - 1, axis=1)[:, :k]
                best = np.take_along_axis(close, top, 1)
                better = best > np.asarray(least, np.float32)[one][:, None]
                for i in np.flatnonzero(better.any(1)):
                    out[0].append(ids[i])
                    out[1].append(ids[top[i][better[i]]])
                    out[2].append(best[i][better[i]])
            yield pd.DataFrame({"id": out[0], "near": out[1], "closeness": out[2]})

    return groups.mapInPandas(run, _PROPOSALS)


def best_links(rows: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` closest partners of each id over all its proposals."""
    pairs = F.arrays_zip(F.col("closeness").alias("c"), F.col("near").alias("n"))
    gathered = rows.select("id", pairs.alias("pairs")).groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"))
    kept = F.slice(F.sort_array("pairs", asc=False), 1, degree)
    return gathered.select("id", kept.alias("pairs")).select(
        "id", F.col("pairs.n").alias("near"), F.col("pairs.c").alias("closeness"))


def neighbour_graph(vectors: DataFrame, degree: int = DEGREE, starts: int = STARTS,
                    rounds: int = ROUNDS) -> DataFrame:
    """``id`` and ``near``, its approximate nearest neighbours in its shard.

    ``vectors`` has ``id``, ``dim``, ``shard``, ``shard_size`` and ``code``
    (signed bytes).  Each round joins the links with the vectors at both ends,
    so that what meets at a vector can be compared there.
    """
    lowest = F.lit(float("-inf")).cast("float")

    def grouped(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.collect_list(F.struct("id", "code", "least")).alias("m")).select(
            F.col("m.id").alias("ids"), F.col("m.code").alias("codes"), F.col("m.least").alias("least"))

    dealt = vectors.select("*", F.explode(F.sequence(F.lit(1), F.lit(starts))).alias("deal")).select(
        "id", "code", "dim", "shard", "deal", lowest.alias("least"),
        F.pmod(F.xxhash64("deal", "id"), F.ceil(F.col("shard_size") / GROUP)).alias("group"))
    links = persisted(best_links(proposals(grouped(dealt, "dim", "shard", "deal", "group"), degree),
                                 degree), "graph")
    for _ in range(rounds):
        least = F.when(F.size("near") >= degree, F.array_min("closeness")).otherwise(lowest)
        nodes = vectors.select("id", "code").join(links, "id", "left").select(
            "id", "code", "near", F.coalesce(least, lowest).alias("least"))
        edges = nodes.select("id", "code", "least", F.explode("near").alias("other"))
        backward = edges.select(F.col("other").alias("centre"), "id", "code", "least")
        forward = edges.select(F.col("id").alias("centre"), F.col("other").alias("id")).join(
            nodes.select("id", "code", "least"), "id").select("centre", "id", "code", "least")
        found = proposals(grouped(backward.unionByName(forward), "centre"), degree)
        links = persisted(best_links(links.unionByName(found), degree), "graph")
    return links.select("id", "near")


def walk(shard: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int):
    """Greedy search of one shard's graph for a block of queries at once.

    Each step expands the four best vectors not expanded yet among the ``beam``
    best seen; the walk ends when all of these are expanded.
    """
    ids, x, graph = shard["ids"], shard["x"], shard["graph"]
    n, rows = len(ids), np.arange(len(queries))[:, None]
    fast, q = x.astype(np.float32), queries.astype(np.float32)
    entry = np.linspace(0, n - 1, min(n, 32)).astype(int)
    at = np.repeat(entry[None], len(q), 0)
    score = q @ fast[entry].T
    seen = np.zeros((len(q), n + 1), bool)
    seen[:, n] = True
    seen[rows, at] = True
    done = np.zeros(at.shape, bool)
    while True:
        open_score = np.where(done, -np.inf, score)
        some = min(4, at.shape[1])
        best = np.argpartition(-open_score, some - 1, axis=1)[:, :some]
        if not (np.take_along_axis(open_score, best, 1) > -np.inf).any():
            break
        np.put_along_axis(done, best, True, 1)
        near = np.sort(graph[np.take_along_axis(at, best, 1)].reshape(len(q), -1), axis=1)
        fresh = ~seen[rows, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows, near] = True
        near = np.where(fresh, near, 0)
        value = np.einsum("qd,qkd->qk", q, fast[near])
        at = np.hstack([at, near])
        score = np.hstack([score, np.where(fresh, value, -np.inf)])
        done = np.hstack([done, ~fresh])
        if at.shape[1] > beam:
            keep = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
            at, score, done = (np.take_along_axis(a, keep, 1) for a in (at, score, done))
    out = ([], [], [])
    for i, own in enumerate(query_ids):
        found = at[i][score[i] > -np.inf]
        exact = x[found] @ queries[i]
        found, exact = found[ids[found] != own], exact[ids[found] != own]
        top = np.lexsort((ids[found], -exact))[:k]
        out[0].append(np.full(len(top), own))
        out[1].append(ids[found][top])
        out[2].append(exact[top])
    return [np.concatenate(part) for part in out]


def unpacked(row) -> dict:
    """Arrays of a shard from its pieces; links go both ways and point to positions."""
    ids = np.concatenate([np.asarray(p) for p in row.ids])
    order = np.argsort(ids)
    x = np.frombuffer(b"".join(b for p in row.xs for b in p), "<f8").reshape(len(ids), -1)[order]
    near = [n for p in row.near for n in p]
    sizes = np.fromiter((0 if n is None else len(n) for n in near), int, len(near))
    ids_sorted = ids[order]
    to = np.concatenate([np.asarray(n, np.int64) for n in near if n is not None] or [np.empty(0, np.int64)])
    source = np.searchsorted(ids_sorted, np.repeat(ids, sizes))
    to = np.searchsorted(ids_sorted, to)
    pairs = np.unique(np.concatenate([source * len(ids) + to, to * len(ids) + source]))
    source, to = np.divmod(pairs, len(ids))
    # Backward links beyond twice the degree go, in an order that mixes them.
    mixed = np.lexsort(((source * 7919 + to * 104729) % 65537, source))
    source, to = source[mixed], to[mixed]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    graph = np.full((len(ids), 2 * DEGREE), len(ids))
    fits = place < graph.shape[1]
    graph[source[fits], place[fits]] = to[fits]
    return {"ids": ids_sorted, "x": x, "graph": graph}


def nearest(vectors: DataFrame, is_query: Column, k: int, beam: int = BEAM) -> DataFrame:
    """About the ``k`` largest inner products of each query with other vectors.

    ``vectors`` has ``id`` and ``x`` (array of doubles, not all zero); rows that
    repeat an id count as one, and vectors meet only those of their own
    dimension.  The graph is built on vectors completed to one common length by
    a further component, so that the closest are those with the largest inner
    product for a query without that component.  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; scores are exact.
    """
    rows = persisted(vectors.dropDuplicates(["id"]).select(
        "id", "x", F.size("x").alias("dim"),
        F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v).alias("square")), "vectors")
    n, longest = rows.select(F.count("*"), F.coalesce(F.max("square"), F.lit(1.0))).first()
    shards = max(1, -(-n // SHARD_ROWS))
    rows = rows.withColumn("shard", shard_of(F.col("id"), n, SHARD_ROWS))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, raw = [], []
            for x, square in zip(batch["x"], batch["square"]):
                x = np.asarray(x, "<f8")
                full = np.append(x, np.sqrt(max(0.0, longest - square))) / np.sqrt(longest)
                # Most components of long vectors are small; clip the rare large ones.
                scale = 127 * max(1.0, np.sqrt(len(x)) / 4)
                codes.append(np.clip(np.rint(full * scale), -127, 127).astype(np.int8).tobytes())
                raw.append(x.tobytes())
            yield batch[["id", "dim", "shard"]].assign(code=codes, xs=raw)

    kept = persisted(rows.select("id", "dim", "shard", "x", "square").mapInPandas(
        coded, "id long, dim int, shard int, code binary, xs binary"), "codes")
    sizes = kept.groupBy("dim", "shard").agg(F.count("*").alias("shard_size"))
    graph = neighbour_graph(kept.join(F.broadcast(sizes), ["dim", "shard"]))
    packed = pieces(kept.join(graph, "id", "left"), n,
                    ["id", "xs", "near"])
    whole = persisted(packed.groupBy("dim", "shard").agg(
        F.collect_list(F.struct("id", "xs", "near")).alias("p")).select(
        "dim", "shard", F.col("p.id").alias("ids"), F.col("p.xs").alias("xs"),
        F.col("p.near").alias("near")), "shards")
    queries = rows.where(is_query).select("dim", "id", "x", F.lit(0.0).alias("floor"))
    found = search_shards(
        whole, queries, lambda row, ids, x, floor: walk(unpacked(row), ids, x, k, beam), shards,
        queries.count())
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")


def near_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding about the twenty others with the largest inner product.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (on the stored
    vectors, in double precision).  Vectors that are NULL, zero, or hold NULL or
    non-finite components take no part.
    """
    vector = F.col("embedding")
    vectors = read_table(spark, data_dir, "embeddings").where(
        valid(vector) & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), vector.cast("array<double>").alias("x"))
    return nearest(vectors, F.col("id") % 20 == 0, 20)
