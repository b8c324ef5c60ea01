"""Shared steps of the vector searches: valid vectors, packed shards, query blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_AT_ONCE = 1024


def valid(vector: Column) -> Column:
    """True for a vector that is not NULL or empty and holds finite numbers only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))), F.lit(False))


def shard_of(key: Column, rows: int, per_shard: int) -> Column:
    """A shard number that spreads ``rows`` keys over shards of about ``per_shard``."""
    return F.pmod(F.xxhash64(key), F.lit(max(1, -(-rows // per_shard)))).cast("int")


def pieces(rows: DataFrame, rows_count: int, columns: list[str], per_piece: int = 512) -> DataFrame:
    """Rows of a shard packed into array columns, about ``per_piece`` rows to a piece."""
    piece = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(max(1, -(-rows_count // per_piece))))
    return rows.groupBy("dim", "shard", piece.alias("piece")).agg(
        F.collect_list(F.struct(*columns)).alias("rows")).select(
        "dim", "shard", *[F.col(f"rows.{c}").alias(c) for c in columns])


def search_shards(shards: DataFrame, queries: DataFrame, search: Callable, shard_count: int,
                  query_count: int) -> DataFrame:
    """Search every shard for every query, a block of queries at a time.

    ``queries`` has ``dim``, ``id``, ``x`` and ``floor``; ``search(shard row, ids,
    x, floor)`` returns arrays query_id, vec_id, score.
    """
    block = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(max(1, -(-query_count // QUERIES_AT_ONCE))))
    blocks = queries.groupBy("dim", block.alias("block")).agg(
        F.collect_list(F.struct("id", "x", "floor")).alias("q"))
    sent = blocks.select("dim", F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1))).alias("shard"),
                         *[F.col(f"q.{c}").alias(f"query_{c}") for c in ("id", "x", "floor")])
    joined = shards.join(sent, ["dim", "shard"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = search(row, np.asarray(row.query_id), np.stack(row.query_x),
                               np.asarray(row.query_floor, float))
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    return joined.mapInPandas(run, "query_id long, vec_id long, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
