"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are never held together.  Each step sends a direction to the
tasks, which multiply their rows with it and the result back with the rows, and
only sums as long as a vector return.  The left vectors of the bidiagonalisation
are as long as the table; they are kept as the combinations of columns that make
them, so a lost executor costs only the running step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.vectors import valid
from vantage.sources.tables import persisted, read_table

SCALE, SHIFT = 64, 1_000_000
# A direction with less than this share of the largest one is rounding error.
TINY = 1e-11


def whole_numbers(vector):
    """Each entry c as the long floor(64 * c) + 1000000."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)


def matrix(column: pa.Array) -> np.ndarray:
    """An array column as rows of a matrix; all arrays are equally long."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def summed(fit: DataFrame, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of ``fit`` of a flat array that ``product`` makes from a block of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = product(matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    kind = "long" if product(np.zeros((1, len(fit.first().x)), np.int64)).dtype.kind == "i" else "double"
    sums = fit.select("x").mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(
        F.sum("value").alias("value")).orderBy("at").collect()
    return np.array([r.value for r in sums])


def principal_directions(fit: DataFrame, rows: int, mean: np.ndarray, most: int,
                         seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of the rows' covariance and their unit eigenvectors, as columns.

    Alternates products with the centred rows and their transpose, both sides fully
    reorthogonalised, until the wanted singular values of the small bidiagonal
    matrix stand still or the space is used up.  Equal values need a new random
    direction each, taken whenever the old ones are exhausted.
    """
    dim, rng, centre = len(mean), np.random.default_rng(seed), mean
    right = np.zeros((dim, 0))       # v, the right vectors
    makers = np.zeros((dim, 0))      # y, of which the centred rows make the left vectors u
    images = np.zeros((dim, 0))      # the products of the left vectors with the rows
    alphas, betas = [], []
    v, beta, top = _apart(rng.standard_normal(dim), right), 0.0, 0.0
    while True:
        right = np.column_stack([right, v])
        y = v - beta * makers[:, -1] if alphas else v.copy()
        for _ in range(2):
            own, old = y, makers

            def product(x: np.ndarray) -> np.ndarray:
                x = (x - SHIFT) - (centre - SHIFT)
                u = x @ own
                return np.concatenate([[u @ u], (x @ old).T @ u, x.T @ u]) / rows

            sums = summed(fit, product)
            size, overlap, image = sums[0], sums[1:1 + old.shape[1]], sums[1 + old.shape[1]:]
            y, image = y - makers @ overlap, image - images @ overlap
            rest = size - overlap @ overlap
            if overlap @ overlap <= 1e-8 * size:
                break
        alpha = float(np.sqrt(max(rest, 0.0)))
        top = max(top, alpha)
        if alpha <= TINY * top or top == 0:
            alpha, y, image = 0.0, np.zeros(dim), np.zeros(dim)
        else:
            y, image = y / alpha, image / alpha
        makers, images = np.column_stack([makers, y]), np.column_stack([images, image])
        alphas.append(alpha)
        steps = len(alphas)
        follow = image - alpha * v
        for _ in range(2):
            follow -= right @ (right.T @ follow)
        beta = float(np.linalg.norm(follow))
        left, values, directions = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        still = beta * np.abs(left[-1, :most]) <= 1e-13 * values[0] if steps >= most else [False]
        if steps == dim or (np.all(still) and beta > TINY * top):
            break
        if beta <= TINY * top:
            beta, v = 0.0, _apart(rng.standard_normal(dim), right)
        else:
            v = follow / beta
        betas.append(beta)
    keep = [k for k in range(min(most, steps)) if values[k] > 1e-9 * values[0]]
    return values[keep] ** 2, right @ directions[keep].T


def _apart(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``v`` without its part along ``others``, as a unit vector."""
    for _ in range(2):
        v = v - others @ (others.T @ v)
    return v / np.linalg.norm(v)


RESULT = ("component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whiten(table: DataFrame, most: int = 16, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the main directions of all, each scaled to variance 1.

    Entries become whole numbers first.  Mean and covariance are those of the distinct
    vectors.  Vectors that are NULL or hold NULL or non-finite entries are left out,
    and so are those of another length than the most frequent one (ties: the longest).
    Rows that repeat stay.

    One row per vector and component: the id, ``component`` from 1, ``n`` distinct
    vectors, ``deviation`` (sum over entries of (n*x - S)^2, with S the entry's sum over
    them; NULL beyond 64 bits), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of all ``whitened``
    values is from the identity, at most).  Directions without variance give no
    component, so equal vectors give no rows.
    """
    id_type = table.select(F.col(f"`{id_col}`")).schema[0].dataType.simpleString()
    columns = f"`{id_col}` {id_type}, {RESULT}"
    rows = persisted(table.where(valid(F.col(f"`{vector_col}`"))).select(
        F.col(f"`{id_col}`").alias("id"), whole_numbers(F.col(f"`{vector_col}`")).alias("x")), "vectors")
    lengths = rows.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if lengths is None:
        return table.sparkSession.createDataFrame([], columns)
    rows = rows.where(F.size("x") == lengths.dim)
    fit = persisted(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = summed(fit, lambda x: x.sum(0))
    mean = sums / n
    values, vectors = principal_directions(fit, n, mean, most)
    if not len(values):
        return table.sparkSession.createDataFrame([], columns)
    scaled = vectors / np.sqrt(values)
    k = len(values)

    def spread(x: np.ndarray) -> np.ndarray:
        x = (x - SHIFT) - (mean - SHIFT)
        w = x @ scaled
        return np.append((w.T @ w).ravel(), (x * x).sum()) / n

    found = summed(fit, spread)
    error = float(np.abs(found[:-1].reshape(k, k) - np.eye(k)).max())
    explained = values / found[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            apart = n * x - sums
            deviation = np.repeat((apart * apart).sum(1), k)
            fits = np.repeat((apart.astype(float) ** 2).sum(1) < 2.0 ** 63, k)
            size = k * len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(size, n)), pa.array(deviation, mask=~fits),
                pa.array((((x - SHIFT) - (mean - SHIFT)) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(size, error)),
            ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, columns)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 main components of every row of ``embeddings``, whitened."""
    return whiten(read_table(spark, data_dir, "embeddings"))
