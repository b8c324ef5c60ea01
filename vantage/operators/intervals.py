"""Bootstrap intervals of accuracies, for any number of scored rows.

Drawing rows anew with replacement only changes how many rows of each kind are drawn,
where a kind is which of the models are right.  So Spark counts the kinds once, and the
draws are made from these few counts; they follow exactly the distribution of drawing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_kinds(scored: DataFrame, right: Sequence[Column]) -> dict[tuple[bool, ...], int]:
    """How many rows there are of each kind; at most two to the power of the number of models."""
    names = [f"right_{i}" for i in range(len(right))]
    kinds = scored.select(*[c.alias(n) for c, n in zip(right, names)]).groupBy(*names).count()
    return {tuple(row)[:-1]: row["count"] for row in kinds.collect()}


def redraw(kinds: dict[tuple[bool, ...], int], models: int, draws: int, seed: int) -> np.ndarray:
    """Per model and draw, the number of rows that the model has right.

    The models are drawn one after the other, each with random numbers of its own, so
    the draws of a model don't depend on the models after it.
    """
    groups = {(): np.full(draws, sum(kinds.values()), dtype=np.int64)}
    right = np.zeros((models, draws), dtype=np.int64)
    for i in range(models):
        rng = np.random.default_rng([seed, i])
        split = {}
        for group, size in groups.items():
            wrong, hit = (sum(n for kind, n in kinds.items() if kind[:i + 1] == (*group, r)) for r in (False, True))
            split[*group, True] = rng.binomial(size, hit / max(1, hit + wrong))
            split[*group, False] = size - split[*group, True]
            right[i] += split[*group, True]
        groups = split
    return right


def interval(measured: np.ndarray, coverage: float = 0.95) -> tuple[float, float]:
    """The range that holds the middle ``coverage`` of the measured values."""
    low, high = np.quantile(measured, [(1 - coverage) / 2, (1 + coverage) / 2])
    return float(low), float(high)
