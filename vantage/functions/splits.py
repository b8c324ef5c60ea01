"""Keyed, partition-independent train/test assignment.

``randomSplit`` depends on how the input is partitioned, so the same seed can
put a row on different sides on a different cluster.  Here a row's side is a
pure function of (seed, key): the first 8 hex digits of md5('seed:key') read
as an unsigned 32-bit integer and divided by 2^32.  Copies of a record share
a key and therefore always share a side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _digest(seed: int | Column, key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    s = F.lit(seed) if isinstance(seed, int) else seed
    return F.md5(F.concat_ws(":", s.cast("string"), k.cast("string")))


def split_uniform(seed: int | Column, key: Column | str) -> Column:
    """u in [0, 1) derived from md5('seed:key')."""
    return F.conv(F.substring(_digest(seed, key), 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def in_train(seed: int | Column, key: Column | str, train_fraction: float = 0.7) -> Column:
    """Whether ``split_uniform`` is below the fraction.

    Hex digits sort like the numbers they stand for, so the digest is compared as text
    and no row's digits are turned into a number.
    """
    bound = math.ceil(train_fraction * TWO_POW_32)
    if not 0 <= bound < TWO_POW_32:
        return split_uniform(seed, key) < F.lit(train_fraction)
    return _digest(seed, key) < F.lit(f"{bound:08x}")


def split_side(seed: int | Column, key: Column | str, train_fraction: float = 0.7) -> Column:
    """'train' or 'test'."""
    return F.when(in_train(seed, key, train_fraction), F.lit("train")).otherwise(F.lit("test"))
