"""Training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True where crc32 of the key as text falls in ``fold``; False for a NULL key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                  max_rows: int, id_col: str = "doc_id", text_col: str = "text"):
    """At most ``max_rows`` labelled texts outside the held-out fold, as pandas.

    Rows are taken in the order of a hash of their id, so reruns pick the same
    ones and the choice does not depend on storage order.  Ids with a NULL or
    contradictory label are left out.  Only this bounded sample reaches the
    driver; it never grows with the corpus.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
        .where((F.col("label") == F.col("_other")) & ~F.coalesce(held_out, F.lit(True)))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_rows).select("_id", "label")
    )
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    found = texts.join(F.broadcast(known), "_id").dropDuplicates(["_id"]).toPandas()
    return found.sort_values("_id", ignore_index=True)
