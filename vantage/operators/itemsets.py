"""Combinations of items that go with a label: which codes and signs occur together in attacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.sources.tables import persisted


def subsets(items: Column) -> Column:
    """Every subset of an array as an array of arrays, the empty one first, items in their order."""
    none = F.array(F.array().cast("array<string>"))
    return F.aggregate(items, none, lambda found, item: F.concat(
        found, F.transform(found, lambda s: F.array_append(s, item))))


def telling_combinations(rows: DataFrame, items: Column, positive: Column,
                         min_support: float, min_share: float) -> DataFrame:
    """Combinations of items that at least ``min_support`` of the rows have, mostly positive ones.

    One row per combination with a share of positive rows of at least ``min_share``:
    ``items``, ``records``, ``positives``, ``share`` and ``lift``, the share over that of
    all rows.  Rows with equal items are counted together first, so what is expanded
    grows with the number of different item sets (the codes in use), not with the rows.
    """
    kinds = persisted(rows.groupBy(items.alias("items")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(positive).alias("positives")), "item-sets")
    total = kinds.agg(F.sum("records").alias("records"), F.sum("positives").alias("positives")).first()
    if not total.records:
        total = {"records": 1, "positives": 0}
    counts = (
        kinds.select(F.explode(subsets(F.col("items"))).alias("items"), "records", "positives")
        .where(F.size("items") > 0)
        .groupBy("items").agg(F.sum("records").alias("records"), F.sum("positives").alias("positives"))
    )
    share = F.col("positives") / F.col("records")
    return (
        counts.where((F.col("records") / F.lit(total["records"]) >= min_support) & (share >= min_share))
        .withColumn("share", share)
        .withColumn("lift", share / F.lit(total["positives"] / total["records"]))
    )
