"""Data checks over labelled records: label and class counts, NULL/NaN profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from vantage.functions.labels import binary_label


def with_binary_label(df: DataFrame, class_col: str = "attack", label: str = "label") -> DataFrame:
    return df.withColumn(label, binary_label(class_col))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def label_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def class_distribution(
    df: DataFrame, class_col: str = "attack", label: str = "label", limit: int | None = 100
) -> DataFrame:
    """Counts per (original class, binary label), ascending by class, NULL first.

    With ``limit`` (the report's first rows) the order and limit run as one
    per-task top-k; with ``None`` the whole unordered table is returned.
    """
    counts = df.groupBy(F.col(class_col).alias("class_label"), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    if limit is None:
        return counts
    return counts.orderBy(F.col("class_label").asc_nulls_first(), "label").limit(limit)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def invalid_value(df: DataFrame, name: str) -> F.Column:
    """True when the column is NULL, or NaN for floating columns."""
    c = F.col(name)
    return c.isNull() | F.isnan(c) if _is_floating(df, name) else c.isNull()


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULL count and NaN count, from a single scan.

    All counters are computed in one aggregation (two per column) and then
    turned into rows with ``stack``, so the table is read once however many
    columns are profiled.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(columns):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        nan = F.count_if(F.isnan(c)) if _is_floating(df, name) else F.lit(0).cast("long")
        aggs.append(nan.alias(f"x{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', n{i}, x{i}" for i, name in enumerate(columns))
    return wide.selectExpr(
        f"stack({len(columns)}, {pairs}) as (column, nulls, nans)", "rows"
    ).select("column", "rows", "nulls", "nans")


def invalid_columns(df: DataFrame, columns: Sequence[str]) -> F.Column:
    """Array of the names of NULL or NaN columns, in the given order."""
    flagged = [F.when(invalid_value(df, n), F.lit(n)) for n in columns]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def valid_row(df: DataFrame, columns: Sequence[str]) -> F.Column:
    """True when none of the columns is NULL or NaN."""
    ok = F.lit(True)
    for n in columns:
        ok = ok & ~invalid_value(df, n)
    return ok


def quarantine(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows with any NULL or NaN among ``columns``, with the offending names."""
    return df.where(~valid_row(df, columns)).select(
        *keep, invalid_columns(df, columns).alias("bad_columns")
    )


def group_label_share(df: DataFrame, by: str, label: str = "label") -> DataFrame:
    """Per group: rows, anomalies (label 1.0) and their share.

    Partial aggregation runs before the shuffle, so a group holding a third
    of all rows sends one partial row per task.
    """
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1.0).alias("anomalies"),
    ).withColumn("share", F.col("anomalies") / F.col("rows"))
