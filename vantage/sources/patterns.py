"""Skip-pattern side files: one regular expression per line.

A pattern list is a handful of lines, so after Spark has read, stripped and
deduplicated it, the ordered list is brought to the driver and folded into
the text plan as literals (one ``regexp_replace`` per pattern).
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.functions.text import strip_whitespace

def clean_pattern_rows(
    df: DataFrame, list_col: str = "list_name", order_col: str = "line_no", pattern_col: str = "pattern"
) -> DataFrame:
    """Strip patterns, drop blanks, keep each (list, pattern) once at its first line.

    Returns ``list_name, position, pattern`` with positions 1, 2, ... in order
    of first appearance within each list.
    """
    cleaned = df.select(
        F.col(list_col).alias("list_name"),
        F.col(order_col).alias("line_no"),
        strip_whitespace(pattern_col).alias("pattern"),
    ).where(F.col("pattern") != "")
    first = cleaned.groupBy("list_name", "pattern").agg(F.min("line_no").alias("line_no"))
    w = Window.partitionBy("list_name").orderBy("line_no")
    return first.select(
        "list_name", F.row_number().over(w).cast("int").alias("position"), "pattern"
    )


def scan_skip_patterns(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read pattern files: ``list_name`` (file URI), ``position``, ``pattern``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("list_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("pattern"),
    )
    return clean_pattern_rows(raw)


def pattern_list(rows: DataFrame, list_name: str | None, missing_ok: bool = False) -> list[str]:
    """The ordered patterns of one list, for use as plan literals.

    ``rows`` are raw pattern rows (``list_name``, ``line_no``, ``pattern``).  A
    list that holds nothing but blanks is empty; one without any row raises
    ``KeyError``, or with ``missing_ok`` counts as empty after a warning.
    """
    own = rows.where(F.col("list_name") == list_name)
    found = clean_pattern_rows(own).orderBy("position").select("pattern").collect()
    if not found and own.isEmpty():
        if not missing_ok:
            raise KeyError(f"pattern list {list_name!r} does not exist")
        warnings.warn(f"pattern list {list_name!r} does not exist; no pattern is removed", stacklevel=2)
    return [r.pattern for r in found]


def all_pattern_lists(rows: DataFrame) -> dict[str, list[str]]:
    """Every list of the raw pattern rows with its ordered patterns, blank lists included."""
    out = {r.list_name: [] for r in rows.select("list_name").distinct().collect()}
    for r in clean_pattern_rows(rows).orderBy("list_name", "position").collect():
        out[r.list_name].append(r.pattern)
    return out
