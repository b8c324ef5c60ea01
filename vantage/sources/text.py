"""Plain-text files as one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.text import split_lines


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str], base_path: str | None = None) -> DataFrame:
    """One row per line of every file: ``path`` (file URI) and ``line``.

    Spark's line reader treats LF, CR LF and a lone CR as line endings; lines
    are neither trimmed nor dropped.  Large files are split across tasks.
    With ``base_path``, partition values found in folder names below it
    (``key=value``) are returned as extra columns.
    """
    reader = spark.read if base_path is None else spark.read.option("basePath", base_path)
    df = reader.text(_as_list(paths))
    extra = [c for c in df.columns if c != "value"]
    return df.select(F.col("_metadata.file_path").alias("path"), *extra, F.col("value").alias("line"))


def lines_of_column(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Cut a text column into one row per line (LF, CR LF or lone CR).

    One final line ending does not start an extra line.
    """
    return df.select(*keep, F.explode(split_lines(col)).alias("line"))
