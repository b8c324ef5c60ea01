"""Raw ``word<TAB>count`` lines from earlier count outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A count is an optional sign and ASCII digits, after stripping spaces.
COUNT_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_count(text: Column) -> Column:
    """The 64-bit count of a text, or NULL when it is not a plain integer.

    ``try_cast`` alone accepts nothing but digits and a sign too, but the
    explicit pattern documents the rule; out-of-range values give NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(COUNT_PATTERN), t.try_cast("long"))


def parse_count_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each line at its first tab into ``word`` and ``count``.

    Lines without a tab, or whose count is not a 64-bit integer, are dropped.
    The word is kept exactly as written (case, spaces, may be empty).
    """
    parts = F.split(F.col(line), "\t", 2)
    parsed = df.select(
        *keep,
        F.when(F.size(parts) == 2, F.element_at(parts, 1)).alias("word"),
        parse_count(F.try_element_at(parts, F.lit(2))).alias("count"),
    )
    return parsed.where(F.col("word").isNotNull() & F.col("count").isNotNull())


def malformed_count_lines(df: DataFrame, line: str = "line") -> Column:
    """Boolean column: the line has no tab or an unparsable count."""
    parts = F.split(F.col(line), "\t", 2)
    return (F.size(parts) < 2) | parse_count(F.try_element_at(parts, F.lit(2))).isNull()


def scan_keyed_counts(spark, paths) -> DataFrame:
    """Read ``word<TAB>count`` text files; keep only well-formed lines.

    Returns ``file`` (URI), ``word`` and ``count``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    return parse_count_lines(raw, keep=("file",))


def sum_keyed_counts(df: DataFrame, key: str = "word", count: str = "count") -> DataFrame:
    """One total per key over partial counts, in any order of input rows.

    Partial sums are formed before the shuffle, so a key present in every
    shard sends one row per task.
    """
    return df.groupBy(key).agg(F.sum(count).alias(count))
