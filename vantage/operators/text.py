"""Tokenizers, line normalization and word counts.

Every operator is a plan of built-in expressions: ``split`` and ``explode``
for tokens, ``regexp_replace`` for pattern removal, and a ``groupBy`` whose
partial (map-side) aggregation collapses hot words before the shuffle, so a
word that makes up a third of all tokens costs one row per task, not one row
per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions.text import (
    lower_full,
    normalize_line,
    remove_patterns as remove_patterns_expr,
    split_lines,
    split_space,
    split_whitespace,
)


def tokenize_space(df: DataFrame, col: str = "line", key: str = "line_id") -> DataFrame:
    """One row per piece of the line split at every space, empties kept.

    Returns ``key, pos, token``; ``pos`` is 0-based within the line.
    """
    return df.select(F.col(key), F.posexplode(split_space(col)).alias("pos", "token")).select(
        key, F.col("pos").cast("int").alias("pos"), "token"
    )


def tokenize_whitespace(df: DataFrame, col: str = "line", key: str = "line_id") -> DataFrame:
    """One row per non-empty token of the line split on whitespace runs."""
    return df.select(
        F.col(key), F.posexplode(split_whitespace(col)).alias("pos", "token")
    ).select(key, F.col("pos").cast("int").alias("pos"), "token")


def normalize_lines(
    df: DataFrame, col: str = "line", key: str = "line_id", case_sensitive: bool = False
) -> DataFrame:
    """Strip surrounding whitespace and lower-case unless case-sensitive."""
    return df.select(key, normalize_line(col, case_sensitive).alias(col))


def remove_patterns(
    df: DataFrame,
    patterns: Sequence[str],
    col: str = "line",
    key: str = "line_id",
    case_sensitive: bool = False,
) -> DataFrame:
    """Normalize each line, then delete every match of each pattern in order."""
    return df.select(
        key, remove_patterns_expr(normalize_line(col, case_sensitive), patterns).alias(col)
    )


def _count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def exact_tokens(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Tokens split at single spaces, case and punctuation kept."""
    return df.select(*keep, F.explode(split_space(col)).alias("word"))


def normalized_tokens(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Lower-cased tokens split on whitespace runs, empty pieces dropped."""
    return df.select(*keep, F.explode(split_whitespace(lower_full(col))).alias("word"))


def filtered_tokens(
    df: DataFrame,
    patterns: Sequence[str] = (),
    col: str = "line",
    case_sensitive: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Strip, optionally lower-case, delete patterns, then split on whitespace."""
    cleaned = remove_patterns_expr(normalize_line(col, case_sensitive), patterns)
    return df.select(*keep, F.explode(split_whitespace(cleaned)).alias("word"))


def word_count_exact(df: DataFrame, col: str = "line") -> DataFrame:
    """Case-sensitive counts of single-space tokens, empty tokens included."""
    return _count_words(exact_tokens(df, col))


def word_count_normalized(df: DataFrame, col: str = "line") -> DataFrame:
    """Counts of lower-cased whitespace-separated words, punctuation kept."""
    return _count_words(normalized_tokens(df, col))


def word_count_filtered(
    df: DataFrame, patterns: Sequence[str] = (), col: str = "line", case_sensitive: bool = False
) -> DataFrame:
    """Counts after strip, optional lower-casing and pattern removal."""
    return _count_words(filtered_tokens(df, patterns, col, case_sensitive))


def input_word_total(
    df: DataFrame, patterns: Sequence[str] = (), col: str = "line", case_sensitive: bool = False
) -> DataFrame:
    """The number of tokens the filtered count emits (one row: ``input_words``).

    Counted as the sum of per-line array sizes, so no token row is produced.
    """
    cleaned = remove_patterns_expr(normalize_line(col, case_sensitive), patterns)
    return df.agg(
        F.coalesce(F.sum(F.size(split_whitespace(cleaned))), F.lit(0)).cast("long").alias("input_words")
    )


def word_counts_by(df: DataFrame, by: str, col: str = "line") -> DataFrame:
    """Normalized word counts per value of ``by`` (for example per file)."""
    return _count_words(normalized_tokens(df, col, keep=[by]), by=[by])


def word_count_lines_of_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Exact single-space counts after cutting each text into lines."""
    lines = df.select(F.explode(split_lines(col)).alias("line"))
    return word_count_exact(lines)


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: count descending, then word ascending.

    Planned as a per-task top-k followed by a merge of k rows per task.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    # The window runs over the k rows that survived the limit.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def case_variant_words(df: DataFrame, col: str = "line") -> DataFrame:
    """Words seen in more than one spelling that differ only by case.

    Tokens are first counted per exact spelling (partial aggregation absorbs
    hot words), so the second grouping sees one row per spelling.
    """
    spellings = (
        df.select(F.explode(split_whitespace(col)).alias("spelling"))
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = spellings.groupBy(lower_full("spelling").alias("folded")).agg(
        F.sort_array(F.collect_list("spelling")).alias("spellings"),
        F.sum("n").alias("count"),
    )
    return grouped.where(F.size("spellings") >= 2)


def approx_distinct_words(df: DataFrame, col: str = "line", rsd: float = 0.01) -> DataFrame:
    """Exact token total and a HyperLogLog++ estimate of distinct words."""
    words = normalized_tokens(df, col)
    return words.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("long").alias("distinct_estimate"),
    )


def pattern_removal_effect(
    df: DataFrame, pattern_lists: dict[str, Sequence[str]], col: str = "line"
) -> DataFrame:
    """Tokens and distinct words per pattern list, plus a NULL row for no removal.

    One scan of the text: each line is expanded into one variant per list, so
    all lists share the read and a single shuffle on (list, word).
    """
    base = normalize_line(col, case_sensitive=False)
    variants = [F.struct(F.lit(None).cast("string").alias("list_name"), base.alias("text"))]
    for name in sorted(pattern_lists):
        variants.append(
            F.struct(F.lit(name).alias("list_name"), remove_patterns_expr(base, pattern_lists[name]).alias("text"))
        )
    expanded = df.select(F.explode(F.array(*variants)).alias("v")).select("v.list_name", "v.text")
    words = expanded.select("list_name", F.explode(split_whitespace("text")).alias("word"))
    per_word = words.groupBy("list_name", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = per_word.groupBy(F.col("list_name").alias("of")).agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_words"))
    names = df.sparkSession.createDataFrame(
        [(None,), *[(n,) for n in sorted(pattern_lists)]], "list_name string")
    # A list that removes every word still has its row.
    return names.join(counts, F.col("list_name").eqNullSafe(F.col("of")), "left").select(
        "list_name", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"))


def keywords(counts: DataFrame, by: str, groups: int, k: int = 10) -> DataFrame:
    """The ``k`` words with the highest weight in each group of ``by``.

    ``counts`` has ``by``, ``word`` and ``count``, one row per group and word.  A word
    weighs its count times the logarithm of the ``groups`` over those that hold it,
    rounded to six decimals; ties go to the first word.  A word of every group weighs 0.
    """
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    weighed = counts.join(held, "word").withColumn(
        "weight", F.round(F.col("count") * F.log(F.lit(float(groups)) / F.col("held")), 6))
    order = Window.partitionBy(by).orderBy(F.desc("weight"), "word")
    return weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        by, "rank", "word", "count", "weight")


def word_pairs(df: DataFrame, col: str = "line") -> DataFrame:
    """How often each word is followed by each other word of its line: ``first``, ``second``, ``count``."""
    words = df.select(split_whitespace(lower_full(col)).alias("words"))
    leading = F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.transform(leading, lambda word, i: F.struct(word.alias("first"), F.get("words", i + 1).alias("second")))
    return words.select(F.explode(pairs).alias("pair")).groupBy("pair.first", "pair.second").agg(
        F.count(F.lit(1)).alias("count"))


def set_phrases(pairs: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` pairs that occur far more often than the frequencies of their words explain.

    ``pairs`` is the result of ``word_pairs``; it is read three times, so it should be
    stored.  ``score`` is the log-likelihood ratio of the pair's two-by-two table, rounded
    to four decimals; ties go to the first pair.
    """
    n = float(pairs.agg(F.sum("count")).first()[0] or 0)
    leads = pairs.groupBy("first").agg(F.sum("count").cast("double").alias("r"))
    ends = pairs.groupBy("second").agg(F.sum("count").cast("double").alias("c"))
    k, r, c = F.col("count").cast("double"), F.col("r"), F.col("c")

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    score = 2 * (part(k, r * c / n) + part(r - k, r * (n - c) / n) + part(c - k, (n - r) * c / n)
                 + part(n - r - c + k, (n - r) * (n - c) / n))
    order = [F.desc("score"), F.col("first"), F.col("second")]
    best = pairs.join(leads, "first").join(ends, "second").where(k > r * c / n).select(
        "first", "second", "count", F.round(score, 4).alias("score")).orderBy(*order).limit(top)
    # The window runs over the rows that survived the limit.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first", "second", "count", "score")


def file_summaries(df: DataFrame, by: str = "path", col: str = "line") -> DataFrame:
    """Per file, its number of words and a sketch of the distinct ones, of at most 16 KB.

    Files without words have a row too.  Sketches of several files can be merged into
    that of all their words; estimates have a standard error of 0.8 %.
    """
    words = df.select(by, F.explode_outer(split_whitespace(lower_full(col))).alias("word"))
    return words.groupBy(by).agg(F.count("word").alias("tokens"), F.hll_sketch_agg("word", F.lit(14)).alias("words"))


def vocabulary_by_folder(summaries: DataFrame, by: str = "path") -> DataFrame:
    """Files, words and estimated distinct words of every folder, from ``file_summaries`` alone.

    A file counts in each folder above it, and in ``''``, which holds all files.
    """
    parts = F.split(by, "/")
    above = F.array_distinct(F.transform(parts, lambda _, i: F.array_join(F.slice(parts, F.lit(1), i), "/")))
    return (
        summaries.select(F.explode(above).alias("folder"), "tokens", "words")
        .groupBy("folder").agg(
            F.count(F.lit(1)).alias("files"), F.sum("tokens").alias("tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("words")).alias("distinct_estimate"))
    )
