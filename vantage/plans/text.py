"""Jobs over ``text_lines``, ``count_lines``, ``skip_patterns`` and ``documents``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Text is
processed whole: every line of every file, however long.  Jobs that produce
files write them to a new folder in the shared storage and return what was
written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators import text as ops
from vantage.sources import counts as count_src
from vantage.sources.patterns import all_pattern_lists, clean_pattern_rows, pattern_list
from vantage.sources.sinks import sink_text_counts
from vantage.sources.tables import folder_names, new_work_dir, persisted, read_table

DEFAULT_LIST = "punctuation"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_pattern_rows(read_table(spark, data_dir, "skip_patterns"))


def _parsed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_src.parse_count_lines(read_table(spark, data_dir, "count_lines"), keep=("line_id", "shard"))


# ---------------------------------------------------------------- tokenizing


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, pos, token: every piece between single spaces, empties kept."""
    return ops.tokenize_space(_lines(spark, data_dir))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, pos, token: non-empty pieces between whitespace runs."""
    return ops.tokenize_whitespace(_lines(spark, data_dir))


def normalize_lines(spark: SparkSession, data_dir: str, case_sensitive: bool = False) -> DataFrame:
    """line_id and the stripped, lower-cased line."""
    return ops.normalize_lines(_lines(spark, data_dir), case_sensitive=case_sensitive)


def scan_skip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """list_name, position, pattern: stripped, blanks dropped, first occurrence kept."""
    return _patterns(spark, data_dir)


def remove_skip_patterns(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                         case_sensitive: bool = False) -> DataFrame:
    """line_id and the normalized line with the list's patterns deleted in order."""
    patterns = pattern_list(read_table(spark, data_dir, "skip_patterns"), list_name)
    return ops.remove_patterns(_lines(spark, data_dir), patterns, case_sensitive=case_sensitive)


# -------------------------------------------------------------- word counts


def _write_and_read_tab_counts(spark: SparkSession, counts: DataFrame, label: str,
                               template: str = "tab") -> str:
    path = new_work_dir(spark, label)
    sink_text_counts(counts, path, template=template)
    return path


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # Only LF ends a written line; a carriage return inside a word stays.
    return spark.read.option("lineSep", "\n").text(path)


def read_tab_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``word<TAB>count`` lines written by a count job."""
    lines = _read_lines(spark, path).withColumnRenamed("value", "line")
    return count_src.parse_count_lines(lines)


def read_tuple_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``('word', n)`` lines written by the exact count job."""
    m = r"(?s)^\('(.*)', (-?[0-9]+)\)$"
    lines = _read_lines(spark, path)
    return lines.select(
        F.regexp_extract("value", m, 1).alias("word"),
        F.regexp_extract("value", m, 2).cast("long").alias("count"),
    )


def word_count_exact(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Counts of single-space tokens, case kept, written as ('word', n) lines.

    Returns the counts read back from the written files.
    """
    counts = ops.word_count_exact(_lines(spark, data_dir))
    path = output_dir or new_work_dir(spark, "word-count-exact")
    sink_text_counts(counts, path, template="tuple")
    return read_tuple_counts(spark, path)


def word_count_normalized(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Counts of lower-cased whitespace-separated words, written as word<TAB>count."""
    counts = ops.word_count_normalized(_lines(spark, data_dir))
    path = output_dir or new_work_dir(spark, "word-count")
    sink_text_counts(counts, path, template="tab")
    return read_tab_counts(spark, path)


def word_count_filtered(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                        case_sensitive: bool = False, output_dir: str | None = None,
                        report=print) -> DataFrame:
    """The configurable count: strip, optional lower-casing, pattern removal, split.

    Fails when the pattern list does not exist.  Writes word<TAB>count lines
    and reports the input-words counter (total tokens emitted), which is the
    sum of the written counts.
    """
    patterns = pattern_list(read_table(spark, data_dir, "skip_patterns"), list_name)
    counts = ops.word_count_filtered(_lines(spark, data_dir), patterns, case_sensitive=case_sensitive)
    path = output_dir or new_work_dir(spark, "word-count-filtered")
    sink_text_counts(counts, path, template="tab")
    written = read_tab_counts(spark, path)
    if report is not None:
        total = written.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        report(f"INPUT_WORDS={total}")
    return written


def word_count_missing_patterns(spark: SparkSession, data_dir: str, list_name: str = "no such list") -> DataFrame:
    """The configurable count for callers that would rather go on without their pattern list.

    If the list does not exist, a warning names it and no pattern is removed;
    otherwise this is the filtered count.
    """
    patterns = pattern_list(read_table(spark, data_dir, "skip_patterns"), list_name, missing_ok=True)
    return ops.word_count_filtered(_lines(spark, data_dir), patterns)


def input_word_total(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_LIST,
                     case_sensitive: bool = False) -> DataFrame:
    """list_name and the number of tokens the filtered count emits."""
    patterns = pattern_list(read_table(spark, data_dir, "skip_patterns"), list_name)
    total = ops.input_word_total(_lines(spark, data_dir), patterns, case_sensitive=case_sensitive)
    return total.select(F.lit(list_name).alias("list_name"), "input_words")


def word_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """path, word, count: normalized counts per input file."""
    return ops.word_counts_by(_lines(spark, data_dir), "path")


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """path, rank, word, count, weight: the ``k`` words that set each file apart from the others."""
    files = _lines(spark, data_dir).select("path").distinct().count()
    return ops.keywords(word_counts_per_file(spark, data_dir), "path", files, k)


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """rank, word, count of the k most frequent normalized words."""
    return ops.top_words(ops.word_count_normalized(_lines(spark, data_dir)), k)


def case_variant_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with several spellings that differ only by case."""
    return ops.case_variant_words(_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token total and an estimate of distinct normalized words."""
    return ops.approx_distinct_words(_lines(spark, data_dir))


def word_pairs(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Set phrases and boilerplate: words that follow each other far more often than by chance."""
    return ops.set_phrases(persisted(ops.word_pairs(_lines(spark, data_dir)), "word-pairs"), top)


def distinct_words_by_folder(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Vocabulary size of every folder, from small stored summaries per file.

    Summaries are kept in ``summary_dir``.  A later call with the same folder reads the
    text of files without a summary only; the files are taken not to change.
    """
    store, lines = summary_dir or new_work_dir(spark, "file-summaries"), _lines(spark, data_dir)
    if folder_names(spark, store):
        lines = lines.join(spark.read.parquet(store).select("path"), "path", "left_anti")
    ops.file_summaries(lines).write.mode("append").parquet(store)
    return ops.vocabulary_by_folder(spark.read.parquet(store))


def pattern_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and distinct words left by each pattern list, and with none."""
    lists = all_pattern_lists(read_table(spark, data_dir, "skip_patterns"))
    return ops.pattern_removal_effect(_lines(spark, data_dir), lists)


def write_word_counts_text(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           single_file: bool = False) -> DataFrame:
    """Write normalized counts as word<TAB>count lines; return the lines read back."""
    counts = ops.word_count_normalized(_lines(spark, data_dir))
    path = output_dir or new_work_dir(spark, "word-count-text")
    sink_text_counts(counts, path, template="tab", single_file=single_file)
    return _read_lines(spark, path).withColumnRenamed("value", "line")


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized word count over the text of every document."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return ops.word_count_normalized(docs, "text")


def word_count_exact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact single-space count over documents cut into lines."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return ops.word_count_lines_of_text(docs, "text")


# ----------------------------------------------------------- partial counts


def parse_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, word, count of the well-formed word<TAB>count lines."""
    return _parsed_counts(spark, data_dir).select("line_id", "word", "count")


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per word over all shards; malformed lines ignored."""
    return count_src.sum_keyed_counts(_parsed_counts(spark, data_dir))


def upsert_word_totals(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Running totals from earlier counts, updated with counts of new text.

    Totals live in a versioned table; each batch is applied once (see
    ``vantage.streaming.totals``).
    """
    from vantage.streaming.totals import TotalsTable

    table = TotalsTable(spark, table_dir or new_work_dir(spark, "word-totals"))
    table.apply(0, merge_partial_counts(spark, data_dir))
    table.apply(1, ops.word_count_normalized(_lines(spark, data_dir)))
    # Re-applying an applied batch changes nothing.
    table.apply(1, ops.word_count_normalized(_lines(spark, data_dir)))
    return table.read()


# ------------------------------------------------------ expected-result SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the text jobs above return.  DuckDB's regex engine (RE2)
# takes the same whitespace class; its lower() differs from Java's and
# Python's on dotted capital I and final sigma, so the normalized statements
# map those two first.

_WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_LOWER = (
    "lower(regexp_replace(regexp_replace({x}, 'İ', 'i̇', 'g'), "
    "'(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
)

SPACE_TOKENS_SQL = """
SELECT line_id, (u.pos - 1)::INTEGER AS pos, u.token
FROM text_lines, LATERAL (SELECT unnest(string_split(line, ' ')) AS token,
                                 generate_subscripts(string_split(line, ' '), 1) AS pos) u
"""

WHITESPACE_TOKENS_SQL = f"""
WITH t AS (SELECT line_id, list_filter(regexp_split_to_array(line, '{_WS}+'), lambda x: x <> '') AS parts
           FROM text_lines)
SELECT line_id, (u.pos - 1)::INTEGER AS pos, u.token
FROM t, LATERAL (SELECT unnest(parts) AS token, generate_subscripts(parts, 1) AS pos) u
"""

EXACT_WORD_COUNTS_SQL = """
SELECT token AS word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS token FROM text_lines) GROUP BY token
"""

NORMALIZED_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array({_LOWER.format(x='line')}, '{_WS}+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""

WORD_COUNTS_PER_PATH_SQL = f"""
SELECT path, word, count(*) AS count
FROM (SELECT path, unnest(regexp_split_to_array({_LOWER.format(x='line')}, '{_WS}+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY path, word
"""

FILE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNTS_PER_PATH_SQL}),
     d AS (SELECT word, count(*) AS held FROM c GROUP BY word),
     f AS (SELECT count(DISTINCT path) AS files FROM text_lines),
     w AS (SELECT path, word, count, round(count * ln(files / held), 6) AS weight FROM c JOIN d USING (word), f)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY weight DESC, word)::INTEGER AS rank, word, count, weight
FROM w QUALIFY rank <= 10
"""

WORD_PAIRS_SQL = f"""
WITH w AS (SELECT list_filter(regexp_split_to_array({_LOWER.format(x='line')}, '{_WS}+'), lambda x: x <> '') AS w
           FROM text_lines),
     i AS (SELECT w, unnest(range(1, len(w))) AS i FROM w),
     p AS (SELECT w[i] AS first, w[i + 1] AS second, count(*) AS k FROM i GROUP BY 1, 2),
     s AS (SELECT *, sum(k) OVER (PARTITION BY first)::DOUBLE AS r, sum(k) OVER (PARTITION BY second)::DOUBLE AS c,
                  sum(k) OVER ()::DOUBLE AS n FROM p),
     t AS (SELECT first, second, k AS count, round(2 * list_sum(list_transform(
                    [[k, r * c / n], [r - k, r * (n - c) / n], [c - k, (n - r) * c / n],
                     [n - r - c + k, (n - r) * (n - c) / n]],
                    lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END)), 4) AS score
           FROM s WHERE k > r * c / n)
SELECT row_number() OVER (ORDER BY score DESC, first, second)::INTEGER AS rank, * FROM t QUALIFY rank <= 100
"""

TOP_100_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM ({NORMALIZED_WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 100
"""

NORMALIZED_TOKEN_TOTAL_SQL = f"""
SELECT count(*) AS tokens
FROM (SELECT unnest(regexp_split_to_array({_LOWER.format(x='line')}, '{_WS}+')) AS word FROM text_lines)
WHERE word <> ''
"""

NORMALIZED_LINES_SQL = f"""
SELECT line_id, {_LOWER.format(x=f"regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g')")} AS line
FROM text_lines
"""

CLEAN_PATTERNS_SQL = f"""
WITH c AS (SELECT list_name, line_no, regexp_replace(pattern, '^{_WS}+|{_WS}+$', '', 'g') AS pattern
           FROM skip_patterns),
     f AS (SELECT list_name, pattern, min(line_no) AS line_no FROM c WHERE pattern <> ''
           GROUP BY list_name, pattern)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY line_no))::INTEGER AS position, pattern
FROM f
"""

DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array({_LOWER.format(x='text')}, '{_WS}+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

DOCUMENT_LINE_EXACT_COUNTS_SQL = """
WITH l AS (SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n'))
                  AS line FROM documents)
SELECT token AS word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS token FROM l) GROUP BY token
"""

_PARSED_COUNTS = """
WITH p AS (SELECT line_id, shard,
                  CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) END AS word,
                  CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS rest
           FROM count_lines),
     q AS (SELECT line_id, shard, word,
                  CASE WHEN regexp_full_match(trim(rest), '[+-]?[0-9]+') THEN TRY_CAST(trim(rest) AS BIGINT) END AS count
           FROM p)
"""

WELL_FORMED_COUNT_LINES_SQL = _PARSED_COUNTS + """
SELECT line_id, word, count FROM q WHERE word IS NOT NULL AND count IS NOT NULL
"""

MERGED_PARTIAL_COUNTS_SQL = _PARSED_COUNTS + """
SELECT word, sum(count)::BIGINT AS count FROM q WHERE word IS NOT NULL AND count IS NOT NULL GROUP BY word
"""

UPSERTED_WORD_TOTALS_SQL = f"""
WITH old AS ({MERGED_PARTIAL_COUNTS_SQL}),
     new AS ({NORMALIZED_WORD_COUNTS_SQL})
SELECT word, sum(count)::BIGINT AS total FROM (SELECT * FROM old UNION ALL SELECT * FROM new) GROUP BY word
"""

WRITTEN_COUNT_LINES_SQL = f"""
SELECT word || chr(9) || CAST(count AS VARCHAR) AS line FROM ({NORMALIZED_WORD_COUNTS_SQL})
"""

CASE_VARIANTS_SQL = f"""
WITH s AS (SELECT tok, count(*) AS n
           FROM (SELECT unnest(regexp_split_to_array(line, '{_WS}+')) AS tok FROM text_lines)
           WHERE tok <> '' GROUP BY tok)
SELECT {_LOWER.format(x='tok')} AS folded, list_sort(list(tok)) AS spellings, sum(n)::BIGINT AS count
FROM s GROUP BY 1 HAVING count(*) >= 2
"""
