"""Tokenizer, normalization, pattern and count-line rules on small built rows."""

import os

import pytest
from pyspark.sql import functions as F

from vantage.operators import text as ops
from vantage.sources.counts import parse_count_lines
from vantage.sources.patterns import clean_pattern_rows


def lines(spark, *values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, line string")


def counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_exact_count_keeps_curly_quotes_and_case(spark):
    df = lines(spark, "‘Quiet Water Cold Water’")
    assert counts(ops.word_count_exact(df)) == {"‘Quiet": 1, "Water": 1, "Cold": 1, "Water’": 1}


def test_exact_count_keeps_empty_tokens(spark):
    df = lines(spark, "a  b ", "")
    assert counts(ops.word_count_exact(df)) == {"a": 1, "b": 1, "": 3}


def test_exact_count_does_not_split_tabs(spark):
    df = lines(spark, "Foo foo\tFOO")
    assert counts(ops.word_count_exact(df)) == {"Foo": 1, "foo\tFOO": 1}


def test_normalized_count_folds_case_and_splits_all_whitespace(spark):
    assert counts(ops.word_count_normalized(lines(spark, "Foo foo\tFOO"))) == {"foo": 3}
    assert counts(ops.word_count_normalized(lines(spark, "a b"))) == {"a": 1, "b": 1}
    assert counts(ops.word_count_normalized(lines(spark, "a  b ", ""))) == {"a": 1, "b": 1}


@pytest.mark.parametrize("ch", [chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
def test_each_python_whitespace_character_separates(spark, ch):
    assert ch.split() == [] and f"x{ch}y".split() == ["x", "y"]
    assert counts(ops.word_count_normalized(lines(spark, f"x{ch}y"))) == {"x": 1, "y": 1}


def test_non_whitespace_characters_do_not_separate(spark):
    # U+200B (zero width space) and U+180E are not whitespace to Python.
    text = "a​b c᠎d"
    assert counts(ops.word_count_normalized(lines(spark, text))) == {w: 1 for w in text.split()}


def test_lower_case_matches_python_on_dotted_i_and_final_sigma(spark):
    samples = ["İstanbul", "ΟΔΟΣ ΣΑΣ", "ΣΑΣ.", "ΑΣ", "Σ"]
    got = [r.line for r in ops.normalize_lines(lines(spark, *samples)).orderBy("line_id").collect()]
    assert got == [s.strip().lower() for s in samples]


def test_normalize_strips_python_whitespace_only(spark):
    samples = ["\t Quiet Water 　\r", "​X​", "   "]
    got = [r.line for r in ops.normalize_lines(lines(spark, *samples)).orderBy("line_id").collect()]
    assert got == [s.strip().lower() for s in samples]


def test_patterns_apply_in_order_and_fragments_join(spark):
    assert counts(ops.word_count_filtered(lines(spark, "re-use re use"), ["-"])) == {"reuse": 1, "re": 1, "use": 1}
    assert counts(ops.word_count_filtered(lines(spark, "abc"), ["bc", "ab"])) == {"a": 1}


def test_patterns_run_after_lower_casing(spark):
    df = lines(spark, "FOO bar")
    assert counts(ops.word_count_filtered(df, ["FOO"])) == {"foo": 1, "bar": 1}
    assert counts(ops.word_count_filtered(df, ["FOO"], case_sensitive=True)) == {"bar": 1}


def test_pattern_classes_are_unicode(spark):
    df = lines(spark, "kö_1 ünder")
    assert counts(ops.word_count_filtered(df, [r"\w+"])) == {}
    assert counts(ops.word_count_filtered(df, [r"\d"])) == {"kö_": 1, "ünder": 1}


def test_filtered_count_with_quote_pattern(spark):
    df = lines(spark, "‘Quiet Water Cold Water’")
    assert counts(ops.word_count_filtered(df, ["[‘’]"])) == {"quiet": 1, "water": 2, "cold": 1}
    assert ops.input_word_total(df, ["[‘’]"]).first().input_words == 4


def test_tokenize_space_round_trips(spark):
    samples = [" a  b ", "", "x\ty z"]
    toks = ops.tokenize_space(lines(spark, *samples)).collect()
    for i, s in enumerate(samples):
        mine = sorted((t.pos, t.token) for t in toks if t.line_id == i)
        assert " ".join(t for _, t in mine) == s


def test_tokenize_whitespace_positions(spark):
    toks = ops.tokenize_whitespace(lines(spark, "  a　b  c ", " \t ")).collect()
    assert sorted((t.line_id, t.pos, t.token) for t in toks) == [(0, 0, "a"), (0, 1, "b"), (0, 2, "c")]


def test_count_lines_parse_rules(spark):
    raw = ["a\t1", "a\tx", "a\t2", "b\t-1", "no tab", "c\t1.5", "c\t1_000", "c\t3e2", "c\t 7 ",
           "d\t+4", "e\t3\t4", "\t5", "f\t", "g\t99999999999999999999", "Word\t2"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(raw)], "line_id long, line string")
    parsed = {(r.word, r["count"]) for r in parse_count_lines(df).collect()}
    assert parsed == {("a", 1), ("a", 2), ("b", -1), ("c", 7), ("d", 4), ("", 5), ("Word", 2)}


def test_merge_is_independent_of_shard_grouping(spark):
    raw = [("s1", "a\t1"), ("s1", "b\t2"), ("s2", "a\t3"), ("s3", "A\t1"), ("s3", "bad")]
    df = spark.createDataFrame(raw, "shard string, line string")
    whole = parse_count_lines(df, keep=("shard",)).groupBy("word").agg(F.sum("count").alias("c"))
    partial = parse_count_lines(df, keep=("shard",)).groupBy("shard", "word").agg(F.sum("count").alias("c"))
    merged = partial.groupBy("word").agg(F.sum("c").alias("c"))
    assert sorted(whole.collect()) == sorted(merged.collect())
    assert {r.word: r.c for r in whole.collect()} == {"a": 4, "b": 2, "A": 1}


def test_pattern_rows_are_stripped_and_deduplicated(spark):
    raw = [("l", 1, " x "), ("l", 2, ""), ("l", 3, "x"), ("l", 4, "y"), ("m", 1, "x")]
    df = spark.createDataFrame(raw, "list_name string, line_no int, pattern string")
    got = sorted(tuple(r) for r in clean_pattern_rows(df).collect())
    assert got == [("l", 1, "x"), ("l", 2, "y"), ("m", 1, "x")]


def test_word_counts_sum_to_token_total(spark, sf01):
    df = spark.read.parquet(f"{sf01}/text_lines.parquet")
    total = ops.word_count_filtered(df, ["[.,]"]).agg(F.sum("count")).first()[0]
    assert total == ops.input_word_total(df, ["[.,]"]).first().input_words


def test_approx_distinct_words_within_five_percent(spark, sf01):
    df = spark.read.parquet(f"{sf01}/text_lines.parquet")
    est = ops.approx_distinct_words(df).first()
    exact = ops.word_count_normalized(df).count()
    assert abs(est.distinct_estimate - exact) <= 0.05 * exact


def test_case_variants_count_matches_normalized_count(spark, sf01):
    df = spark.read.parquet(f"{sf01}/text_lines.parquet")
    variants = {r.folded: r["count"] for r in ops.case_variant_words(df).collect()}
    norm = {r.word: r["count"] for r in ops.word_count_normalized(df).collect()}
    assert variants and all(norm[w] == c for w, c in variants.items())


def test_pattern_removal_effect_null_row_is_plain_count(spark, sf01):
    df = spark.read.parquet(f"{sf01}/text_lines.parquet")
    eff = {r.list_name: (r.tokens, r.distinct_words)
           for r in ops.pattern_removal_effect(df, {"never": ["qqqqzzzz"], "dots": ["[.]"]}).collect()}
    plain = ops.word_count_normalized(df)
    assert eff[None] == (plain.agg(F.sum("count")).first()[0], plain.count())
    assert eff["never"] == eff[None]


def test_keyed_count_files_merge(spark, tmp_dir):
    from vantage.sources.counts import scan_keyed_counts, sum_keyed_counts

    for name, body in (("p1.txt", "a\t1\na\tx\n"), ("p2.txt", "a\t2\nb\t-1\nno tab\n")):
        with open(os.path.join(tmp_dir, name), "w") as f:
            f.write(body)
    paths = [os.path.join(tmp_dir, n) for n in ("p1.txt", "p2.txt")]
    got = {r.word: r["count"] for r in sum_keyed_counts(scan_keyed_counts(spark, paths)).collect()}
    assert got == {"a": 3, "b": -1}
