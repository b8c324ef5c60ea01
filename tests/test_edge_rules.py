"""Rules on input that real tables seldom hold: odd line ends, empty sides, large counts."""

import time

import pytest
from pyspark.sql import functions as F

from vantage.functions.text import split_lines, strip_whitespace
from vantage.operators import metrics
from vantage.operators.text import pattern_removal_effect
from vantage.plans.connections import duplicate_deliveries, label_distribution
from vantage.sources.counts import parse_count_lines
from vantage.sources.tables import _own_folder, folder_names


def test_only_the_last_line_ending_is_dropped(spark):
    df = spark.createDataFrame([("a\n\n",), ("\n\n\n",), ("a\r\n",)], "t string")
    assert [r.n for r in df.select(F.size(split_lines("t")).alias("n")).collect()] == [2, 3, 1]


def test_count_followed_by_carriage_return_is_malformed(spark):
    df = spark.createDataFrame([("a\t5\r",), ("b\t 6 ",)], "line string")
    assert [tuple(r) for r in parse_count_lines(df).collect()] == [("b", 6)]


def test_strip_is_linear_in_inner_spaces(spark):
    text = "　 a" + " " * 80_000 + "b\x85\t"
    df = spark.createDataFrame([(text,)], "t string")
    df.select(strip_whitespace("t")).collect()
    start = time.time()
    assert df.select(strip_whitespace("t").alias("t")).first().t == "a" + " " * 80_000 + "b"
    assert time.time() - start < 2


def test_list_that_removes_everything_keeps_its_row(spark):
    df = spark.createDataFrame([("x y",)], "line string")
    got = {r.list_name: (r.tokens, r.distinct_words)
           for r in pattern_removal_effect(df, {"all": [r"\w"], "none": []}).collect()}
    assert got == {None: (2, 2), "all": (0, 0), "none": (2, 2)}


def test_binned_area_beyond_64_bits_and_with_one_class(spark):
    big = spark.createDataFrame([(1.0, 5 * 10**9, 0), (0.0, 0, 5 * 10**9)], "bin double, pos long, neg long")
    assert metrics.binned_area(big).first().auc == 1.0
    one = spark.createDataFrame([(1.0, 5, 0)], "bin double, pos long, neg long")
    assert metrics.binned_area(one).first().auc is None


def test_rule_runs_with_an_empty_side(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0)], "conn_id long, label double, prediction double")
    row = metrics.holdout_runs_for_rule(df, [1]).first()
    assert sorted([row.train_accuracy is None, row.test_accuracy is None]) == [False, True]


def test_label_counts_do_not_deal_out_rows(spark, sf01):
    plan = label_distribution(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan


def test_scratch_folder_choice():
    assert _own_folder("local[4]", "file:///")
    assert _own_folder("yarn", "hdfs://nn:8020/").startswith("hdfs://nn:8020/tmp/")
    with pytest.raises(ValueError):
        _own_folder("spark://host:7077", "file:///")


def test_missing_folder_has_no_names_and_bad_storage_is_an_error(spark, tmp_dir):
    assert folder_names(spark, f"{tmp_dir}/none") == []
    with pytest.raises(Exception):
        folder_names(spark, "nosuchscheme://x/y")


def test_duplicate_deliveries_count_nulls_as_equal(spark):
    rows = [(1.0, None, "s1/a.csv")] * 3 + [(2.0, "x", "s1/a.csv"), (float("nan"), "x", "s2/b.csv"),
                                             (float("nan"), "x", "s2/b.csv"), (1.0, "x", "s3")]
    df = spark.createDataFrame(rows, "a double, b string, source_file string")
    assert sorted(tuple(r) for r in duplicate_deliveries(df).collect()) == [
        ("s1", 1, 2), ("s2", 1, 1), ("s3", 0, 0)]
