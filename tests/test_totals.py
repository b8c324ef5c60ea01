"""Exactly-once batch upserts and pattern-list lookups."""

import os

import pytest

from vantage.sources.patterns import all_pattern_lists, pattern_list
from vantage.streaming.totals import TotalsTable


def rows(df):
    return sorted((r.word, r.total) for r in df.collect())


def test_batches_apply_once_and_upsert(spark, tmp_dir):
    table = TotalsTable(spark, os.path.join(tmp_dir, "totals"))
    first = spark.createDataFrame([("a", 2), ("B", 1)], "word string, count long")
    second = spark.createDataFrame([("a", 3), ("b", 4)], "word string, count long")
    assert table.apply(0, first)
    assert table.apply(1, second)
    assert rows(table.read()) == [("B", 1), ("a", 5), ("b", 4)]
    assert not table.apply(1, second)
    assert rows(table.read()) == [("B", 1), ("a", 5), ("b", 4)]


def test_totals_do_not_depend_on_batch_order(spark, tmp_dir):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "word string, count long")
    b = spark.createDataFrame([("x", 5)], "word string, count long")
    one, two = TotalsTable(spark, f"{tmp_dir}/one"), TotalsTable(spark, f"{tmp_dir}/two")
    one.apply(0, a), one.apply(1, b)
    two.apply(0, b), two.apply(1, a)
    assert rows(one.read()) == rows(two.read()) == [("x", 6), ("y", 2)]


def test_missing_pattern_list_fails(spark):
    df = spark.createDataFrame([("punctuation", 1, "[.]")], "list_name string, line_no int, pattern string")
    assert pattern_list(df, "punctuation") == ["[.]"]
    with pytest.raises(KeyError):
        pattern_list(df, "no-such-list")
    assert pattern_list(df, "no-such-list", missing_ok=True) == []


def test_blank_pattern_list_is_empty_not_missing(spark):
    df = spark.createDataFrame([("blank", 1, "  ")], "list_name string, line_no int, pattern string")
    assert pattern_list(df, "blank") == []
    assert all_pattern_lists(df) == {"blank": []}


def test_late_batch_counts_and_half_written_batch_does_not(spark, tmp_dir):
    table = TotalsTable(spark, f"{tmp_dir}/late")
    one = spark.createDataFrame([("x", 1)], "word string, count long")
    two = spark.createDataFrame([("y", 2)], "word string, count long")
    assert table.apply(2, two)
    # As a crash leaves it: data files, but no mark that the write was completed.
    two.withColumnRenamed("count", "total").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_dir}/late/version=2/batch=1")
    assert table.apply(1, one)
    assert rows(table.read()) == [("x", 1), ("y", 2)]
