"""Tuning, drift and alarm thresholds, and the experiments built on seeded trees."""

import os
import random
import warnings

import pytest
from pyspark.sql import functions as F

from vantage.plans import connections as conn
from vantage.plans import text


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def altered(spark, small, tmp_dir):
    """A folder whose ``connections`` has other labels on the test side of the tuning."""
    from vantage.functions.splits import split_uniform

    rows = spark.read.parquet(f"{small}/connections.parquet")
    rows.withColumn("attack", F.when(split_uniform(1, "conn_id") >= 0.7, "other").otherwise(F.col("attack"))
                    ).write.parquet(f"{tmp_dir}/connections.parquet")
    return tmp_dir


def test_top_splits_name_features_and_count_each_tree_once(spark, small):
    rows = conn.top_split_features(spark, small).collect()
    assert sum(r.trees for r in rows if r.depth == 0) == 10
    assert all(r.feature in conn.FEATURE_NAMES and 1 <= r.trees <= 10 and r.depth <= 1 for r in rows)


def test_elastic_net_experiment_reports_its_weights(spark, small):
    rows = conn.elastic_net_holdout_experiment(spark, small).collect()
    assert [r.seed for r in rows] == list(range(1, 11))
    assert all(r.nonzero_coefficients >= 0 and 0 <= r.test_accuracy <= 1 for r in rows)


def test_first_predictions_are_test_rows_of_the_first_run(spark, small):
    rows = conn.tree_first_predictions(spark, small).collect()
    scored = conn.tree_predictions(spark, small).where("split = 'test'").orderBy("conn_id").limit(5).collect()
    assert [tuple(r) for r in rows] == [(r.conn_id, r.label, r.prediction) for r in scored]


def test_count_goes_on_without_its_patterns_and_warns(spark, small):
    with pytest.warns(UserWarning, match="lost.txt"):
        got = text.word_count_missing_patterns(spark, small, "lost.txt")
    assert sorted(got.collect()) == sorted(text.word_count_normalized(spark, small).collect())
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        kept = text.word_count_missing_patterns(spark, small, text.DEFAULT_LIST)
    assert sorted(kept.collect()) == sorted(text.word_count_filtered(spark, small, report=None).collect())
