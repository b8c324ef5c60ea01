"""Labels, splits, readers, encoders, metrics and model invariants."""

import math
import os

import pytest
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import functions as F

from vantage.functions.labels import binary_label
from vantage.functions.splits import in_train, split_uniform
from vantage.operators import features, metrics, models
from vantage.plans import connections as conn
from vantage.schemas import connection_schema
from vantage.sources.text import scan_text_lines


def test_binary_label_rules(spark):
    df = spark.createDataFrame([("normal",), (" normal. ",), ("Normal",), ("anomaly",), (None,)], "a string")
    assert [r.l for r in df.select(binary_label("a").alias("l")).collect()] == [0.0, 0.0, 1.0, 1.0, 1.0]


def test_keyed_split_matches_python_md5_and_ignores_partitioning(spark):
    import hashlib

    keys = list(range(4000000000, 4000000400))
    df = spark.createDataFrame([(k,) for k in keys], "conn_id long")
    want = {k for k in keys if int(hashlib.md5(f"221:{k}".encode()).hexdigest()[:8], 16) / 2**32 < 0.7}
    for parts in (1, 7):
        got = {r.conn_id for r in df.repartition(parts).where(in_train(221, "conn_id")).collect()}
        assert got == want


def test_declared_schema_has_42_columns():
    s = connection_schema()
    assert len(s.fields) == 42 and s.fields[-1].name == "attack"
    assert sum(1 for f in s.fields if f.dataType.simpleString() == "double") == 15


def test_text_reader_keeps_lines_and_drops_cr_of_crlf(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t.txt")
    with open(path, "w", newline="") as f:
        f.write("a b\r\n\n  \nlast")
    got = [r.line for r in scan_text_lines(spark, [path]).collect()]
    assert got == ["a b", "", "  ", "last"]


def test_indexer_and_encoder_widths(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model = features.index_categories(train, ["v"])
    test = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "v string")
    idx = [r.v_idx for r in model.transform(test).collect()]
    assert idx == [1.0, 2.0, 3.0, 3.0]
    enc = features.one_hot_encoder(["v_idx"]).fit(model.transform(train))
    from pyspark.ml.functions import vector_to_array

    out = enc.transform(model.transform(test)).select(vector_to_array("v_idx_vec").alias("x")).collect()
    assert all(len(r.x) == 4 for r in out)


def test_assembler_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert features.assemble_features(["x"], skip_invalid=True).transform(df).count() == 1
    with pytest.raises(Exception):
        features.assemble_features(["x"]).transform(df).collect()


def test_unseen_label_is_an_error(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    model = features.index_label(train, "c")
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("z",)], "c string")).collect()


def test_accuracy_summary_published_runs(spark):
    # Published per-run accuracies (percent) of a depth-5 tree, seeds 221 to 230.
    train = [94.49, 94.71, 94.67, 94.61, 94.53, 94.59, 94.66, 94.39, 94.94, 94.59]
    test = [94.40, 94.40, 94.39, 94.37, 94.56, 94.68, 94.65, 94.63, 95.06, 94.61]
    runs = spark.createDataFrame(list(zip(train, test)), "train_accuracy double, test_accuracy double")
    s = {r.name: r for r in metrics.accuracy_summary(runs, ddof=1).collect()}
    assert abs(s["train"].average - 94.62) < 0.005 and abs(s["train"].stddev - 0.15) < 0.005
    assert abs(s["test"].average - 94.575) < 1e-9 and abs(s["test"].stddev - 0.209) < 0.0005
    assert s["test"].max == 95.06 and s["test"].min == 94.37
    one = spark.createDataFrame([(0.9, 0.8)], "train_accuracy double, test_accuracy double")
    assert metrics.accuracy_summary(one, ddof=1).where("name = 'test'").first().stddev is None
    assert metrics.accuracy_summary(one, ddof=0).where("name = 'test'").first().stddev == 0.0


def test_exact_auc_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 30)), float(rnd.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label double")
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    for buckets in (1, 4, 1024):
        got = metrics.area_under_roc(df, buckets=buckets).first()
        assert got.positives == len(pos) and got.negatives == len(neg)
        assert abs(got.auc - brute) < 1e-12
    approx = metrics.approx_area_under_roc(df, bins=10).first()
    assert abs(approx.auc - brute) < 0.05


def test_roc_curve_trapezoid_equals_auc(spark, sf01):
    curve = sorted((r.fpr, r.tpr) for r in conn.rule_roc_curve(spark, sf01).collect())
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(curve, curve[1:]))
    auc = conn.rule_area_under_roc(spark, sf01).first().auc
    assert abs(area - auc) < 1e-9
    assert curve[-1] == (1.0, 1.0)


def test_tree_node_walk_reproduces_predictions(spark, sf01):
    df, model = conn._tree_model(spark, sf01)
    nodes = {r.node_id: r for r in conn.tree_nodes(spark, sf01).collect()}
    leaves = sum(1 for n in nodes.values() if n.is_leaf)
    assert len(nodes) == 2 * leaves - 1
    assert max(n.depth for n in nodes.values()) <= 5
    scored = model.transform(df.limit(300)).collect()
    for row in scored:
        n = nodes[0]
        while not n.is_leaf:
            n = nodes[n.left_id] if row[n.feature] <= n.threshold else nodes[n.right_id]
        assert n.prediction == row.prediction


def test_logistic_probability_is_sigmoid_of_coefficients(spark, sf01):
    preds = {r.conn_id: r for r in conn.logistic_predictions(spark, sf01).limit(200).collect()}
    vecs = conn.feature_vectors_by_split(spark, sf01).where(F.col("conn_id").isin(list(preds))).collect()
    coef = {r.feature: (r.position, r.coefficient) for r in conn.logistic_coefficients(spark, sf01).collect()}
    w = [c for p, c in sorted(v for k, v in coef.items() if v[0] is not None)]
    b = coef["intercept"][1]
    for v in vecs:
        z = b + sum(x * wi for x, wi in zip(v.features, w))
        p = 1 / (1 + math.exp(-z))
        assert abs(p - preds[v.conn_id].probability) < 1e-6
        assert (preds[v.conn_id].prediction == 1.0) == (preds[v.conn_id].probability > 0.5)


def test_logistic_beats_majority(spark, sf01):
    scored = conn.logistic_predictions(spark, sf01).where("split = 'test'")
    acc = metrics.accuracy(scored).first().accuracy
    zero_share = scored.agg(F.avg((F.col("label") == 0.0).cast("double"))).first()[0]
    assert acc > max(zero_share, 1 - zero_share)


def test_category_unseen_in_train_gets_the_extra_index(spark, sf01):
    df = spark.read.parquet(f"{sf01}/connections.parquet")
    train = df.where(in_train(1, "conn_id") & (F.col("service") != 0))
    model = features.index_categories(train, ["service"])
    assert "0" not in features.indexer_labels(model)[0]
    k = len(features.indexer_labels(model)[0])
    assert model.transform(df.where(F.col("service") == 0).limit(3)).first().service_idx == float(k)
    assert isinstance(model, StringIndexerModel)


def test_select_and_cast_features(spark):
    df = spark.createDataFrame([("1.5", "x", 1, "normal")], "a string, b string, c long, attack string")
    numeric, cats = features.select_features(df, "attack", ["b"])
    assert numeric == ["a", "c"] and cats == ["b"]
    out = features.cast_numeric(df, ["a", "b"]).first()
    assert out.a == 1.5 and out.b is None
    with pytest.raises(Exception):
        features.cast_numeric(df, ["b"], strict=True).collect()


def test_numbers_in_one_vector_give_the_same_features(spark):
    rows = [(1.0, 0.5, 1), (None, 0.5, 1), (2.0, float("nan"), 2), (0.0, 3.0, None), (4.0, 0.0, 2)]
    df = spark.createDataFrame(rows, "a double, b double, code long")
    made = features.assemble_numbers(df, ["a", "b"])
    assert made.columns == ["code", "numbers"] and made.where("numbers IS NULL").count() == 2
    one, each = (features.feature_pipeline(numeric, ["code"]).fit(table).transform(table).select("features").collect()
                 for numeric, table in ((["numbers"], made), (["a", "b"], df)))
    assert one == each and len(one) == 3


def test_shared_features_score_like_features_fitted_on_the_training_rows(spark):
    rows = [(i, float(i % 7), None if i % 11 == 0 else i % 3, "b" if i % 5 else "a", float(i % 3 == 1)) for i in range(60)]
    rows += [(60, 1.0, 9, "a", 1.0), (61, 2.0, 1, "new", 0.0), (62, float("nan"), 1, "a", 1.0)]
    df = spark.createDataFrame(rows, "conn_id long, x double, code long, kind string, label double")
    train, estimator = F.col("conn_id") < 60, models.logistic(regParam=0.01)
    plain = features.feature_pipeline(["x"], ["code", "kind"], estimator).fit(df.where(train)).transform(df)
    shared = features.SharedFeatures(df, ["x"], ["code", "kind"])
    made = shared.assemble(df).persist()
    model = shared.fit(made.where(train), estimator)
    assert model.unseen == {"code": ["9"], "kind": ["new"]}
    got, want = ({r.conn_id: r.probability[1] for r in d.collect()} for d in (model.transform(made), plain))
    assert len(got) == 62 and got == pytest.approx(want, abs=1e-6)


def test_training_side_is_the_fraction_of_the_keyed_number(spark):
    df = spark.range(2000).withColumnRenamed("id", "conn_id")
    for fraction in (0.0, 0.25, 0.7, 1.0):
        assert df.where(in_train(5, "conn_id", fraction) != (split_uniform(5, "conn_id") < fraction)).count() == 0
