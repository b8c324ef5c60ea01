"""Jobs over the ``connections`` table (network-connection records).

Each function takes ``(spark, data_dir)``, reads ``connections`` (and
``code_book`` where needed) from that folder and returns a DataFrame.  Rows
are never deduplicated: a record delivered twice counts twice, and copies
share ``conn_id`` so they always fall on the same side of a keyed split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.labels import RULE_A, RULE_B, binary_label, rule_prediction
from vantage.functions.splits import in_train, split_side
from vantage.operators import explain, features, metrics, models, profile, splits
from vantage.operators.experiments import run_holdout, runs_frame
from vantage.schemas import (
    CATEGORY_CODES,
    CONNECTION_COLUMNS,
    DOUBLE_FEATURES,
    FEATURE_NAMES,
    NUMERIC_FEATURES,
)
from vantage.sources.sinks import read_csv_report, sink_csv
from vantage.sources.tables import new_work_dir, read_table

RULE_SEEDS = list(range(221, 231))


def _connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connections")


def _scored_by_rule(spark: SparkSession, data_dir: str, rule=RULE_A) -> DataFrame:
    """conn_id, label and the threshold-rule prediction for every row."""
    return _connections(spark, data_dir).select(
        "conn_id", binary_label("attack").alias("label"), rule_prediction(rule).alias("prediction")
    )


# ------------------------------------------------------------ labels, profiles


def binarize_attack_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """conn_id, attack and its binary label (0.0 only for the normal spellings)."""
    return _connections(spark, data_dir).select("conn_id", "attack", binary_label("attack").alias("label"))


def connection_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records are loaded, repeated deliveries and bad rows included?"""
    return profile.row_count(_connections(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per binary label."""
    df = _connections(spark, data_dir).select(binary_label("attack").alias("label"))
    return profile.label_distribution(df)


def class_distribution(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Counts per original class name and binary label, first ``limit`` by class."""
    df = _connections(spark, data_dir).select("attack", binary_label("attack").alias("label"))
    return profile.class_distribution(df, "attack", "label", limit)


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of the 42 record columns, in one scan."""
    df = _connections(spark, data_dir)
    return profile.null_profile(df, CONNECTION_COLUMNS)


def quarantine_invalid_connections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside rows a feature assembly must skip, with their bad columns.

    Writes two tables under ``out_dir``: ``quarantine`` (invalid rows with the
    names of their NULL/NaN numeric columns) and ``valid`` (the rows kept for
    fitting).  Returns the quarantine table as written.
    """
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    df = _connections(spark, data_dir)
    bad = profile.quarantine(df, NUMERIC_FEATURES, keep=("conn_id", "source_file"))
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    df.where(profile.valid_row(df, NUMERIC_FEATURES)).write.mode("errorifexists").parquet(f"{out_dir}/valid")
    return spark.read.parquet(f"{out_dir}/quarantine")


def label_share_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination host: rows, anomalies and their share."""
    df = _connections(spark, data_dir).select("dst_host", binary_label("attack").alias("label"))
    return profile.group_label_share(df, "dst_host")


def accuracy_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule accuracy per service code, with the code-book name.

    The per-service aggregate (one row per code) is formed before the join,
    so the code book meets a table as small as itself.
    """
    df = _connections(spark, data_dir).select(
        "service", binary_label("attack").alias("label"), rule_prediction(RULE_A).alias("prediction")
    )
    per = df.groupBy("service").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1.0).alias("anomalies"),
        F.avg(metrics.correct()).alias("accuracy"),
    )
    names = (
        read_table(spark, data_dir, "code_book")
        .where(F.col("kind") == "service")
        .select(F.col("code").alias("service"), "name")
        .dropDuplicates(["service"])
    )
    return per.join(names, "service", "left").select("service", "name", "rows", "anomalies", "accuracy")


def accuracy_by_capture_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule accuracy per capture day, to see whether detection drifts over time.

    One row per calendar day of ``captured_at``: rows, anomalies (label 1.0)
    and the threshold rule's accuracy.  Aggregated map-side per day, so the
    shuffle carries one partial row per task and day.
    """
    df = _connections(spark, data_dir).select(
        F.to_date("captured_at").alias("day"), binary_label("attack").alias("label"),
        rule_prediction(RULE_A).alias("prediction"),
    )
    return df.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1.0).alias("anomalies"),
        F.avg(metrics.correct()).alias("accuracy"),
    )


# ------------------------------------------------------------------- splits


def keyed_train_test_split(spark: SparkSession, data_dir: str, seed: int = 221) -> DataFrame:
    """conn_id and its side for one seed."""
    return _connections(spark, data_dir).select("conn_id", split_side(seed, "conn_id").alias("split"))


def repeated_split_sizes(spark: SparkSession, data_dir: str, num_runs: int = 10, base_seed: int = 221) -> DataFrame:
    """Train and test sizes for consecutive seeds, all from one scan."""
    return splits.repeated_split_sizes(_connections(spark, data_dir), num_runs, base_seed)


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares per seed and side."""
    df = _connections(spark, data_dir).select("conn_id", binary_label("attack").alias("label"))
    return splits.class_balance(splits.split_label_counts(df, RULE_SEEDS))


def majority_baseline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the training side's majority label."""
    df = _connections(spark, data_dir).select("conn_id", binary_label("attack").alias("label"))
    return metrics.majority_baseline(df, RULE_SEEDS)


# ------------------------------------------------------------- rule metrics


def rule_holdout_runs(spark: SparkSession, data_dir: str, rule=RULE_A) -> DataFrame:
    """The run table of the fixed threshold rule over seeds 221..230."""
    return metrics.holdout_runs_for_rule(_scored_by_rule(spark, data_dir, rule), RULE_SEEDS)


def service_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the threshold rule per service code, NULL included.

    Services with many ``false_positives`` cause the most false alarms.
    """
    label, prediction = F.col("label") == 1.0, F.col("prediction") == 1.0
    return _connections(spark, data_dir).select(
        "service", binary_label("attack").alias("label"), rule_prediction(RULE_A).alias("prediction"),
    ).groupBy("service").agg(
        F.count_if(label & prediction).alias("true_positives"),
        F.count_if(~label & prediction).alias("false_positives"),
        F.count_if(~label & ~prediction).alias("true_negatives"),
        F.count_if(label & ~prediction).alias("false_negatives"))


SERVICE_CONFUSION_SQL = """
    WITH scored AS (
        SELECT service,
               coalesce(trim(attack, ' ') IN ('normal', 'normal.'), false) AS normal,
               coalesce(serror_rate >= 0.5 AND NOT isnan(serror_rate), false)
                 OR coalesce(rerror_rate >= 0.5 AND NOT isnan(rerror_rate), false)
                 OR coalesce(num_failed_logins >= 1, false) AS alarm
        FROM connections)
    SELECT service, count(*) FILTER (NOT normal AND alarm), count(*) FILTER (normal AND alarm),
           count(*) FILTER (normal AND NOT alarm), count(*) FILTER (NOT normal AND NOT alarm)
    FROM scored GROUP BY service
"""


def duplicate_deliveries(table: DataFrame) -> DataFrame:
    """Records that an ingested table holds more than once, counted per sensor.

    Rows are deliveries of one record when all columns agree, NULL with NULL
    and NaN with NaN.  The sensor is ``source_file`` up to its first slash;
    sensors without repeats have zeros.
    """
    same = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("deliveries"))
    return same.groupBy(F.substring_index("source_file", "/", 1).alias("sensor")).agg(
        F.count_if(F.col("deliveries") > 1).alias("repeated_records"),
        F.sum(F.col("deliveries") - 1).alias("extra_deliveries"))


def rule_accuracy_summary(spark: SparkSession, data_dir: str, ddof: int = 0) -> DataFrame:
    """max, min, average and stddev of train and test accuracy over the rule runs."""
    return metrics.accuracy_summary(rule_holdout_runs(spark, data_dir), ddof)


def compare_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rules side by side: test-accuracy mean, sample sd, min and max."""
    scored = _connections(spark, data_dir).select(
        "conn_id", binary_label("attack").alias("label"),
        rule_prediction(RULE_A).alias("pred_a"), rule_prediction(RULE_B).alias("pred_b"),
    )
    runs = {
        "rule_a": metrics.holdout_runs_for_rule(scored, RULE_SEEDS, prediction="pred_a"),
        "rule_b": metrics.holdout_runs_for_rule(scored, RULE_SEEDS, prediction="pred_b"),
    }
    return metrics.compare_models(runs, ddof=1)


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train minus test accuracy per rule run, plus the mean gap."""
    return metrics.generalization_gap(rule_holdout_runs(spark, data_dir))


def _rule_split_221(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_by_rule(spark, data_dir).withColumn("split", split_side(221, "conn_id"))


def rule_accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows, accuracy and error of the rule on each side of the seed-221 split."""
    return metrics.accuracy(_rule_split_221(spark, data_dir), by=["split"])


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, prediction) counts per side of the seed-221 split."""
    return metrics.confusion_counts(_rule_split_221(spark, data_dir), by=["split"])


def preview_predictions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` test rows by conn_id with label and rule prediction."""
    test = _scored_by_rule(spark, data_dir).where(~in_train(221, "conn_id"))
    return metrics.preview_predictions(test, "conn_id", n)


def _rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    def term(c):
        return F.when(F.col(c).isNull() | F.isnan(c), 0.0).otherwise(F.col(c))

    return _connections(spark, data_dir).select(
        binary_label("attack").alias("label"),
        (term("serror_rate") + term("rerror_rate")).alias("score"),
    )


def rule_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC of serror_rate + rerror_rate against the binary label."""
    return metrics.roc_curve(_rule_scores(spark, data_dir))


def rule_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of serror_rate + rerror_rate."""
    return metrics.area_under_roc(_rule_scores(spark, data_dir))


def approx_area_under_roc(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """AUC of src_bytes (NULL as 0) from quantile bins."""
    scored = _connections(spark, data_dir).select(
        binary_label("attack").alias("label"),
        F.coalesce(F.col("src_bytes"), F.lit(0)).cast("double").alias("score"),
    )
    return metrics.approx_area_under_roc(scored, bins=bins)


# ------------------------------------------------------------------ encoding


def index_attack_label(spark: SparkSession, data_dir: str, seed: int = 221) -> DataFrame:
    """Class-name index fitted on the training side: attack, count, index."""
    train = _connections(spark, data_dir).where(in_train(seed, "conn_id") & F.col("attack").isNotNull())
    model = features.index_label(train, "attack")
    labels = model.labels
    counts = train.groupBy("attack").agg(F.count(F.lit(1)).alias("count"))
    idx = spark.createDataFrame([(v, float(i)) for i, v in enumerate(labels)], "attack string, index double")
    return counts.join(idx, "attack").select("attack", "count", "index")


def _fit_code_indexer(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, StringIndexerModel]:
    df = _connections(spark, data_dir).select("conn_id", *CATEGORY_CODES)
    model = features.index_categories(df.where(in_train(seed, "conn_id")), CATEGORY_CODES)
    return df, model


def index_categories(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Per code column and value: train count, fitted index and block width."""
    df, model = _fit_code_indexer(spark, data_dir, seed)
    fitted = features.index_table(spark, model, CATEGORY_CODES)
    widths = spark.createDataFrame(
        [(c, len(ls) + 1) for c, ls in zip(CATEGORY_CODES, features.indexer_labels(model))],
        "column string, width long",
    )
    long = features.stack_columns(
        df.withColumn("is_train", in_train(seed, "conn_id")), CATEGORY_CODES, keep=["is_train"]
    )
    counts = long.groupBy("column", "value").agg(F.count_if("is_train").alias("train_count"))
    return (
        counts.join(fitted.drop("width"), ["column", "value"], "left")
        .join(widths, "column")
        .select("column", "value", "train_count",
                F.coalesce("index", (F.col("width") - 1).cast("double")).alias("index"), "width")
    )


def one_hot_encode(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Per row and code column: the hot position in a block of width k + 1."""
    df, model = _fit_code_indexer(spark, data_dir, seed)
    widths = {c: len(ls) + 1 for c, ls in zip(CATEGORY_CODES, features.indexer_labels(model))}
    encoded = model.transform(df)
    blocks = [
        F.struct(F.lit(c).alias("column"), F.col(c + "_idx").cast("long").alias("hot"),
                 F.lit(widths[c]).cast("long").alias("width"))
        for c in CATEGORY_CODES
    ]
    return encoded.select("conn_id", F.explode(F.array(*blocks)).alias("b")).select(
        "conn_id", "b.column", "b.hot", "b.width"
    )


# ------------------------------------------------------------------- models

REGRESSION_SEED = 1
TREE_SEED = 221


def regression_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """conn_id, capture time, the 41 features, attack and the binary label."""
    return _connections(spark, data_dir).select(
        "conn_id", "captured_at", *FEATURE_NAMES, "attack", binary_label("attack").alias("label")
    )


def fit_regression_pipeline(train: DataFrame, estimator=None, numeric=NUMERIC_FEATURES):
    """Indexers, one-hot blocks, assembler (skipping invalid rows) and the model."""
    est = estimator if estimator is not None else models.logistic()
    return features.feature_pipeline(numeric, CATEGORY_CODES, est).fit(train)


def assemble_regression_numbers(df: DataFrame) -> DataFrame:
    """The numeric features as one vector, which does not depend on the split."""
    return features.assemble_numbers(df, NUMERIC_FEATURES)


def feature_vectors_by_split(spark: SparkSession, data_dir: str, seed: int = REGRESSION_SEED) -> DataFrame:
    """Dense regression feature vectors, fitted on train and applied to both sides."""
    from pyspark.ml.functions import vector_to_array

    df = regression_input(spark, data_dir)
    stages = features.one_hot_feature_stages(NUMERIC_FEATURES, CATEGORY_CODES)
    model = Pipeline(stages=stages).fit(df.where(in_train(seed, "conn_id")))
    out = model.transform(df.withColumn("split", split_side(seed, "conn_id")))
    return out.select("conn_id", "split", vector_to_array("features").alias("features"))


def _logistic_model(spark: SparkSession, data_dir: str, seed: int = REGRESSION_SEED):
    df = regression_input(spark, data_dir)
    return df, fit_regression_pipeline(df.where(in_train(seed, "conn_id")))


def logistic_predictions(spark: SparkSession, data_dir: str, seed: int = REGRESSION_SEED) -> DataFrame:
    """Unpenalized binomial model fitted on train, scoring both sides."""
    df, model = _logistic_model(spark, data_dir, seed)
    scored = models.predict(model, df.withColumn("split", split_side(seed, "conn_id")))
    return scored.select("conn_id", "split", "label", "prediction", "probability")


def logistic_coefficients(spark: SparkSession, data_dir: str, seed: int = REGRESSION_SEED) -> DataFrame:
    """Weights of the fitted binomial model by slot name, plus the intercept."""
    _, model = _logistic_model(spark, data_dir, seed)
    lr = features.find_stage(model, LogisticRegressionModel)
    idx = features.find_stage(model, StringIndexerModel)
    names = features.slot_names(NUMERIC_FEATURES, CATEGORY_CODES, idx)
    return explain.logistic_coefficients(lr, names)


def _tree_input(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _connections(spark, data_dir).select("conn_id", *FEATURE_NAMES, "attack")
    return df.where(F.col("attack").isNotNull() & profile.valid_row(df, FEATURE_NAMES))


def tree_pipeline(assembled: bool = False, **tree_params) -> Pipeline:
    """Raw class names indexed by training frequency, 41 features, a gini tree.

    With ``assembled``, the input already carries the ``features`` vector
    (see ``assemble_tree_features``) and only the label index is fitted.
    """
    stages = [
        features.StringIndexer(inputCol="attack", outputCol="label", stringOrderType="frequencyDesc",
                               handleInvalid="keep"),
    ]
    if not assembled:
        stages.append(features.assemble_features(FEATURE_NAMES))
    stages.append(models.decision_tree(**tree_params))
    return Pipeline(stages=stages)


def assemble_tree_features(df: DataFrame) -> DataFrame:
    """The 41-feature vector, which does not depend on the split; NULL becomes NaN.

    Rows with NULL or NaN features are excluded from fitting and scoring by
    the experiment runner, so the NaN slots are never used.
    """
    asm = features.VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="features", handleInvalid="keep")
    return asm.transform(df)


def only_tree_features(df: DataFrame) -> DataFrame:
    """The 41-feature vector in place of its columns, so that no value is kept twice."""
    return assemble_tree_features(df).drop(*FEATURE_NAMES)


def _tree_model(spark: SparkSession, data_dir: str, seed: int = TREE_SEED):
    df = _tree_input(spark, data_dir)
    return df, tree_pipeline().fit(df.where(in_train(seed, "conn_id")))


def tree_predictions(spark: SparkSession, data_dir: str, seed: int = TREE_SEED) -> DataFrame:
    """Depth-5 tree fitted on train; class index, prediction and leaf probability."""
    df, model = _tree_model(spark, data_dir, seed)
    scored = models.predicted_class_probability(model, df.withColumn("split", split_side(seed, "conn_id")))
    return scored.select("conn_id", "split", "label", "prediction", "probability")


def tree_first_predictions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """conn_id, label and prediction of the first ``n`` test rows of the tree experiment's first run."""
    df, model = _tree_model(spark, data_dir)
    test = model.transform(df.where(~in_train(TREE_SEED, "conn_id")))
    return metrics.preview_predictions(test, "conn_id", n)


def tree_nodes(spark: SparkSession, data_dir: str, seed: int = TREE_SEED) -> DataFrame:
    """The fitted tree as a node table with feature and class names."""
    _, model = _tree_model(spark, data_dir, seed)
    labels = model.stages[0].labels
    return explain.tree_nodes(model.stages[-1], FEATURE_NAMES, labels)


def tree_debug_text(spark: SparkSession, data_dir: str, seed: int = TREE_SEED) -> DataFrame:
    """The first run's tree as indented if/else text, one row per line."""
    _, model = _tree_model(spark, data_dir, seed)
    return explain.tree_debug_lines(model.stages[-1], FEATURE_NAMES)


# -------------------------------------------------------------- experiments


def tree_runs(df: DataFrame, num_runs: int = 10, base_seed: int = 221, parallelism: int = 1,
              keep_models: bool = False):
    """Ten seeded hold-out runs of the depth-5 tree on raw class names.

    Rows with NULL attack or a NULL/NaN feature are left out of fitting and
    scoring but counted in the split sizes.
    """
    usable = F.col("attack").isNotNull() & profile.valid_row(df, FEATURE_NAMES)
    return run_holdout(df, lambda train: tree_pipeline(assembled=True).fit(train), num_runs=num_runs,
                       base_seed=base_seed, usable=usable, parallelism=parallelism,
                       keep_models=keep_models, prepare=only_tree_features)


def tree_accuracy_summary(spark: SparkSession, data_dir: str, num_runs: int = 10,
                          base_seed: int = 221, ddof: int = 0) -> DataFrame:
    """How accurate is a depth-5 tree across seeded 70/30 splits?

    Two rows, ``train`` and ``test``: max, min, average and stddev of the
    per-run accuracies of ``num_runs`` seeded trees.
    """
    df = _connections(spark, data_dir).select("conn_id", *FEATURE_NAMES, "attack")
    runs = runs_frame(spark, tree_runs(df, num_runs=num_runs, base_seed=base_seed))
    return metrics.accuracy_summary(runs, ddof)


def top_split_features(spark: SparkSession, data_dir: str, max_depth: int = 1) -> DataFrame:
    """How many of the ten seeded trees split on each feature at each top depth."""
    df = _connections(spark, data_dir).select("conn_id", *FEATURE_NAMES, "attack")
    results = tree_runs(df, keep_models=True)
    frames = []
    for r in results:
        nodes = explain.tree_nodes(r.model.stages[-1], FEATURE_NAMES)
        frames.append(nodes.where(~F.col("is_leaf") & (F.col("depth") <= max_depth))
                      .select(F.lit(r.seed).alias("seed"), "feature", "depth"))
    allnodes = frames[0]
    for f in frames[1:]:
        allnodes = allnodes.unionByName(f)
    return allnodes.groupBy("feature", "depth").agg(F.countDistinct("seed").alias("trees"))


def tree_holdout_categorical(spark: SparkSession, data_dir: str, num_runs: int = 10,
                             base_seed: int = 221) -> DataFrame:
    """The tree experiment with protocol, service and flag as unordered categories.

    Codes are indexed on the training side (unseen codes get their own
    index); the bin count is raised to the largest category count.
    """
    df = _connections(spark, data_dir).select("conn_id", *FEATURE_NAMES, "attack")
    usable = F.col("attack").isNotNull() & profile.valid_row(df, FEATURE_NAMES)
    idx_cols = [c + "_idx" for c in CATEGORY_CODES]

    def fit(train):
        indexer = features.index_categories(train, CATEGORY_CODES)
        widest = max(len(ls) + 1 for ls in features.indexer_labels(indexer))
        label = features.StringIndexer(inputCol="attack", outputCol="label",
                                       stringOrderType="frequencyDesc", handleInvalid="keep")
        rest = Pipeline(stages=[
            label, features.assemble_features([features.NUMBERS, *idx_cols]),
            models.decision_tree(maxBins=max(32, widest)),
        ])
        return Pipeline(stages=[indexer, rest.fit(indexer.transform(train))]).fit(train)

    results = run_holdout(df, fit, num_runs=num_runs, base_seed=base_seed, usable=usable,
                          prepare=assemble_regression_numbers)
    return runs_frame(spark, results)


def regression_runs(df: DataFrame, estimator_factory, num_runs: int = 10, base_seed: int = 1,
                    parallelism: int = 1, extra=None):
    """Seeded runs of a one-hot regression; rows with invalid numbers are neither fitted nor scored."""
    shared = features.SharedFeatures(df, NUMERIC_FEATURES, CATEGORY_CODES)
    return run_holdout(df.select("conn_id", *FEATURE_NAMES, "label"),
                       lambda train: shared.fit(train, estimator_factory()),
                       num_runs=num_runs, base_seed=base_seed, parallelism=parallelism, extra=extra,
                       prepare=shared.assemble)


def elastic_net_holdout_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out experiment with regularization 0.3, mixing 0.8 and 10 iterations."""
    df = regression_input(spark, data_dir)

    def nonzero(model):
        return {"nonzero_coefficients": explain.nonzero_count(model.classifier)}

    results = regression_runs(df, models.logistic_elastic_net, extra=nonzero)
    return runs_frame(spark, results, with_time=True,
                      extra_fields=[("nonzero_coefficients", "long")])


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree and logistic regression on the same splits: test accuracy per seed.

    Both models see the same rows: those with every feature present and not
    NaN.  The tree learns the binary label.
    """
    df = _connections(spark, data_dir).select("conn_id", *FEATURE_NAMES, binary_label("attack").alias("label"))
    usable = profile.valid_row(df, FEATURE_NAMES)

    def fit_tree(train):
        return models.decision_tree().fit(train)

    tree = run_holdout(df, fit_tree, base_seed=221, usable=usable, prepare=only_tree_features)
    logit = run_holdout(df, lambda t: fit_regression_pipeline(t, numeric=[features.NUMBERS]), base_seed=221,
                        usable=usable, prepare=assemble_regression_numbers)
    test_rows = {r.seed: r.test_count for r in splits.repeated_split_sizes(df.where(usable), 10, 221).collect()}
    rows = [
        (t.seed, test_rows[t.seed], t.test_accuracy, lg.test_accuracy,
         None if t.test_accuracy is None or lg.test_accuracy is None else t.test_accuracy - lg.test_accuracy)
        for t, lg in zip(tree, logit)
    ]
    return spark.createDataFrame(
        rows, "seed long, test_rows long, tree_test_accuracy double, "
              "logistic_test_accuracy double, difference double"
    )


# ------------------------------------------------------------------ reports


def attack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct attack value (NULL included) with its row count."""
    return _connections(spark, data_dir).groupBy("attack").agg(F.count(F.lit(1)).alias("n"))


def write_csv_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the attack report with every save mode and read the folder back.

    Order: fail-if-exists into a new folder, overwrite, append; a second
    fail-if-exists write must be refused and leave the folder unchanged.
    """
    path = out_dir or new_work_dir(spark, "attack-report")
    report = attack_report(spark, data_dir).persist()
    sink_csv(report, path, "errorifexists")
    sink_csv(report, path, "overwrite")
    sink_csv(report, path, "append")
    try:
        sink_csv(report, path, "errorifexists")
    except Exception as err:
        if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError("fail-if-exists write was not refused")
    report.unpersist()
    return read_csv_report(spark, path, "attack string, n long")


# ------------------------------------------------------ expected-result SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the rule, split and profile jobs above return.  Tests run
# both and compare.

_LABEL_SQL = "CASE WHEN trim(attack) IN ('normal', 'normal.') THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END"
_U_SQL = "(('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':' || CAST(conn_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
_MEETS_SQL = "coalesce({c} >= {t} AND NOT isnan({c}::DOUBLE), false)"
_RULE_A_SQL = ("CASE WHEN " + " OR ".join(_MEETS_SQL.format(c=c, t=t) for c, t in RULE_A)
               + " THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END")
_RULE_B_SQL = ("CASE WHEN " + " OR ".join(_MEETS_SQL.format(c=c, t=t) for c, t in RULE_B)
               + " THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END")

BINARY_LABEL_SQL = f"SELECT conn_id, attack, {_LABEL_SQL} AS label FROM connections"

LABEL_COUNTS_SQL = f"SELECT {_LABEL_SQL} AS label, count(*) AS count FROM connections GROUP BY 1"

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM connections"

CLASS_LABEL_COUNTS_SQL = f"""
SELECT attack AS class_label, {_LABEL_SQL} AS label, count(*) AS count
FROM connections GROUP BY 1, 2 ORDER BY class_label NULLS FIRST LIMIT 100
"""

NULL_NAN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c})) AS nans" if c in (
        "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
        "diff_srv_rate", "srv_diff_host_rate", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
        "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
        "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate")
       else "0::BIGINT AS nans")
    + " FROM connections"
    for c in CONNECTION_COLUMNS
)

HOST_ANOMALY_SHARE_SQL = f"""
SELECT dst_host, count(*) AS rows, count(*) FILTER (WHERE {_LABEL_SQL} = 1.0) AS anomalies,
       (count(*) FILTER (WHERE {_LABEL_SQL} = 1.0)) / count(*) AS share
FROM connections GROUP BY dst_host
"""

SERVICE_RULE_ACCURACY_SQL = f"""
WITH s AS (SELECT service, {_LABEL_SQL} AS label, {_RULE_A_SQL} AS prediction FROM connections),
     names AS (SELECT code, min(name) AS name FROM code_book WHERE kind = 'service' GROUP BY code)
SELECT s.service, names.name, count(*) AS rows, count(*) FILTER (WHERE label = 1.0) AS anomalies,
       avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s LEFT JOIN names ON s.service = names.code GROUP BY s.service, names.name
"""

KEYED_SPLIT_SQL = f"""
SELECT conn_id, CASE WHEN {_U_SQL.format(seed=221)} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM connections
"""

_SEEDED = f"""
WITH seeds AS (SELECT range AS seed FROM range(221, 231)),
     r AS (SELECT seed, seed - 220 AS run, {_LABEL_SQL} AS label, {{pred}} AS prediction,
                  {_U_SQL.format(seed='seed')} < 0.7 AS is_train
           FROM connections CROSS JOIN seeds)
"""

SPLIT_SIZES_SQL = _SEEDED.format(pred="0.0") + """
SELECT run::BIGINT AS run, seed::BIGINT AS seed, count(*) FILTER (WHERE is_train) AS train_count,
       count(*) FILTER (WHERE NOT is_train) AS test_count
FROM r GROUP BY run, seed
"""

SPLIT_CLASS_BALANCE_SQL = _SEEDED.format(pred="0.0") + """
SELECT seed::BIGINT AS seed, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split, label,
       count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY seed, is_train) AS share
FROM r GROUP BY seed, is_train, label
"""

MAJORITY_BASELINE_SQL = _SEEDED.format(pred="0.0") + """,
c AS (SELECT run, seed,
             count(*) FILTER (WHERE is_train AND label = 0.0) AS tr0, count(*) FILTER (WHERE is_train) AS tr,
             count(*) FILTER (WHERE NOT is_train AND label = 0.0) AS te0,
             count(*) FILTER (WHERE NOT is_train) AS te
      FROM r GROUP BY run, seed)
SELECT run::BIGINT AS run, seed::BIGINT AS seed,
       CASE WHEN tr0 * 2 >= tr THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END AS majority,
       CASE WHEN tr0 * 2 >= tr THEN tr0 ELSE tr - tr0 END / tr AS train_accuracy,
       CASE WHEN tr0 * 2 >= tr THEN te0 ELSE te - te0 END / te AS test_accuracy
FROM c
"""

RULE_RUNS_SQL = _SEEDED.format(pred=_RULE_A_SQL) + """
SELECT run::BIGINT AS run, seed::BIGINT AS seed,
       count(*) FILTER (WHERE is_train) AS train_count, count(*) FILTER (WHERE NOT is_train) AS test_count,
       avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_train) AS train_accuracy,
       avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT is_train) AS test_accuracy
FROM r GROUP BY run, seed
"""

RULE_ACCURACY_SUMMARY_SQL = f"""
WITH runs AS ({RULE_RUNS_SQL})
SELECT 'train' AS name, max(train_accuracy) AS max, min(train_accuracy) AS min,
       avg(train_accuracy) AS average, stddev_pop(train_accuracy) AS stddev FROM runs
UNION ALL
SELECT 'test', max(test_accuracy), min(test_accuracy), avg(test_accuracy), stddev_pop(test_accuracy) FROM runs
"""

TWO_RULE_COMPARISON_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS model, count(*) AS runs, avg(test_accuracy) AS mean_test,
       stddev_samp(test_accuracy) AS sd_test, min(test_accuracy) AS min_test,
       max(test_accuracy) AS max_test, NULL::DOUBLE AS total_seconds
FROM ({_SEEDED.format(pred=rule)}
      SELECT seed, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END)
                   FILTER (WHERE NOT is_train) AS test_accuracy
      FROM r GROUP BY seed)"""
    for name, rule in (("rule_a", _RULE_A_SQL), ("rule_b", _RULE_B_SQL))
)

RULE_GAP_SQL = f"""
WITH runs AS ({RULE_RUNS_SQL})
SELECT run, seed, train_accuracy - test_accuracy AS gap FROM runs
UNION ALL
SELECT NULL::BIGINT, NULL::BIGINT, avg(train_accuracy - test_accuracy) FROM runs
"""

_SCORED_221 = f"""
WITH s AS (SELECT conn_id, {_LABEL_SQL} AS label, {_RULE_A_SQL} AS prediction,
                  CASE WHEN {_U_SQL.format(seed=221)} < 0.7 THEN 'train' ELSE 'test' END AS split
           FROM connections)
"""

RULE_SPLIT_ACCURACY_SQL = _SCORED_221 + """
SELECT split, count(*) AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1.0 - avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS error
FROM s GROUP BY split
"""

RULE_CONFUSION_SQL = _SCORED_221 + """
SELECT split, label, prediction, count(*) AS count FROM s GROUP BY split, label, prediction
"""

FIRST_TEST_PREDICTIONS_SQL = _SCORED_221 + """
SELECT conn_id, label, prediction FROM s WHERE split = 'test'
ORDER BY conn_id, label, prediction LIMIT 5
"""

_RULE_SCORES = f"""
WITH s AS (SELECT {_LABEL_SQL} AS label,
                  CASE WHEN serror_rate IS NULL OR isnan(serror_rate) THEN 0.0 ELSE serror_rate END
                + CASE WHEN rerror_rate IS NULL OR isnan(rerror_rate) THEN 0.0 ELSE rerror_rate END AS score
           FROM connections),
     g AS (SELECT score, count(*) FILTER (WHERE label = 1.0) AS pos,
                  count(*) FILTER (WHERE label = 0.0) AS neg FROM s GROUP BY score),
     c AS (SELECT score, pos, neg,
                  sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
                  sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg,
                  sum(pos) OVER () AS p, sum(neg) OVER () AS n
           FROM g)
"""

RULE_SCORE_ROC_SQL = _RULE_SCORES + """
SELECT NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT score, cum_neg / n, cum_pos / p FROM c
"""

RULE_SCORE_AUC_SQL = _RULE_SCORES + """
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       sum(neg * (cum_pos - pos * 0.5)) / (sum(pos) * sum(neg)) AS auc
FROM c
"""

CLASS_INDEX_SQL = f"""
SELECT attack, count(*) AS count,
       (row_number() OVER (ORDER BY count(*) DESC, attack) - 1)::DOUBLE AS index
FROM connections WHERE attack IS NOT NULL AND {_U_SQL.format(seed=221)} < 0.7
GROUP BY attack
"""

_CODES = f"""
WITH long AS (
  SELECT 'protocol_type' AS "column", CAST(protocol_type AS VARCHAR) AS value, conn_id FROM connections
  UNION ALL SELECT 'service', CAST(service AS VARCHAR), conn_id FROM connections
  UNION ALL SELECT 'flag', CAST(flag AS VARCHAR), conn_id FROM connections),
counts AS (SELECT "column", value, count(*) FILTER (WHERE {_U_SQL.format(seed=1)} < 0.7) AS train_count
           FROM long GROUP BY "column", value),
fitted AS (SELECT "column", value,
                  row_number() OVER (PARTITION BY "column" ORDER BY train_count DESC, value) - 1 AS idx
           FROM counts WHERE value IS NOT NULL AND train_count > 0),
k AS (SELECT "column", count(*) AS k FROM fitted GROUP BY "column")
"""

CATEGORY_INDEX_SQL = _CODES + """
SELECT c."column", c.value, c.train_count, coalesce(f.idx, k.k)::DOUBLE AS index, (k.k + 1)::BIGINT AS width
FROM counts c JOIN k USING ("column") LEFT JOIN fitted f ON f."column" = c."column" AND f.value = c.value
"""

HOT_POSITION_SQL = _CODES + """
SELECT l.conn_id, l."column", coalesce(f.idx, k.k)::BIGINT AS hot, (k.k + 1)::BIGINT AS width
FROM long l JOIN k USING ("column") LEFT JOIN fitted f ON f."column" = l."column" AND f.value = l.value
"""

INVALID_ROWS_SQL = (
    "SELECT conn_id, source_file, list_filter(["
    + ", ".join(
        f"CASE WHEN {c} IS NULL" + (f" OR isnan({c})" if c in DOUBLE_FEATURES else "") + f" THEN '{c}' END"
        for c in NUMERIC_FEATURES)
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM connections WHERE "
    + " OR ".join(f"{c} IS NULL" + (f" OR isnan({c})" if c in DOUBLE_FEATURES else "") for c in NUMERIC_FEATURES)
)

CAPTURE_DAY_RULE_ACCURACY_SQL = f"""
SELECT CAST(captured_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE {_LABEL_SQL} = 1.0) AS anomalies,
       avg(CASE WHEN {_LABEL_SQL} = {_RULE_A_SQL} THEN 1.0 ELSE 0.0 END) AS accuracy
FROM connections GROUP BY 1
"""

def _one_hot_sql(col: str, alias: str) -> str:
    return (f"list_transform(range({alias}_k.k + 1), lambda i: CASE WHEN i = coalesce({alias}.idx, {alias}_k.k) "
            f"THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)")


def _invalid_sql(c: str) -> str:
    return f"{c} IS NULL" + (f" OR isnan({c})" if c in DOUBLE_FEATURES else "")


FEATURE_VECTORS_SQL = _CODES + f"""
SELECT c.conn_id, CASE WHEN {_U_SQL.format(seed=1)} < 0.7 THEN 'train' ELSE 'test' END AS split,
       [{", ".join(f"c.{n}::DOUBLE" for n in NUMERIC_FEATURES)}]
       || {_one_hot_sql("protocol_type", "p")} || {_one_hot_sql("service", "s")} || {_one_hot_sql("flag", "f")}
       AS features
FROM connections c
LEFT JOIN fitted p ON p."column" = 'protocol_type' AND p.value = CAST(c.protocol_type AS VARCHAR)
LEFT JOIN fitted s ON s."column" = 'service' AND s.value = CAST(c.service AS VARCHAR)
LEFT JOIN fitted f ON f."column" = 'flag' AND f.value = CAST(c.flag AS VARCHAR)
JOIN k p_k ON p_k."column" = 'protocol_type'
JOIN k s_k ON s_k."column" = 'service'
JOIN k f_k ON f_k."column" = 'flag'
WHERE NOT ({" OR ".join(_invalid_sql(n) for n in NUMERIC_FEATURES)})
"""

ATTACK_REPORT_TWICE_SQL = """
SELECT attack, count(*) AS n FROM connections GROUP BY attack
UNION ALL
SELECT attack, count(*) AS n FROM connections GROUP BY attack
"""
