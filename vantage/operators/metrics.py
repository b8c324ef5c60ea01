"""Accuracy, confusion counts, run summaries, ROC curves and AUC.

Metrics take scored rows (a label and a prediction or score column) and are
independent of any model, so they can be checked against plain SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.functions.splits import in_train
from vantage.sources.tables import shared_dir
from vantage.operators.splits import _runs_frame


def correct(label: str = "label", prediction: str = "prediction") -> F.Column:
    return (F.col(label) == F.col(prediction)).cast("double")


def accuracy(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """rows, accuracy and error per group (the same as MLlib's accuracy metric)."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(correct(label, prediction)).alias("accuracy"),
    ).withColumn("error", F.lit(1.0) - F.col("accuracy"))


def error_rate(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
               prediction: str = "prediction") -> DataFrame:
    """1 - accuracy per group."""
    return accuracy(scored, by, label, prediction).select(*by, "rows", "error")


def preview_predictions(scored: DataFrame, key: str, n: int = 5, label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    """The first ``n`` rows by ``key`` with label and prediction (a top-n, not a sample)."""
    return scored.select(key, label, prediction).orderBy(key, label, prediction).limit(n)


def confusion_counts(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    return scored.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count")
    )


def holdout_runs_for_rule(
    scored: DataFrame, seeds: Sequence[int], key: str = "conn_id", label: str = "label",
    prediction: str = "prediction", train_fraction: float = 0.7,
) -> DataFrame:
    """Per seed: split sizes and train/test accuracy of a fixed prediction column.

    A fixed rule needs no fitting, so every seed is evaluated in the same scan
    with four conditional counters per seed.
    """
    ok = F.col(label) == F.col(prediction)
    aggs = []
    for r, seed in enumerate(seeds, start=1):
        t = in_train(seed, key, train_fraction)
        aggs += [
            F.count_if(t).alias(f"train_count_{r}"),
            F.count_if(~t).alias(f"test_count_{r}"),
            F.count_if(t & ok).alias(f"train_ok_{r}"),
            F.count_if(~t & ok).alias(f"test_ok_{r}"),
        ]
    wide = scored.agg(*aggs)
    for r in range(1, len(seeds) + 1):
        wide = wide.withColumn(f"train_accuracy_{r}", F.try_divide(F.col(f"train_ok_{r}"), F.col(f"train_count_{r}")))
        wide = wide.withColumn(f"test_accuracy_{r}", F.try_divide(F.col(f"test_ok_{r}"), F.col(f"test_count_{r}")))
    return _runs_frame(wide, seeds, ["train_count", "test_count", "train_accuracy", "test_accuracy"])


def majority_baseline(
    labelled: DataFrame, seeds: Sequence[int], key: str = "conn_id", label: str = "label",
    train_fraction: float = 0.7,
) -> DataFrame:
    """Per seed: the train side's majority binary label and its train/test accuracy."""
    aggs = []
    for r, seed in enumerate(seeds, start=1):
        t = in_train(seed, key, train_fraction)
        for side, cond in (("train", t), ("test", ~t)):
            aggs.append(F.count_if(cond & (F.col(label) == 0.0)).alias(f"{side}0_{r}"))
            aggs.append(F.count_if(cond).alias(f"{side}_{r}"))
    wide = labelled.agg(*aggs)
    for r in range(1, len(seeds) + 1):
        train0, train_n = F.col(f"train0_{r}"), F.col(f"train_{r}")
        test0, test_n = F.col(f"test0_{r}"), F.col(f"test_{r}")
        majority_zero = train0 * 2 >= train_n
        wide = (
            wide.withColumn(f"majority_{r}", F.when(majority_zero, 0.0).otherwise(1.0))
            .withColumn(f"train_accuracy_{r}",
                        F.try_divide(F.when(majority_zero, train0).otherwise(train_n - train0), train_n))
            .withColumn(f"test_accuracy_{r}",
                        F.try_divide(F.when(majority_zero, test0).otherwise(test_n - test0), test_n))
        )
    return _runs_frame(wide, seeds, ["majority", "train_accuracy", "test_accuracy"])


def accuracy_summary(runs: DataFrame, ddof: int = 0) -> DataFrame:
    """Two rows, ``train`` and ``test``: max, min, average and stddev of accuracy.

    ``ddof`` 0 is the population standard deviation, 1 the sample one.
    """
    sd = {0: F.stddev_pop, 1: F.stddev_samp}[ddof]
    long = runs.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("name"), F.col("train_accuracy").alias("acc")),
                F.struct(F.lit("test").alias("name"), F.col("test_accuracy").alias("acc")),
            )
        ).alias("r")
    ).select("r.name", "r.acc")
    return long.groupBy("name").agg(
        F.max("acc").alias("max"), F.min("acc").alias("min"),
        F.avg("acc").alias("average"), sd("acc").alias("stddev"),
    )


def compare_models(runs_by_model: dict[str, DataFrame], ddof: int = 1) -> DataFrame:
    """Per model: runs, mean/sd/min/max test accuracy and total elapsed seconds."""
    sd = {0: F.stddev_pop, 1: F.stddev_samp}[ddof]
    frames = []
    for name, runs in runs_by_model.items():
        secs = F.col("elapsed_seconds") if "elapsed_seconds" in runs.columns else F.lit(None).cast("double")
        frames.append(runs.select(F.lit(name).alias("model"), "test_accuracy", secs.alias("secs")))
    allruns = frames[0]
    for f in frames[1:]:
        allruns = allruns.unionByName(f)
    return allruns.groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("test_accuracy").alias("mean_test"),
        sd("test_accuracy").alias("sd_test"),
        F.min("test_accuracy").alias("min_test"),
        F.max("test_accuracy").alias("max_test"),
        F.sum("secs").alias("total_seconds"),
    )


def generalization_gap(runs: DataFrame) -> DataFrame:
    """Train minus test accuracy per run, plus a NULL-keyed row with the mean gap."""
    per_run = runs.select("run", "seed", (F.col("train_accuracy") - F.col("test_accuracy")).alias("gap"))
    mean = per_run.agg(F.avg("gap").alias("gap")).select(
        F.lit(None).cast("long").alias("run"), F.lit(None).cast("long").alias("seed"), "gap"
    )
    return per_run.unionByName(mean)


# ---------------------------------------------------------------- ROC / AUC


def score_label_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct score; ties move together."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"),
        F.count_if(F.col(label) == 0.0).alias("neg"),
    )


def _quantile_edges(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Sorted distinct approximate quantiles: at most ``buckets - 1`` values."""
    if buckets < 2:
        return []
    qs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(col, qs, max(10_000, 10 * buckets)).alias("q")).first()
    values = row.q if row is not None and row.q is not None else []
    return sorted({float(v) for v in values if v is not None})


def _bucketize(df: DataFrame, col: str, edges: list[float], out: str) -> DataFrame:
    if not edges:
        return df.withColumn(out, F.lit(0.0))
    splits = [float("-inf")] + edges + [float("inf")]
    return Bucketizer(splits=splits, inputCol=col, outputCol=out).transform(df)


def _materialize(df: DataFrame) -> DataFrame:
    """Write a reused intermediate result to the shared checkpoint folder.

    The per-score table is read several times (quantiles, bucket totals, the
    final pass); a reliable checkpoint computes it once and survives the loss
    of the executors that produced it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def descending_cumulative(counts: DataFrame, buckets: int = 1024):
    """Add ``cum_pos`` and ``cum_neg``: totals over scores >= each score.

    Returns ``(frame, positives, negatives)``.  A running sum needs a global
    order.  Instead of one unpartitioned window, scores are cut into
    ``buckets`` ranges at approximate quantiles; each range gets its running
    sum in its own window partition plus an offset from the higher ranges.
    The offsets table has at most ``buckets`` rows, which is the only data
    that reaches the driver.
    """
    spark = counts.sparkSession
    edges = _quantile_edges(counts, "score", buckets)
    b = _bucketize(counts, "score", edges, "bucket")
    totals = b.groupBy("bucket").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn")).collect()
    totals.sort(key=lambda r: r.bucket, reverse=True)
    rows, acc_p, acc_n = [], 0, 0
    for t in totals:
        rows.append((float(t.bucket), acc_p, acc_n))
        acc_p += t.bp
        acc_n += t.bn
    offsets = spark.createDataFrame(rows, "bucket double, off_pos long, off_neg long")
    w = Window.partitionBy("bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = (
        b.join(F.broadcast(offsets), "bucket")
        .withColumn("cum_pos", F.col("off_pos") + F.sum("pos").over(w))
        .withColumn("cum_neg", F.col("off_neg") + F.sum("neg").over(w))
        .drop("bucket", "off_pos", "off_neg")
    )
    return cum, acc_p, acc_n


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label",
              buckets: int = 1024) -> DataFrame:
    """Exact ROC: one row per distinct score plus a leading (NULL, 0, 0) row.

    fpr and tpr at threshold t count the rows with score >= t.
    """
    counts = _materialize(score_label_counts(scored, score, label))
    cum, p, n = descending_cumulative(counts, buckets)
    curve = cum.select(
        F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.lit(n) if n else F.lit(None).cast("double")).alias("fpr"),
        (F.col("cum_pos") / F.lit(p) if p else F.lit(None).cast("double")).alias("tpr"),
    )
    start = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(curve)


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label",
                   buckets: int = 1024) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked correctly, ties half."""
    counts = _materialize(score_label_counts(scored, score, label))
    cum, p, n = descending_cumulative(counts, buckets)
    wins = cum.agg(
        F.coalesce(F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") * 0.5)), F.lit(0.0)).alias("wins")
    )
    auc = F.col("wins") / F.lit(float(p * n)) if p and n else F.lit(None).cast("double")
    return wins.select(
        F.lit(p).cast("long").alias("positives"), F.lit(n).cast("long").alias("negatives"), auc.alias("auc")
    )


def approx_area_under_roc(scored: DataFrame, score: str = "score", label: str = "label",
                          bins: int = 1000) -> DataFrame:
    """AUC from ``bins`` quantile bins of the score.

    Pairs in different bins are ranked exactly; pairs inside one bin count one
    half, which bounds the error by the within-bin pair share.  Two scans:
    one for the quantile edges, one grouped count per bin; the bin table has
    at most ``bins`` rows and is summed with a window over those rows.
    """
    edges = _quantile_edges(scored.select(F.col(score).cast("double").alias("s")), "s", bins)
    b = _bucketize(scored.select(F.col(score).cast("double").alias("s"), F.col(label).alias("y")),
                   "s", edges, "bin")
    per_bin = b.groupBy("bin").agg(
        F.count_if(F.col("y") == 1.0).alias("pos"), F.count_if(F.col("y") == 0.0).alias("neg")
    )
    return binned_area(per_bin)


def binned_area(per_bin: DataFrame) -> DataFrame:
    """positives, negatives and AUC from ``bin``, ``pos`` and ``neg`` counts.

    Products are formed as doubles, since those of counts pass 64 bits from a
    few billion rows per class.  NULL where a class is empty.
    """
    w = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("pos_above", F.coalesce(F.sum("pos").over(w), F.lit(0)))
    agg = ranked.agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") * 0.5)).alias("wins"),
    )
    return agg.select(
        F.col("positives").cast("long"), F.col("negatives").cast("long"),
        F.try_divide(F.col("wins"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
    )
