"""Estimators with the experiments' defaults, and scoring."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decision_tree(label: str = "label", features: str = "features", **params) -> DecisionTreeClassifier:
    """Gini tree, depth at most 5, 32 bins, at least one row per leaf."""
    opts = dict(impurity="gini", maxDepth=5, maxBins=32, minInstancesPerNode=1)
    opts.update(params)
    return DecisionTreeClassifier(labelCol=label, featuresCol=features, **opts)


def logistic(label: str = "label", features: str = "features", **params) -> LogisticRegression:
    """Binomial logistic regression: 100 iterations, no penalty, intercept, standardized."""
    opts = dict(family="binomial", maxIter=100, regParam=0.0, elasticNetParam=0.0,
                fitIntercept=True, standardization=True, threshold=0.5)
    opts.update(params)
    return LogisticRegression(labelCol=label, featuresCol=features, **opts)


def logistic_elastic_net(label: str = "label", features: str = "features", reg: float = 0.3,
                         alpha: float = 0.8, max_iter: int = 10, **params) -> LogisticRegression:
    """Elastic-net logistic regression with the lecture's setting."""
    return logistic(label, features, regParam=reg, elasticNetParam=alpha, maxIter=max_iter, **params)


def logistic_multinomial(label: str = "label", features: str = "features", reg: float = 0.3,
                         alpha: float = 0.8, max_iter: int = 10, **params) -> LogisticRegression:
    """Softmax model; with two classes it still keeps one weight row per class."""
    return logistic(label, features, family="multinomial", regParam=reg, elasticNetParam=alpha,
                    maxIter=max_iter, **params)


def predict(model, df: DataFrame, positive_probability: bool = True) -> DataFrame:
    """Add ``prediction`` and ``probability`` (as an array, or its class-1 entry)."""
    out = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    if positive_probability:
        return out.withColumn("probability", F.element_at(probs, 2))
    return out.withColumn("probability", probs)


def predicted_class_probability(model, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and the probability of the predicted class."""
    out = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    return out.withColumn(
        "probability", F.element_at(probs, F.col("prediction").cast("int") + 1)
    )


def fit_decision_tree(train: DataFrame, label: str = "label", features: str = "features", **params):
    return decision_tree(label, features, **params).fit(train)


def fit_logistic(train: DataFrame, label: str = "label", features: str = "features", **params):
    return logistic(label, features, **params).fit(train)


def fit_logistic_elastic_net(train: DataFrame, reg: float = 0.3, alpha: float = 0.8, max_iter: int = 10,
                             label: str = "label", features: str = "features"):
    return logistic_elastic_net(label, features, reg, alpha, max_iter).fit(train)


def fit_logistic_multinomial(train: DataFrame, reg: float = 0.3, alpha: float = 0.8, max_iter: int = 10,
                             label: str = "label", features: str = "features"):
    return logistic_multinomial(label, features, reg, alpha, max_iter).fit(train)
