"""Label indexing, category indexing, one-hot blocks and feature assembly.

Indexers are fitted on the training side only and applied to both sides, so
no test value leaks into the encoding.  Category codes are indexed as their
decimal text (Spark's StringIndexer casts numeric input to string), by
falling training frequency with ties broken by text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.feature import (OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler,
                                VectorSlicer)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vantage.operators.profile import valid_row


def index_label(train: DataFrame, col: str, out: str = "label", handle_invalid: str = "error") -> StringIndexerModel:
    """Class name to index by falling frequency; unseen names are an error by default."""
    return StringIndexer(
        inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    ).fit(train)


def category_indexer(cols: Sequence[str], suffix: str = "_idx") -> StringIndexer:
    """One multi-column indexer (one scan) with a shared slot for unseen and NULL."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[c + suffix for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def index_categories(train: DataFrame, cols: Sequence[str], suffix: str = "_idx") -> StringIndexerModel:
    return category_indexer(cols, suffix).fit(train)


def one_hot_encoder(index_cols: Sequence[str], suffix: str = "_vec") -> OneHotEncoder:
    """Index to indicator vector of width k + 1 (the last slot is 'unknown')."""
    return OneHotEncoder(
        inputCols=list(index_cols),
        outputCols=[c + suffix for c in index_cols],
        handleInvalid="keep",
        dropLast=True,
    )


def assemble_features(cols: Sequence[str], out: str = "features", skip_invalid: bool = False) -> VectorAssembler:
    """Concatenate columns into a vector; NULL/NaN is an error, or the row is skipped."""
    return VectorAssembler(
        inputCols=list(cols), outputCol=out, handleInvalid="skip" if skip_invalid else "error"
    )


NUMBERS = "numbers"


def assemble_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace numeric columns by one vector ``numbers``, NULL where a value is NULL or NaN.

    It can stand for the columns in ``feature_pipeline``: fits that share their input
    then don't assemble each column again, and the features come out the same.
    """
    made = assemble_features(cols, NUMBERS).setHandleInvalid("keep").transform(df)
    whole = F.when(valid_row(df, cols), F.col(NUMBERS))
    return made.withColumn(NUMBERS, whole.alias(NUMBERS, metadata=made.schema[NUMBERS].metadata)).drop(*cols)


def one_hot_feature_stages(numeric: Sequence[str], categorical: Sequence[str], out: str = "features"):
    """Indexer, encoder and assembler: numeric columns first, then one-hot blocks.

    Rows with a NULL or NaN numeric value are skipped by the assembler; NULL
    category codes go to the unknown slot.
    """
    idx = category_indexer(categorical)
    idx_cols = [c + "_idx" for c in categorical]
    enc = one_hot_encoder(idx_cols)
    vec_cols = [c + "_vec" for c in idx_cols]
    asm = assemble_features(list(numeric) + vec_cols, out, skip_invalid=True)
    return [idx, enc, asm]


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str], estimator=None) -> Pipeline:
    stages = one_hot_feature_stages(numeric, categorical)
    if estimator is not None:
        stages.append(estimator)
    return Pipeline(stages=stages)


class SharedFeatures:
    """One-hot features that are assembled once for fits on different parts of the same rows.

    The blocks have a slot for every code that ``rows`` hold.  ``fit`` gives the codes that
    its training rows lack to the unknown slot, as if the codes had been indexed on those
    rows alone, so nothing but the order of the slots depends on the other rows.
    """

    def __init__(self, rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]):
        self.numeric, self.categorical = list(numeric), list(categorical)
        self.encoding = Pipeline(stages=one_hot_feature_stages([NUMBERS], categorical)[:2]).fit(rows)
        blocks = [c + "_idx_vec" for c in categorical]
        self.assembler = assemble_features([NUMBERS, *blocks]).setHandleInvalid("keep")
        self.made = [c + "_idx" for c in categorical] + blocks + [NUMBERS]

    def _encode(self, rows: DataFrame) -> DataFrame:
        return self.assembler.transform(self.encoding.transform(rows)).drop(*self.made)

    def assemble(self, rows: DataFrame) -> DataFrame:
        """Replace the numeric columns by ``features``, NULL where a number is NULL or NaN."""
        numbers = assemble_features(self.numeric, NUMBERS).setHandleInvalid("keep").transform(rows)
        made = self._encode(numbers)
        whole = F.when(valid_row(rows, self.numeric), F.col("features"))
        return made.withColumn("features", whole.alias("features", metadata=made.schema["features"].metadata)).drop(
            *self.numeric)

    def fit(self, train: DataFrame, estimator) -> SharedFeaturesModel:
        seen = train.agg(*[F.collect_set(F.col(c).cast("string")) for c in self.categorical]).first()
        unseen = {c: sorted(set(labels) - set(found)) for c, labels, found in zip(
            self.categorical, indexer_labels(self.encoding.stages[0]), seen)}
        return SharedFeaturesModel(self, estimator.fit(train.where("features IS NOT NULL")),
                                   {c: codes for c, codes in unseen.items() if codes})

    def without_codes(self, rows: DataFrame, codes: dict[str, list[str]]) -> DataFrame:
        """``rows`` with their features made anew, the given codes in the unknown slot."""
        numbers = VectorSlicer(inputCol="features", outputCol=NUMBERS, indices=list(range(len(self.numeric))))
        known = {c: F.when(~F.col(c).cast("string").isin(found), F.col(c)) for c, found in codes.items()}
        return self._encode(numbers.transform(rows).drop("features").withColumns(known))


@dataclass
class SharedFeaturesModel:
    """A classifier fitted on shared features; ``unseen`` are the codes its training rows lack."""

    shared: SharedFeatures
    classifier: Model
    unseen: dict[str, list[str]]

    def transform(self, rows: DataFrame) -> DataFrame:
        rows = rows.where("features IS NOT NULL")
        if self.unseen:
            new = reduce(or_, [F.coalesce(F.col(c).cast("string").isin(codes), F.lit(False))
                               for c, codes in self.unseen.items()])
            rows = rows.where(~new).unionByName(self.shared.without_codes(rows.where(new), self.unseen))
        return self.classifier.transform(rows)


def indexer_labels(model: StringIndexerModel) -> list[list[str]]:
    """Fitted labels per input column, index order (bounded by category count)."""
    return [list(ls) for ls in model.labelsArray]


def index_table(spark: SparkSession, model: StringIndexerModel, cols: Sequence[str]) -> DataFrame:
    """``column, value, index, width`` for every fitted value of every column."""
    rows = []
    for col, labels in zip(cols, indexer_labels(model)):
        for i, value in enumerate(labels):
            rows.append((col, value, float(i), len(labels) + 1))
    return spark.createDataFrame(rows, "column string, value string, index double, width long")


def slot_names(numeric: Sequence[str], categorical: Sequence[str], model: StringIndexerModel,
               names: dict[str, str] | None = None) -> list[str]:
    """Names of the assembled vector's slots: numeric names, then col=value blocks."""
    names = names or {}
    out = [names.get(n, n) for n in numeric]
    for col, labels in zip(categorical, indexer_labels(model)):
        shown = names.get(col, col)
        out += [f"{shown}={v}" for v in labels] + [f"{shown}=unknown"]
    return out


def find_stage(model: PipelineModel, cls):
    for s in model.stages:
        if isinstance(s, cls):
            return s
    raise LookupError(f"no {cls.__name__} stage in the pipeline")


def stack_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                  value_type: str = "string") -> DataFrame:
    """Long format: one row per (row, column) with ``column`` and ``value``."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as {value_type})" for c in cols)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(cols)}, {pairs}) as (column, value)")


def select_features(df: DataFrame, label: str, categorical: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """Every column but the label is a feature: (numeric, categorical) names."""
    cats = [c for c in df.columns if c in set(categorical)]
    numeric = [c for c in df.columns if c != label and c not in set(categorical)]
    return numeric, cats


def cast_numeric(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Cast columns to double in one projection.

    Numbers are cast directly, other types by their text.  Unparsable text
    becomes NULL; with ``strict`` it raises instead (under ANSI mode, which is
    Spark's default).
    """
    def cast(c):
        if isinstance(df.schema[c].dataType, NumericType):
            return F.col(c).cast("double")
        text = F.col(c).cast("string")
        return text.cast("double") if strict else text.try_cast("double")

    return df.withColumns({c: cast(c) for c in cols})
