"""Quality classifier: hashed word n-grams, FTRL-proximal logistic regression.

A text becomes a sparse vector of hashed features: its words, pairs of
neighbouring words, and pairs of neighbouring word *shapes* (letter case,
attached symbols, repetition of the word before).  Its score is the logistic
function of the dot product of that vector with the learned weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.labels import in_fold, training_rows
from vantage.sources.tables import read_table

BITS = 18
SCALE = 20.0
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = re.compile(r"[^\W\d_]+")


def word_shape(word: str) -> str:
    """The word with letter runs reduced to their case and digits to 0."""
    core = word.rstrip(".,;:")
    if core.isalpha():
        return ("A" if core.isupper() and len(core) > 1 else "a") + word[len(core):]

    def run(match: re.Match) -> str:
        letters = match.group()
        return "A" if letters.isupper() and len(letters) > 1 else "a"

    return re.sub(r"\d+", "0", _LOW.sub(run, word))


class WordCodes(dict):
    """word -> (hash of the word, hash of its shape); filled on first use."""

    def __missing__(self, word: str) -> int:
        value = (xxhash.xxh32_intdigest(word.lower()) << 32) | xxhash.xxh32_intdigest(
            word_shape(word))
        self[word] = value
        return value


def features(text: str, codes: WordCodes) -> np.ndarray:
    """Feature slots of a text, repeats included; empty for a text without words."""
    words = text.split()
    if not words:
        return np.empty(0, np.int64)
    both = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    shape[1:][word[1:] == word[:-1]] = 7
    pairs = (word[:-1] * np.uint64(31) + word[1:] + np.uint64(1)) * _MIX
    shapes = (shape[:-1] * np.uint64(37) + shape[1:] + np.uint64(2)) * _MIX
    slots = np.concatenate([word * _MIX, pairs, shapes, (shape + np.uint64(3)) * _MIX])
    return (slots >> np.uint64(64 - BITS)).astype(np.int64)


def fit(texts: list[str], labels: np.ndarray, alpha: float = 0.3, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.5, epochs: int = 4) -> tuple[np.ndarray, float]:
    """Weights and bias by follow-the-regularised-leader updates, one text at a time.

    With one class only, the weights are zero and the bias gives that class.
    """
    positive = (labels.sum() + 0.5) / (len(labels) + 1.0)
    bias = float(np.log(positive / (1 - positive)))
    z, n, w = (np.zeros(1 << BITS) for _ in range(3))
    if len(set(labels.tolist())) < 2:
        return w, bias
    codes = WordCodes()
    rows = []
    for text in texts:
        slots, counts = np.unique(features(text, codes), return_counts=True)
        rows.append((slots, counts * (SCALE / max(1, counts.sum()))))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, x = rows[i]
            g = (_sigmoid(w[slots] @ x + bias) - labels[i]) * x
            old = n[slots]
            n[slots] = new = old + g * g
            z[slots] += g - (np.sqrt(new) - np.sqrt(old)) / alpha * w[slots]
            lead = z[slots]
            w[slots] = np.where(
                np.abs(lead) <= l1, 0.0,
                -(lead - np.sign(lead) * l1) / ((beta + np.sqrt(new)) / alpha + l2))
    return w, bias


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def score_texts(docs: DataFrame, weights: np.ndarray, bias: float,
                text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``score``: the chance of the label 1.

    Every whole text is scored; NULL and empty texts get the score of the bias
    alone.  An existing column ``score`` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text_col, "score")]
    slim = weights.astype(np.float32)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            if len(codes) > 500_000:
                codes.clear()
            out = batch[rest].copy()
            scores = []
            for text in batch[text_col]:
                slots = features(text, codes) if text else ()
                total = slim[slots].mean(dtype=np.float64) * SCALE if len(slots) else 0.0
                scores.append(float(_sigmoid(total + bias)))
            out["score"] = scores
            yield out

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.mapInPandas(run, f"{schema}, score double")


def quality_scores(spark: SparkSession, data_dir: str, max_rows: int = 4000) -> DataFrame:
    """Score every document for quality with a model fitted on ``labels.quality``.

    One row per document: ``doc_id``, ``held_out`` (its id's crc32 leaves the
    remainder 1 by 3; such rows never train), ``score`` in 0..1, ``predicted``.
    At most ``max_rows`` labelled texts train the model.  Repeated documents
    give repeated rows; without any labels every score is 0.5.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = training_rows(docs, read_table(spark, data_dir, "labels"), "quality",
                           in_fold(F.col("_id"), 3, 1), max_rows)
    weights, bias = fit(sample["text"].tolist(), sample["label"].to_numpy(float))
    return (
        score_texts(docs, weights, bias)
        .withColumn("held_out", in_fold(F.col("doc_id"), 3, 1))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .select("doc_id", "held_out", "score", "predicted")
    )
