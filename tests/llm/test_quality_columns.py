"""Quality scores for tables that already have a column of that name."""

import numpy as np

from vantage.llm import quality


def test_an_existing_score_is_replaced(spark):
    weights, bias = quality.fit(["good words here", "BAD!!"] * 5, np.array([1.0, 0.0] * 5))
    docs = spark.createDataFrame([(1, "good words here", "old"), (2, None, None)], "doc_id long, text string, score string")
    got = quality.score_texts(docs, weights, bias)
    assert got.columns == ["doc_id", "score"] and all(0 <= r.score <= 1 for r in got.collect())
