"""Label and rule expressions over connection records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names that mean "no attack"; compared after trimming spaces, case kept.
NORMAL_SPELLINGS = ("normal", "normal.")


def binary_label(col: Column | str = "attack", negatives=NORMAL_SPELLINGS) -> Column:
    """0.0 when the space-trimmed class name is a normal spelling, else 1.0.

    The test is case-sensitive and a NULL class falls through to 1.0.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.trim(c).isin(*negatives), F.lit(0.0)).otherwise(F.lit(1.0))


def _meets(col: str, threshold: float) -> Column:
    c = F.col(col)
    # NULL or NaN never meets a threshold.
    return F.coalesce((c >= threshold) & ~F.isnan(c.cast("double")), F.lit(False))


def threshold_rule(conditions: tuple[tuple[str, float], ...]) -> Column:
    """1.0 when any ``column >= threshold`` holds, else 0.0."""
    hit = F.lit(False)
    for name, threshold in conditions:
        hit = hit | _meets(name, threshold)
    return F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))


# The fixed detection rule used to check metrics without a model.
RULE_A = (("serror_rate", 0.5), ("rerror_rate", 0.5), ("num_failed_logins", 1))
# A weaker second rule, used as the second model in comparisons.
RULE_B = (("serror_rate", 0.5),)


def rule_prediction(conditions=RULE_A) -> Column:
    return threshold_rule(conditions)
