"""Evaluation metrics for a fraud classifier. Class 1 is positive; rates range from 0 to 100."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.columns import LABEL

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

# Actual and predicted class of each cell of the confusion matrix.
CONFUSION_CELL_CLASSES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

_RATE_EXPRESSIONS = {
    "accuracy_pct": "try_divide(100D * (tp + tn), tp + fp + fn + tn)",
    "never_flag_accuracy_pct": "try_divide(100D * (fp + tn), tp + fp + fn + tn)",
    "precision_pct": "coalesce(try_divide(100D * tp, tp + fp), 0D)",
    "recall_pct": "coalesce(try_divide(100D * tp, tp + fn), 0D)",
    "f1_pct": "coalesce(try_divide(200D * tp, 2 * tp + fp + fn), 0D)",
    "false_positive_pct": "try_divide(100D * fp, fp + tn)",
}


def is_labelled(label_col: str = LABEL) -> Column:
    """Check whether the label is 0 or 1. Null and invalid labels can't be used for evaluation."""
    return F.col(label_col).isin(0, 1)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return :func:`percent`, or 0.0 if undefined, matching how precision and recall are stored."""
    return F.coalesce(percent(numerator, denominator), F.lit(0.0))


def confusion_counts(
    label_col: str = LABEL, prediction_col: str = "prediction"
) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring classes other than 0 and 1."""
    return [
        F.expr(
            f"count_if(`{label_col}` = {actual} AND `{prediction_col}` = {predicted}) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELL_CLASSES.items()
    ]


def detection_counts() -> list[Column]:
    """Return ``txns``, ``frauds``, ``flagged`` and ``caught`` aggregates over rows of any class."""
    return [
        F.expr("count(*) AS txns"),
        F.expr(f"count_if({LABEL} = 1) AS frauds"),
        F.expr("count_if(prediction = 1) AS flagged"),
        F.expr(f"count_if({LABEL} = 1 AND prediction = 1) AS caught"),
    ]


def rates(*names: str) -> list[Column]:
    """Compute the named rates (all by default) from the :func:`confusion_counts` columns.

    Precision, recall and F1 are 0 with no true positives. The others are null when undefined.
    """
    return [
        F.expr(f"{_RATE_EXPRESSIONS[name]} AS {name}")
        for name in names or _RATE_EXPRESSIONS
    ]
