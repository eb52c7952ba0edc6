"""Prediction transformations that support both streaming and batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.columns import KEY, LABEL
from txnrisk.functions.rates import confusion_counts, is_labelled, rates
from txnrisk.operators.evaluation import filter_outcome
from txnrisk.sources.workspace import broadcast_if_small
from txnrisk.streaming.repeats import deduplicate_events

_PREDICTION_KEY = ("run_id", KEY)


def alerts(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one alert per run and flagged payment, including runs missing from ``runs``."""
    detail_columns = ["merchant_id", "amount", "fraud_score"]
    flagged = filter_outcome(scored, "flagged").select(
        *_PREDICTION_KEY, *detail_columns
    )
    model_names = broadcast_if_small(runs.select("run_id", "model_name"))
    enriched = deduplicate_events(flagged, _PREDICTION_KEY).join(
        model_names, "run_id", "left"
    )
    return enriched.select("run_id", KEY, "model_name", *detail_columns)


def running_metrics(scored: DataFrame) -> DataFrame:
    """Compute cumulative confusion matrix counts, accuracy, precision and recall for each run."""
    labelled = scored.filter(is_labelled()).select(
        *_PREDICTION_KEY, LABEL, "prediction"
    )
    counts = (
        deduplicate_events(labelled, _PREDICTION_KEY)
        .groupBy("run_id")
        .agg(*confusion_counts())
    )
    return counts.select("*", *rates("accuracy_pct", "precision_pct", "recall_pct"))
