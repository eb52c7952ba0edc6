"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Candidate cutoffs form a grid of strictness levels (``rung``), fixed before any labels are seen.
With each level, every rule moves from its lenient cutoff towards its strict one. Following "Learn
then Test" (Angelopoulos et al., 2021), a level is certified for a stratum if an exact binomial
test on the labelled good documents rejects the hypothesis that its false rejection rate exceeds
``risk``. Levels are nested, so fixed-sequence testing needs no multiple-testing correction; a
Bonferroni correction is applied across strata.

Only built-in Spark functions are used, including for the hypothesis tests.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.text_statistics import clean_quality_labels, ratio_columns
from txnrisk.sources.workspace import broadcast_if_small

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RUNGS = 40
# The (most lenient, strictest) upper cutoff for each ratio in ``text_statistics.ratio_columns``.
CUTOFF_RANGES = {
    "symbols_per_word": (1.0, 0.05),
    "capital_share": (0.8, 0.25),
    "non_letter_share": (0.9, 0.45),
    "duplicate_line_share": (0.9, 0.4),
    "word_length": (40.0, 14.0),
}

CutoffRanges = Mapping[str, tuple[float, float]]


def fails_base_rules() -> Column:
    """Return whether a document is too short or too repetitive, regardless of calibration."""
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _first_rejecting_rung(cutoff_ranges: CutoffRanges) -> Column:
    """Return the lowest 0-based level at which any ratio reaches its cutoff, else ``RUNGS + 1``."""
    ratios = ratio_columns()
    levels = (
        F.ceil((lenient - ratios[name]) / (lenient - strict) * RUNGS)
        for name, (lenient, strict) in cutoff_ranges.items()
    )
    return F.greatest(F.lit(0), F.least(*levels, F.lit(RUNGS + 1))).cast("int")


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) exactly up to 20, and to within rounding error by Stirling's series above."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)


def binomial_p_value(failures: Column, trials: Column, risk: float) -> Column:
    """Return P(X <= failures) for X ~ Binomial(trials, risk), or 1 at or above the mean.

    Terms more than 12 standard deviations below ``failures`` are negligible and are skipped.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_binom = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return acc + F.exp(
            log_binom + k * math.log(risk) + (trials - k) * math.log1p(-risk)
        )

    min_k = F.greatest(F.lit(0), failures - F.ceil(12 * F.sqrt(trials * risk)) - 40)
    lower_tail = F.aggregate(F.sequence(min_k, failures), F.lit(0.0), add_term)
    return F.when(failures < trials * risk, lower_tail).otherwise(1.0)


def calibrate_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.9,
    cutoff_ranges: CutoffRanges = CUTOFF_RANGES,
) -> DataFrame:
    """Return the selected ``rung`` for each stratum, with its ``cutoffs``, counts and p-value.

    ``statistics`` comes from ``with_statistics``; ``labels`` has ``doc_id`` and ``quality`` and
    serves as the holdout set. With probability ``confidence``, jointly over all strata, the cutoffs
    reject at most ``risk`` of the good documents that pass the base rules. The certified level that
    rejects the most bad documents is selected, with ties going to the most lenient. Strata with too
    few labels to certify any level are omitted. Null is treated as its own stratum, and duplicate
    rows are counted once.
    """
    candidates = statistics.filter(~fails_base_rules()).select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        _first_rejecting_rung(cutoff_ranges).alias("first"),
    )
    holdout = candidates.distinct().join(clean_quality_labels(labels), "doc_id")
    histogram = holdout.groupBy("stratum", "first").agg(
        F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("quality") == 0).alias("bad"),
    )
    is_rejected = F.col("first") <= F.col("rung")
    rejection_counts = (
        histogram.withColumn("rung", F.explode(F.sequence(F.lit(0), F.lit(RUNGS))))
        .groupBy("stratum", "rung")
        .agg(
            F.sum("good").alias("good"),
            F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias(
                "good_rejected"
            ),
            F.sum(F.when(is_rejected, F.col("bad")).otherwise(0)).alias("bad_rejected"),
        )
    )
    n_strata = histogram.agg(F.count_distinct(F.struct("stratum"))).scalar()
    p_value = binomial_p_value(F.col("good_rejected"), F.col("good"), risk)
    certified = rejection_counts.withColumn("p_value", p_value).filter(
        F.col("p_value") * n_strata <= 1 - confidence
    )
    rank_window = Window.partitionBy("stratum").orderBy(F.desc("bad_rejected"), "rung")
    cutoffs = (
        (lenient + (strict - lenient) * F.col("rung") / RUNGS).alias(name)
        for name, (lenient, strict) in cutoff_ranges.items()
    )
    selected = certified.withColumn("choice", F.row_number().over(rank_window)).filter(
        "choice = 1"
    )
    return selected.drop("choice").withColumn("cutoffs", F.struct(*cutoffs))


def apply_cutoffs(
    statistics: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    cutoff_ranges: CutoffRanges = CUTOFF_RANGES,
) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to every row from ``with_statistics``, including duplicates.

    Null and empty texts fail the base rules. Strata without cutoffs use only the base rules.
    Existing columns with these names are overwritten, and empty input gives an empty result.
    """
    docs = statistics.drop("base_failed", "kept").select(
        F.struct("*").alias("row"),
        F.col(stratum).alias("own_stratum"),
        fails_base_rules().alias("base_failed"),
        _first_rejecting_rung(cutoff_ranges).alias("first"),
    )
    levels = broadcast_if_small(cutoffs.select("stratum", "rung"))
    joined = docs.join(
        levels, F.col("own_stratum").eqNullSafe(F.col("stratum")), "left"
    )
    passes = F.col("first") > F.coalesce("rung", F.lit(-1))
    return joined.select(
        "row.*", "base_failed", (~F.col("base_failed") & passes).alias("kept")
    )
