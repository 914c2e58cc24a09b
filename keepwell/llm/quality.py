"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). A third of the labelled texts is used to fit a cutoff for each
rule. Relaxing all cutoffs in steps gives a sequence of filters whose last level rejects nothing. The remaining
labelled texts form the holdout set: each stratum uses the strictest relaxation level (the ``rung`` column) whose exact
binomial upper bound on the false rejection rate is within the limit. The levels are nested, so fixed-sequence testing
needs no multiple-testing correction. Testing several strata does, and uses the Bonferroni correction.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.llm.batches import quoted_col, unique_column_name, with_fields
from keepwell.llm.joins import broadcast_if_small
from keepwell.llm.quality_signals import with_quality_signals
from keepwell.runtime import materialize
from keepwell.schemas import DOUBLE

# Each rule caps a ratio of two signals, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Ratios and cutoffs are in thousandths.
PER_MILLE = 1000
MAX_RELAXATION_LEVEL = 50
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20


@dataclass(frozen=True)
class RiskParams:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    When fitting cutoffs, rejecting a good document costs ``good_weight`` times as much as accepting a bad one.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    good_weight: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie in (0, 1), and confidence in [0.5, 1)"
            )


class Thresholds(NamedTuple):
    """Fitted ``cutoffs`` per rule, and ``certificates`` for the strata with a relaxation level within the risk limit.

    Each certificate has the ``stratum``, its relaxation level (``rung``), the holdout counts ``good`` and
    ``rejected``, and the upper ``bound`` on the false rejection rate.
    """

    cutoffs: Mapping[str, int]
    certificates: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_column: str,
    risk: RiskParams = RiskParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the signals, ``base_failed``, ``failed_rules`` and ``kept`` for each input row.

    ``labels`` has the id column and ``quality`` (1 for good, 0 for bad); other values and null ids are ignored.
    For calibration, texts are deduplicated within each stratum and count as good if any duplicate is labelled good.
    Null is a valid stratum. Null and empty texts fail the base rules. No other columns are read or returned.
    """
    source_columns = {
        "doc_id": id_column,
        "stratum": stratum_column,
        "text": text_column,
    }
    projected = docs.select(
        *(quoted_col(column).alias(name) for name, column in source_columns.items())
    )
    signals = materialize(
        with_quality_signals(
            projected.withColumn("text_hash", F.xxhash64("text"))
        ).drop("text")
    )
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        quoted_col(id_column).alias("doc_id")
    )
    labelled = signals.join(
        labels_by_doc.agg((F.max("quality") == 1).alias("good")), "doc_id"
    )
    return apply_thresholds(
        signals.drop("text_hash"), calibrate_thresholds(labelled, risk)
    )


def calibrate_thresholds(
    labelled: DataFrame, risk: RiskParams = RiskParams()
) -> Thresholds:
    """Calibrate thresholds on all labelled rows, which need the signals, ``stratum``, ``text_hash`` and ``good``.

    The guarantee covers distinct texts that pass the base rules and follow the same distribution as the labelled data.
    """
    texts = materialize(
        labelled.filter(~_fails_base_rules())
        .groupBy("stratum", "text_hash")
        .agg(
            F.bool_or("good").alias("good"),
            *(F.max(_rule_ratio(rule)).alias(rule) for rule in RULES),
        )
    )
    is_train = F.pmod("text_hash", 3) == 0
    cutoffs = _propose_cutoffs(texts.filter(is_train), risk)
    return Thresholds(
        cutoffs,
        _certify_cutoffs(texts.filter(~is_train & F.col("good")), cutoffs, risk),
    )


def apply_thresholds(signals: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to a DataFrame of signals with a ``stratum`` column.

    The base rules require at least ten words, with at most 20% repeated. A ratio equal to its cutoff passes.
    Strata without a certificate, such as those with too few labels, are checked against the base rules only.
    """
    temp_column = unique_column_name(signals, "certificate")
    levels = broadcast_if_small(
        thresholds.certificates.select(F.struct("stratum", "rung").alias(temp_column))
    )
    joined = signals.join(
        levels, F.col("stratum").eqNullSafe(F.col(f"{temp_column}.stratum")), "left"
    )
    level = F.coalesce(f"{temp_column}.rung", F.lit(MAX_RELAXATION_LEVEL))
    failures = (
        F.when(_min_passing_level(_rule_ratio(rule), cutoff) > level, rule)
        for rule, cutoff in thresholds.cutoffs.items()
    )
    failed_rules = F.array_compact(F.array(*failures).cast("array<string>"))
    passed = ~_fails_base_rules() & (F.size(failed_rules) == 0)
    result = F.struct(
        _fails_base_rules().alias("base_failed"),
        failed_rules.alias("failed_rules"),
        passed.alias("kept"),
    )
    return with_fields(joined, result).drop(temp_column)


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= failures) = alpha, for ``alpha`` up to 0.5."""
    if failures >= trials:
        return 1.0
    # Truncate the sum: at these rates, the lower terms are negligible in double precision.
    counts = np.arange(max(0, failures - 50 - 12 * math.isqrt(failures)), failures + 1)
    log_coeffs = np.array(
        [
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            for k in counts
        ]
    )
    low, high = failures / trials, 1.0
    while low < (rate := (low + high) / 2) < high:
        cdf = np.exp(
            log_coeffs + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _rule_ratio(rule: str) -> Column:
    """Return a rule's ratio in thousandths, rounded up."""
    numerator, denominator = RULES[rule]
    return F.ceil(PER_MILLE * F.col(numerator) / F.greatest(denominator, F.lit(1)))


def _min_passing_level(ratio: Column, cutoff: int) -> Column:
    """Return the strictest level that ``ratio`` passes. Level 0 uses ``cutoff``; the last level accepts any ratio."""
    return F.greatest(
        F.ceil(MAX_RELAXATION_LEVEL * (ratio - cutoff) / (PER_MILLE - cutoff)), F.lit(0)
    )


def _propose_cutoffs(texts: DataFrame, risk: RiskParams) -> dict[str, int]:
    """Return the median gain-maximizing cutoff for each rule with a positive gain.

    Gain is the number of bad texts rejected minus the weighted number of good texts rejected.
    """
    ratios = texts.unpivot("good", list(RULES), "rule", "share")
    # Safe to collect: there is at most one row per rule and per-mille value.
    scores = ratios.groupBy("rule", "share").agg(
        F.sum(F.when(F.col("good"), -risk.good_weight).otherwise(1))
    )
    histograms = {rule: np.zeros(PER_MILLE + 1) for rule in RULES}
    for rule, ratio, score in scores.collect():
        histograms[rule][ratio] = score
    gains = {rule: score.sum() - score.cumsum() for rule, score in histograms.items()}
    best_cutoffs = {
        rule: np.flatnonzero(gain == gain.max())
        for rule, gain in gains.items()
        if gain.max() > 0
    }
    return {
        rule: int(cutoffs[len(cutoffs) // 2]) for rule, cutoffs in best_cutoffs.items()
    }


def _certify_cutoffs(
    good_texts: DataFrame, cutoffs: Mapping[str, int], risk: RiskParams
) -> DataFrame:
    min_level = F.array_max(
        F.array(
            F.lit(0),
            *(
                _min_passing_level(F.col(rule), cutoff)
                for rule, cutoff in cutoffs.items()
            ),
        )
    )
    level_counts = materialize(
        good_texts.groupBy("stratum", min_level.alias("needed")).count()
    )
    alpha = (1 - risk.confidence) / max(
        level_counts.select("stratum").distinct().count(), 1
    )

    def compute_bounds(n_rejected: pa.Array, n_good: pa.Array) -> pa.Array:
        count_pairs = list(zip(n_rejected.to_pylist(), n_good.to_pylist()))
        bounds = {pair: binomial_upper_bound(*pair, alpha) for pair in set(count_pairs)}
        return pa.array(map(bounds.get, count_pairs), pa.float64())

    return (
        level_counts.withColumn(
            "rung", F.explode(F.sequence(F.lit(0), F.lit(MAX_RELAXATION_LEVEL - 1)))
        )
        .groupBy("stratum", "rung")
        .agg(
            F.sum("count").alias("good"),
            F.sum(F.expr("if(needed > rung, count, 0)")).alias("rejected"),
        )
        .transform(
            with_fields,
            F.struct(
                F.arrow_udf(compute_bounds, DOUBLE)("rejected", "good").alias("bound")
            ),
        )
        .filter(F.col("bound") <= risk.max_false_rejection)
        .groupBy("stratum")
        .agg(F.min(F.struct("rung", "good", "rejected", "bound")).alias("strictest"))
        .select("stratum", "strictest.*")
    )
