"""Score feature rows and requests. Scoring is a narrow transformation: rows are not shuffled or collected."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.functions.probability import THRESHOLD, is_predicted_churn, sigmoid
from keepwell.models import kernels
from keepwell.models.batches import map_rows_to_scalar
from keepwell.models.node_table import ModelRegistry
from keepwell.models.trees import Columns, Ensemble
from keepwell.operators.frames import evaluate_once, union_all
from keepwell.operators.inputs import input_array
from keepwell.operators.requests import (
    align_features,
    is_accepted,
    parse_logged_requests,
)
from keepwell.schemas import PREDICTION, PROBABILITY

NO_MODEL = "no_model"


class ScoringResult(NamedTuple):
    """Requests split into ``scored`` (with a ``model_id``) and ``unserved`` (with a ``reject_reason``)."""

    scored: DataFrame
    unserved: DataFrame


def log_odds_column(
    features: DataFrame, model: Ensemble, feature_names: Sequence[str] | None = None
) -> Column:
    """Return each row's log-odds. Models given the same ``feature_names`` superset share one input transfer."""
    feature_names = model.feature_names if feature_names is None else feature_names
    return map_rows_to_scalar(
        input_array(features, feature_names),
        feature_names,
        lambda columns, rows: kernels.predict_log_odds(model.trees, columns, rows),
    )


def predict_probability(
    features: DataFrame, model: Ensemble, feature_names: Sequence[str] | None = None
) -> Column:
    """Return each row's churn probability."""
    return sigmoid(log_odds_column(features, model, feature_names))


def get_required_inputs(models: Sequence[Ensemble]) -> list[str]:
    """Return the sorted union of the models' feature names."""
    return sorted({name for model in models for name in model.feature_names})


def apply_threshold(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``churn_prediction``: 1 if the probability is at or above the threshold, otherwise 0."""
    return scored.withColumn(
        PREDICTION, is_predicted_churn(F.col(PROBABILITY), threshold).cast("int")
    )


def score(features: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``churn_probability`` and ``churn_prediction`` to feature rows."""
    return apply_threshold(
        features.withColumn(PROBABILITY, predict_probability(features, model))
    )


def score_with_models(
    features: DataFrame, models: Sequence[Ensemble], *passthrough_cols: str
) -> DataFrame:
    """Return ``model_id`` and ``churn_probability`` for each feature row and model, computed in a single pass."""
    feature_names = get_required_inputs(models)
    scores = (
        F.struct(
            F.lit(model.model_id).cast("bigint").alias("model_id"),
            predict_probability(features, model, feature_names).alias(PROBABILITY),
        )
        for model in models
    )
    return features.select(*passthrough_cols, F.array(*scores).alias("scores")).select(
        *passthrough_cols, F.inline("scores")
    )


def score_requests(requests: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``churn_probability`` and ``churn_prediction`` to rows with a sparse ``features`` map."""
    return score(align_features(requests, model.feature_names), model).drop(
        *model.feature_names
    )


def _model_id_as_of(meta: DataFrame, timestamp_col: str) -> Column:
    """Look up the ID of the latest model as of ``timestamp_col`` in an array literal with one entry per model."""
    timeline = sorted(meta.select(F.unix_micros("trained_at"), "model_id").collect())
    trained_at = F.lit([micros for micros, _ in timeline]).cast("array<bigint>")
    model_ids = F.lit([model_id for _, model_id in timeline]).cast("array<bigint>")
    return F.get(
        model_ids,
        F.size(
            F.filter(trained_at, lambda micros: micros <= F.unix_micros(timestamp_col))
        )
        - 1,
    )


def _score_with_assigned_model(
    requests: DataFrame, models: Sequence[Ensemble]
) -> DataFrame:
    """Score each request whose ``model_id`` is in ``models`` with its assigned model, in a single pass."""
    feature_names = get_required_inputs(models)

    def predict_batch(columns: Columns, rows: int) -> np.ndarray:
        scores = np.zeros(rows)
        for model_pos in np.unique(columns["_model"]):
            row_indices = np.flatnonzero(columns["_model"] == model_pos)
            inputs = {name: columns[name][row_indices] for name in feature_names}
            scores[row_indices] = kernels.predict_log_odds(
                models[int(model_pos) - 1].trees, inputs, len(row_indices)
            )
        return scores

    model_pos = F.array_position(
        F.lit([model.model_id for model in models]).cast("array<bigint>"),
        F.col("model_id"),
    )
    aligned_df = align_features(requests.filter(model_pos > 0), feature_names)
    scores = map_rows_to_scalar(
        F.array_append(input_array(aligned_df, feature_names), model_pos),
        (*feature_names, "_model"),
        predict_batch,
    )
    return aligned_df.select(*requests.columns, sigmoid(scores).alias(PROBABILITY))


def score_point_in_time(requests: DataFrame, registry: ModelRegistry) -> ScoringResult:
    """Score each validated request with the model that was active when it was received.

    A late or replayed request therefore gets the same prediction as one processed on time. ``requests`` is read
    more than once, so materialize it first.
    """
    model_id = F.col("model_id")
    routed_df = evaluate_once(
        requests,
        model_id=F.when(is_accepted(), _model_id_as_of(registry.meta, "received_at")),
    )
    required_model_ids = [
        row.model_id for row in routed_df.select(model_id).dropna().distinct().collect()
    ]
    model_batches = registry.groups(required_model_ids) if required_model_ids else [[]]
    return ScoringResult(
        apply_threshold(
            union_all(
                _score_with_assigned_model(routed_df, models)
                for models in model_batches
            )
        ),
        routed_df.filter(model_id.isNull()).fillna(NO_MODEL, "reject_reason"),
    )


def replay_logged_requests(prediction_log: DataFrame, model: Ensemble) -> DataFrame:
    """Rescore the single requests in a prediction log to find which past predictions ``model`` would change."""
    return score_requests(parse_logged_requests(prediction_log), model).select(
        "log_id",
        F.col("probability").alias("logged_probability"),
        F.col(PROBABILITY).alias("new_probability"),
        F.col(PREDICTION).alias("new_prediction"),
        (F.col(PREDICTION) != F.col("prediction")).alias("class_changed"),
    )
