"""Read-only reports on the raw tables and workspace contents."""

from pyspark.sql import DataFrame

from keepwell.models import calibration, evaluation, explain, scoring
from keepwell.models.trees import Ensemble
from keepwell.operators import (
    inputs,
    metrics,
    model_records,
    monitoring,
    profiles,
    quality,
    requests,
)
from keepwell.operators.deliveries import summarize_daily_deliveries
from keepwell.operators.features import build_feature_groups
from keepwell.operators.monitoring import RUN
from keepwell.operators.payments import order_transactions
from keepwell.plans.features import input_shapes
from keepwell.plans.workflow import stage_records
from keepwell.settings import FeatureDates
from keepwell.sources.raw import RawTables
from keepwell.sources.workspace import Workspace


class Reports:
    """Expose one report per public method. Model reports use the stored feature table and the saved models."""

    def __init__(
        self, raw: RawTables, workspace: Workspace, dates: FeatureDates = FeatureDates()
    ):
        self.raw = raw
        self.workspace = workspace
        self.dates = dates

    @classmethod
    def catalogue(cls) -> dict[str, str]:
        """Map each report's method name to its docstring."""
        methods = {name: value for name, value in vars(cls).items() if callable(value)}
        return {
            name: method.__doc__
            for name, method in methods.items()
            if not name.startswith("_")
        }

    def table_shapes(self) -> DataFrame:
        """Row and column counts of the raw inputs."""
        return input_shapes(self.raw)

    def raw_data_quality(self) -> DataFrame:
        """Number of raw rows modified or dropped by each cleaning rule."""
        return quality.raw_data_quality(self.raw.activity(), self.dates)

    def join_coverage(self) -> DataFrame:
        """Join coverage of labelled subscribers for each feature group."""
        return quality.join_coverage(
            self.raw.read("train_labels"),
            build_feature_groups(self.raw.activity(), self.dates),
        )

    def payment_history(self) -> DataFrame:
        """Raw payments with their per-subscriber sequence number and cleaning status."""
        return order_transactions(self.raw.read("payments"))

    def active_subscribers(self) -> DataFrame:
        """Approximate daily and trailing 30-day active subscriber counts."""
        return profiles.approx_active_subscribers(self.raw.read("user_logs"))

    def usage_quantiles(self) -> DataFrame:
        """Approximate monthly quantiles of raw listening seconds."""
        return profiles.approx_usage_quantiles(self.raw.read("user_logs"))

    def deliveries(self) -> DataFrame:
        """Counts of ingested files and accepted and rejected rows, per dataset and day."""
        return summarize_daily_deliveries(self.workspace.delivered.audit.read())

    def feature_columns(self) -> DataFrame:
        """Eligibility of each feature column as a model input, with exclusion reasons."""
        return inputs.screen_feature_columns(self._features())

    def feature_profile(self) -> DataFrame:
        """Summary statistics for each numeric feature, overall and by label."""
        return profiles.feature_profile(self._features())

    def feature_bins(self) -> DataFrame:
        """Approximate equal-frequency bin edges for each numeric feature."""
        return profiles.approx_feature_bins(self._features())

    def workflow_stages(self) -> DataFrame:
        """Final status of each workflow stage attempt."""
        return stage_records(self.workspace).read()

    def runs(self) -> DataFrame:
        """Parameters and metrics of each training and cross-validation run."""
        return self.workspace.runs.read()

    def cv_summary(self) -> DataFrame:
        """Summary of each cross-validation run, with the change in mean AUC."""
        return model_records.cv_summary(self.workspace.runs.metrics.read())

    def run_settings(self) -> DataFrame:
        """Hyperparameter sets of the logged runs, ranked by mean log loss."""
        runs = self.workspace.runs
        return model_records.compare_run_settings(
            runs.metrics.read(), runs.params.read()
        )

    def model_info(self) -> DataFrame:
        """Metadata of the latest model for each model name."""
        return model_records.model_info(self.workspace.models.meta.read())

    def feature_importance(self) -> DataFrame:
        """Top features of each model by split count."""
        saved_models = self.workspace.models.saved()
        return model_records.feature_importance(saved_models.meta, saved_models.nodes)

    def saved_models(self) -> DataFrame:
        """Log loss and AUC of each saved model on the current labels."""
        return evaluation.evaluate_models(
            self._features(), self.workspace.models.saved()
        )

    def loss_curves(self) -> DataFrame:
        """Log loss of each model per boosting round, up to the early stopping round."""
        return evaluation.replay_early_stopping(
            self._features(), self.workspace.models.saved()
        )

    def model_comparison(self) -> DataFrame:
        """Changes in subscribers' predicted class between the previous and current models."""
        return evaluation.compare_models(
            self._features(), *self.workspace.models.saved().newest(2)
        )

    def cutoff_leakage(self) -> DataFrame:
        """Subscribers whose features leak post-cutoff activity, and the effect on their scores."""
        return evaluation.cutoff_leakage(
            self.raw.read("train_labels"),
            self.raw.activity(),
            self._model(),
            self.dates,
        )

    def segments(self) -> DataFrame:
        """Churn rate, predicted risk and evaluation metrics by segment."""
        return metrics.segment_metrics(self._scored())

    def thresholds(self) -> DataFrame:
        """Confusion matrix counts, precision and recall at thresholds in steps of 0.01."""
        return metrics.threshold_sweep(self._scored())

    def lift(self) -> DataFrame:
        """Lift and churners captured by risk decile."""
        return metrics.lift_deciles(self._scored())

    def calibrated_scores(self) -> DataFrame:
        """Churn probability per subscriber, calibrated to the observed churn rates."""
        return calibration.calibrate_scores(self._features(), self._model())

    def impacts(self) -> DataFrame:
        """Feature contributions to each subscriber's score."""
        return explain.feature_impacts(self._features(), self._model())

    def top_impacts(self) -> DataFrame:
        """Each subscriber's score with its ten largest feature contributions."""
        return explain.explain_subscribers(self._features(), self._model())

    def impact_ranking(self) -> DataFrame:
        """Features ranked by mean impact on the score."""
        return explain.global_impact_ranking(self._features(), self._model())

    def permutation_importance(self) -> DataFrame:
        """Increase in loss when each feature is permuted."""
        return evaluation.permutation_importance(self._features(), self._model())

    def top_risk(self) -> DataFrame:
        """Top 100 subscribers by churn risk, each with their main risk driver."""
        return explain.top_risk_subscribers(self._features(), self._model())

    def request_skew(self) -> DataFrame:
        """Training-serving skew between the feature table and request values."""
        return requests.request_feature_skew(self._requests(), self._features())

    def unknown_request_keys(self) -> DataFrame:
        """Request keys that are not features of the current model."""
        return requests.unknown_request_keys(
            self._requests(), self._model().feature_names
        )

    def replayed_requests(self) -> DataFrame:
        """Logged single-prediction requests, rescored with the current model."""
        return scoring.replay_logged_requests(self._log(), self._model())

    def daily_predictions(self) -> DataFrame:
        """Daily prediction volume and score statistics."""
        return monitoring.daily_volume(self._log())

    def score_drift(self) -> DataFrame:
        """Score distribution drift between consecutive batch runs."""
        return monitoring.score_drift(self._log())

    def risk_transitions(self) -> DataFrame:
        """Changes in each subscriber's predicted class between batch runs."""
        return monitoring.risk_transitions(self._log())

    def batch_run_quality(self) -> DataFrame:
        """Exact log loss and AUC of each batch run."""
        return metrics.score_metrics(self._labelled_runs(), [RUN])

    def batch_run_calibration(self) -> DataFrame:
        """Predicted versus observed churn rate by score bin for each batch run."""
        return metrics.calibration_table(self._labelled_runs(), [RUN])

    def _features(self) -> DataFrame:
        return self.workspace.read_features()

    def _model(self) -> Ensemble:
        return self.workspace.models.saved().current()

    def _scored(self) -> DataFrame:
        return scoring.score(self._features(), self._model())

    def _requests(self) -> DataFrame:
        return requests.accepted_requests(self.raw.read("api_requests"))

    def _log(self) -> DataFrame:
        return self.workspace.predictions.read()

    def _labelled_runs(self) -> DataFrame:
        return monitoring.labelled_runs(self._log(), self.raw.read("train_labels"))
