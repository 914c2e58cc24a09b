"""Training data preparation: model inputs, feature profiles, sampling, splits and class weights."""

from pyspark.sql import DataFrame, SparkSession

from keepwell.operators import inputs, profiles, sampling
from keepwell.queries.features import feature_rows
from keepwell.runtime import materialize
from keepwell.schemas import AGE_GROUP, KEY
from keepwell.sources.raw import RawTables


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("train_labels")


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric feature matrix used for training, cross-validation and scoring."""
    return inputs.build_model_inputs(feature_rows(spark, data_dir))


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text and date columns from the feature table."""
    return inputs.select_model_inputs(feature_rows(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled subscriber's age group as a category code."""
    return inputs.encode_categories(feature_rows(spark, data_dir)).select(
        KEY, AGE_GROUP
    )


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop constant features from the feature matrix."""
    return inputs.drop_constant_columns(materialize(model_inputs(spark, data_dir)))


def screen_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feature table columns are usable as model inputs and why the rest are excluded."""
    return inputs.screen_feature_columns(feature_rows(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric feature, overall and by label."""
    return profiles.feature_profile(feature_rows(spark, data_dir))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 255 approximate quantile bins for each numeric feature."""
    return profiles.approx_feature_bins(feature_rows(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of exactly 10% of the labelled subscribers."""
    return sampling.sample_users(_read_labels(spark, data_dir).select(KEY))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split subscribers into a training set and a 20% holdout, stratified by label."""
    return sampling.stratified_split(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subscribers to five shuffled folds, stratified by label."""
    return sampling.stratified_folds(_read_labels(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row weights that balance the churn and non-churn classes."""
    return sampling.class_weights(_read_labels(spark, data_dir))
