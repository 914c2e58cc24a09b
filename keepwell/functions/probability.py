"""Column expressions for churn probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5
# Lower bound on the true-class probability, which keeps the log loss finite.
LIKELIHOOD_FLOOR = 1e-15
NUM_SCORE_BINS = 10


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def is_predicted_churn(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Check whether the churn probability is at or above the threshold."""
    return probability >= threshold


def negative_log_likelihood(likelihood: Column) -> Column:
    """Compute the per-row log loss from the true-class probability."""
    return 0.0 - F.log(F.greatest(likelihood, F.lit(LIKELIHOOD_FLOOR)))


def row_log_loss(probability: Column, label: Column) -> Column:
    """Compute the per-row log loss from the churn probability and label."""
    return negative_log_likelihood(
        F.when(label == 1, probability).otherwise(1.0 - probability)
    )


def score_bin(probability: Column) -> Column:
    """Assign a probability to an equal-width bin from 0 to 9. A probability of 1 falls in the last bin."""
    return F.least(
        F.floor(probability * NUM_SCORE_BINS), F.lit(NUM_SCORE_BINS - 1)
    ).cast("int")
