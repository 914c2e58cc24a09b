"""Train, score, explain and calibrate boosted-tree churn models on DataFrames."""
