"""Subscriber-retention analytics on PySpark: features, churn models, scoring and monitoring."""

__version__ = "0.2.0"
