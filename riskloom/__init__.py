"""Loan-default analytics on Spark: from raw feeds to features, models, monitoring and retraining."""

__version__ = "0.1.0"
