"""Loan-default analytics on Spark: clean, profile, train, explain, score and monitor."""

__version__ = "0.2.0"
