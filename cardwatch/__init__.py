"""A bank's daily card-fraud warehouse on Spark: feed ingestion, fraud rules, alert mart and analytics."""

__version__ = "0.1.0"
