"""A sales warehouse on Spark: ingestion, validation, loading, reports and models."""

__version__ = "0.1.0"
