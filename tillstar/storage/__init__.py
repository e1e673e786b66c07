"""Parquet storage layer with writes that are safe to retry after an interrupted job."""
