"""Structured Streaming ingestion into month-partitioned Parquet tables."""

__all__ = [
]
