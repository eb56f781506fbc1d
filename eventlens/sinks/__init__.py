"""Sinks: Parquet tables with exactly-once batch writes."""
