"""Batch reports over historical events. Each takes a SparkSession and the directory of the event tables."""
