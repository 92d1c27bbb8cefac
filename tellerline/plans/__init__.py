"""Batch jobs. Each takes a SparkSession and a source for the bank's tables, and returns a DataFrame."""
