"""Batch jobs. Each takes a SparkSession and the source folder, and returns a DataFrame."""
