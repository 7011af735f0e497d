"""Batch jobs. Each takes a SparkSession and a data folder, and returns its result as a DataFrame."""
