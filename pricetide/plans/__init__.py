"""Predefined queries over a shop data directory.

Each takes a SparkSession and the directory, and returns a DataFrame. Queries that wrap a job run
it against a fresh scratch warehouse and return its output, so the input is never modified.
"""
