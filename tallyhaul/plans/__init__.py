"""Batch jobs, organized by subject area.

Each module exposes its logic both as reusable DataFrame transformations and as ready-to-run queries that take a
SparkSession and the directory of the source tables.
"""
