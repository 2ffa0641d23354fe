"""Predefined queries, each taking a SparkSession and a directory of Parquet tables.

Queries that run a job create a new store in the cluster's shared directory and return the job's
published output. Where a result can be expressed in plain SQL, an equivalent DuckDB statement is
defined next to the query, and the tests compare the two.
"""
