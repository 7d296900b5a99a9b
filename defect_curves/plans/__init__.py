"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Where a job accepts `statuses`, it lists the warehouse status values for finished projects;
`running` lists the values for in-progress projects.

Each ``_SQL`` constant is a DuckDB reference query over the raw tables for the job above it.
The jobs never run these queries; the tests use them to verify job output.
"""
