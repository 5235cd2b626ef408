"""Retail ETL and reporting jobs built on the rest of the library.

A batch job takes a SparkSession and a directory with one Parquet table for each name in
:data:`tableferry.jobs.tables.TABLE_SCHEMAS`, and returns a DataFrame. The input directory is never
modified: jobs that load data write to a new :class:`~tableferry.jobs.workspace.Workspace` and read
their result back from it.

The ``*_SQL`` constant below a job is the equivalent DuckDB query, used as a reference in tests.
"""
