"""Named queries over a data directory of raw Parquet tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write
tables use an optional output directory, defaulting to a scratch directory. If a query has a plain
SQL equivalent, it is defined below the query as NAME_SQL, and tests verify that the results match.
"""
