"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Any other parameters are optional. A job module's companion ``*_sql`` module holds the DuckDB
reference queries that the tests compare its results against.
"""
