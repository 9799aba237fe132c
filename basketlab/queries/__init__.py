"""Predefined queries, each taking a SparkSession and the folder that contains the input tables.

Queries that write output use a new folder under ``spark.checkpoint.dir``; to choose the location,
call the corresponding function in ``basketlab.jobs``. Where a query can be expressed in plain SQL,
an accompanying ``<NAME>_SQL`` constant holds the DuckDB equivalent, and the tests compare the two.
"""
