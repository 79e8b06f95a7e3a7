"""Entry points for all jobs and reports, each taking a SparkSession and a folder of input tables.

Queries that write data use a new scratch workspace and return the data written to it.
"""
