"""Entry points that run each operator and job given a Spark session and a standard data directory.

Queries that write output take an ``output_dir``, which defaults to a new subdirectory of the
session's shared checkpoint directory. Queries that can be expressed in SQL are paired with a DuckDB
reference query, written for clarity rather than scale, that the tests compare results against.
"""
