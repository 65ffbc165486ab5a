"""Catalog jobs: each takes a Spark session and the folder holding the four
line tables, and returns the job's result DataFrame.

Every job module also states its result as DuckDB SQL over the same tables
(the ``*_SQL`` constants), which the tests use as an independent check.
"""
