"""Predefined analyses over a directory of archived tables. Each takes ``(spark, data_dir)``.

Plans only connect tables to jobs and operators, which contain the logic. Plans for file-based
jobs restore the archived files, run the job and return its output. All output is written to new
paths in the cluster's shared directory.

Each ``*_sql`` module defines the expected results of the corresponding plans as DuckDB reference
queries. The tests compare the plans against these queries.
"""
