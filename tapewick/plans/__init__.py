"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that run a job use a new working directory and return the job's persisted output.
Where a result can be expressed in SQL, an independent DuckDB reference query is defined above the
function, and the tests check that the two results match.
"""
