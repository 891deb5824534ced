"""End-to-end runs of the jobs and reports on a directory of input tables (see ``tillhouse.sources.dataset``).

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables do so in a new sandbox
database and read their result back from it; the input directory is never modified. Each module has a matching
``<module>_sql`` with reference queries in DuckDB SQL, which the tests use for expected results.
"""
