"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

They apply the operators, jobs and streams to the lender's tables. Queries that run a job write its
tables to `output` if given, or otherwise to a new directory under `spark.checkpoint.dir`.

Where a query can be expressed in SQL, `sql/` holds a statement named after the function. It is an
independent reference implementation, which the tests run in DuckDB and compare with the query.
"""
