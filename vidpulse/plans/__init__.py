"""The named jobs. Each job is a function ``(spark, tables_dir, **params)``
returning a DataFrame; jobs that persist results take an output path too.

Where a job's result can be stated exactly in SQL, the SQL sits beside it as a
``*_SQL`` constant over views named like the input tables; the test suite runs
it in DuckDB and compares."""
