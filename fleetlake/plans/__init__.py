"""The named jobs.  Each is a function ``(spark, data_dir) -> DataFrame`` over the landed
tables in ``data_dir``; parameters have the defaults the jobs run with in production.

Where a job's result can be stated in SQL, the module keeps that statement next to the
job as a ``*_SQL`` constant (DuckDB dialect, over the tables as views of the same names);
the test suite checks the job against it.
"""
