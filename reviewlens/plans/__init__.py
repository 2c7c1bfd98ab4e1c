"""Runnable jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs that write output also take an ``output_dir``.
Rerunning with the same directory resumes or overwrites, as documented by each job. If it is omitted, the job
writes to a new directory on shared storage.

Each module has a companion ``<module>_sql.py`` with DuckDB reference queries for the jobs that can be expressed
in SQL. These queries are not designed to scale; the tests use them to verify job results.
"""
