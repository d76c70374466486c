"""Built-in jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept an
``output_dir``, which defaults to a new directory in the shared workspace. Jobs that can be
expressed in plain SQL have a reference query in an adjacent ``*_SQL`` constant (DuckDB dialect),
which the tests use to validate the job's result.
"""
