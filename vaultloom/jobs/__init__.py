"""Built-in jobs that run on a directory of Parquet tables: movie charts, job reviews and addresses.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist tables also
accept a ``warehouse``, which defaults to a new one in the cluster's shared directory.
The ``sql`` directory defines each job's expected output as DuckDB SQL for the tests.
"""
