"""Pure Python reference implementations for jobs that cannot be expressed in SQL.

Each function named after a job takes the job's sorted output ``rows`` and ``data_dir``, the
directory of input tables, and asserts that the rows are correct.
"""
