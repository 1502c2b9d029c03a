"""Batch jobs. Each takes a session and a source folder, and returns its result as a DataFrame.

Jobs that write tables also take an ``output`` folder and return the data published there.
If it is omitted, they publish to a new folder under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job is its DuckDB reference implementation; the tests compare the two.
"""
