"""Spark jobs for airfare data.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a job can be expressed in SQL, the sibling ``sql`` module has the equivalent DuckDB query.
"""
