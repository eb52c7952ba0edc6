"""Built-in jobs that read their input, apply the operators and publish their output.

Each area has a ``jobs`` module whose functions take ``(spark, data_dir)`` and return the job's
result. ``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write output also take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
