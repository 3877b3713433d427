"""Named jobs over the raw tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``. Jobs that write (stage files,
counter tables, checkpoints) write below ``spark.checkpoint.dir``.
"""
