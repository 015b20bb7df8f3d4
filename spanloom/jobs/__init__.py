"""Batch jobs that write tables.

Each job takes ``(spark, data_dir, out_dir=None)`` and returns its result read back from storage.
Jobs that share an ``out_dir`` build on each other's output. If it is omitted, the job writes to a
new directory under ``spark.checkpoint.dir``.
"""
