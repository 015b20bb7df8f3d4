"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, out_dir=None)``, incrementally processes new input files and
returns its output table. Rerun it with the same ``out_dir`` to resume from its checkpoint, or pass
a trigger ``interval`` to keep it running.
"""
