"""Runnable jobs: each takes ``(spark, data_dir)`` plus keyword parameters.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that publish
write below ``table_root`` (default: ``<warehouse>/marquee``) and return the
rows read back from what they wrote.
"""
