"""File-system helpers for path-based tables, through Spark's Hadoop client.

These work on any Hadoop-compatible store (HDFS, object stores, local disk).
The only deletions they perform are of folders created by the same run
(staging copies); report partitions are replaced through Spark's own
overwrite writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def partition_value(value) -> str:
    """Folder spelling of a partition value (dates as YYYY-MM-DD)."""
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10]
    return str(value)


def partition_path(table_path: str, column: str, value) -> str:
    return f"{table_path.rstrip('/')}/{column}={partition_value(value)}"


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Parquet data files directly inside ``folder`` with their sizes."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(".parquet"):
            out.append((status.getPath().toString(), int(status.getLen())))
    return sorted(out)


def partition_folders(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """Values of the partition folders ``column=value`` under a table."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder that this run created (never a caller's path)."""
    fs, p = _fs(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)
