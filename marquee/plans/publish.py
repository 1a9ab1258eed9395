"""Publishing report periods into path-based, date-partitioned Parquet tables.

A report table is a folder with one ``<column>=<YYYY-MM-DD>`` sub-folder per
period.  Writes replace whole periods and nothing else:

* :func:`write_partition` overwrites one period folder, also with zero rows,
  so rerunning a period is idempotent and an empty rerun clears it;
* :func:`write_partitions` replaces the periods present in the data with one
  dynamic-overwrite job (other periods are untouched) and then clears the
  requested periods that produced no rows.

:func:`gated_publish` is the common flow: materialise once (memory and disk),
evaluate the gates, abort before writing on a blocking failure, write, read
the period back and reconcile the row count, and return a summary row.
"""

from __future__ import annotations

import datetime as dt
import math
import warnings
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.plans.storage import partition_path, partition_value, path_exists

DEFAULT_ROWS_PER_FILE = 1_000_000


class GateFailure(RuntimeError):
    """A blocking gate failed; nothing was written."""

    def __init__(self, message: str, summary: "PublishSummary"):
        super().__init__(message)
        self.summary = summary


class ReconcileFailure(RuntimeError):
    """The period read back after the write holds a different row count."""


class SchemaMismatch(RuntimeError):
    """The rows to write do not match the existing table's names and types."""


@dataclass(frozen=True)
class GateResult:
    name: str
    severity: str  # "fail" or "warn"
    passed: bool
    observed: int | None = None

    @property
    def blocking(self) -> bool:
        return self.severity == "fail" and not self.passed


@dataclass
class PublishSummary:
    table: str
    period: dt.date | None
    rows_written: int | None
    status: str
    gates: list[GateResult] = field(default_factory=list)

    def as_row(self) -> tuple:
        return (self.table, self.period, self.rows_written, self.status)


SUMMARY_SCHEMA = "table string, period date, rows_written bigint, status string"


def _file_count(rows: int, rows_per_file: int) -> int:
    return max(1, math.ceil(rows / rows_per_file))


def counted_rows(df: DataFrame, column: str, value) -> int:
    """Number of rows, all of which must belong to the period ``value``."""
    rows, stray = df.agg(F.count(F.lit(1)), F.count_if(~F.col(column).eqNullSafe(F.lit(value)))).first()
    if stray:
        raise ValueError(f"rows outside {column}={partition_value(value)} refused")
    return rows


def write_partition(df: DataFrame, table_path: str, column: str, value,
                    cluster_by: str | None = None, rows: int | None = None,
                    rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> None:
    """Overwrite exactly the ``column=value`` period, also when ``df`` is empty.

    Rows stamped with another period are rejected; ``rows`` is their number when
    :func:`counted_rows` has checked them before.  With ``cluster_by`` the
    period's files are range-partitioned and sorted by that key, so a key
    lookup touches few files.
    """
    if rows is None:
        rows = counted_rows(df, column, value)
    n_files = _file_count(rows, rows_per_file)
    if not rows:
        df.limit(0).drop(column).write.mode("overwrite").parquet(partition_path(table_path, column, value))
        return
    if cluster_by:
        df = df.repartitionByRange(n_files, cluster_by).sortWithinPartitions(cluster_by)
    else:
        df = df.repartition(n_files)
    # The old files go when the new ones are complete.
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(table_path))


def write_partitions(df: DataFrame, table_path: str, column: str, values: Sequence,
                     cluster_by: str | None = None) -> list:
    """Replace every requested period in one job; clear those without rows.

    Returns the requested periods that received no rows.
    """
    wanted = [partition_value(v) for v in values]
    present = {partition_value(r[0]) for r in df.select(column).distinct().collect()}
    extra = present - set(wanted)
    if extra:
        raise ValueError(f"rows outside the requested periods refused: {sorted(extra)[:5]}")
    ordered = [F.col(column), F.col(cluster_by)] if cluster_by else [F.col(column)]
    if present:
        (df.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(table_path))
    empty = [v for v, w in zip(values, wanted) if w not in present]
    for v in empty:
        df.limit(0).drop(column).write.mode("overwrite").parquet(
            partition_path(table_path, column, v))
    return empty


def read_report_table(spark: SparkSession, table_path: str, schema: StructType | None = None,
                      merge_schema: bool = False) -> DataFrame:
    """Read a whole report table; ``merge_schema`` lets older periods lack new columns."""
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        df = reader.schema(schema).parquet(table_path)
        return df.select(*schema.fieldNames())
    return reader.parquet(table_path)


def read_partition(spark: SparkSession, table_path: str, column: str, value,
                   schema: StructType) -> DataFrame:
    """Read one period of a report table (partition-pruned), columns in ``schema`` order."""
    return (spark.read.schema(schema).option("basePath", table_path)
            .parquet(partition_path(table_path, column, value))
            .select(*schema.fieldNames()))


def schema_guard(df: DataFrame, table_path: str) -> None:
    """Refuse the write when names or types differ from the existing table."""
    spark = df.sparkSession
    if not path_exists(spark, table_path):
        return
    try:
        existing = spark.read.parquet(table_path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a table without files has no schema to protect
            return
        raise
    theirs = sorted((f.name, f.dataType.simpleString()) for f in existing.fields)
    ours = sorted((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    if theirs != ours:
        raise SchemaMismatch(f"schema of {table_path} is {theirs}, rows have {ours}")


def reconcile(spark: SparkSession, table_path: str, column: str, value, schema: StructType,
              expected: int) -> int:
    """Re-read the period; raise when its row count differs from ``expected``."""
    written = read_partition(spark, table_path, column, value, schema).count()
    if written != expected:
        raise ReconcileFailure(
            f"{table_path} {column}={partition_value(value)}: expected {expected}, read {written}")
    return written


Gate = Callable[[DataFrame, int], list[GateResult]]


def gated_publish(df: DataFrame, table_path: str, column: str, period,
                  gates: Gate | None = None, cluster_by: str | None = None,
                  guard_schema: bool = False) -> PublishSummary:
    """Materialise, check, write one period, read back and reconcile.

    Raises :class:`GateFailure` (nothing written) on a blocking gate and
    :class:`ReconcileFailure` when the read-back count differs.
    """
    spark = df.sparkSession
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = counted_rows(cached, column, period)
        results = gates(cached, rows) if gates else []
        failed = [g for g in results if g.blocking]
        if failed:
            summary = PublishSummary(table_path, period, None, "failed_gate", results)
            raise GateFailure("blocking gate failed: " + ", ".join(g.name for g in failed), summary)
        if guard_schema:
            schema_guard(cached, table_path)
        write_partition(cached, table_path, column, period, cluster_by=cluster_by, rows=rows)
        reconcile(spark, table_path, column, period, df.schema, rows)
        warned = [g.name for g in results if not g.passed]
        if warned:
            warnings.warn(f"{column}={partition_value(period)} was written, but did not pass: {', '.join(warned)}")
        return PublishSummary(table_path, period, rows,
                              "success_with_warnings" if warned else "success", results)
    finally:
        cached.unpersist()
