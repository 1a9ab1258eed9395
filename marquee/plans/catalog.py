"""Report tables of the session catalog, partitioned by period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.publish import SchemaMismatch

_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _replacing_partitions(spark: SparkSession) -> Iterator[None]:
    """Overwriting inserts replace only the partitions they write (tables take this from the session)."""
    before = spark.conf.get(_OVERWRITE)
    spark.conf.set(_OVERWRITE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE, before)


def create_table(rows: DataFrame, name: str, partition_by: str | None = None) -> None:
    """Create the table with the columns of ``rows`` when there is none, else check that they match."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        writer = rows.limit(0).write.format("parquet")
        (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(name)
    types = lambda df: sorted((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    if types(spark.table(name)) != types(rows):
        raise SchemaMismatch(f"columns of {name} are {types(spark.table(name))}, rows have {types(rows)}")


def append_rows(rows: DataFrame, name: str) -> None:
    create_table(rows, name)
    rows.select(*rows.sparkSession.table(name).columns).write.insertInto(name)


def replace_periods(rows: DataFrame, name: str, column: str, periods: Sequence[dt.date], key: str) -> None:
    """Let the table hold exactly ``rows`` for ``periods``; other periods keep their files.

    Every row belongs to one of the periods. Files are sorted by ``key``.
    """
    spark = rows.sparkSession
    create_table(rows, name, column)
    table = spark.table(name)
    held = {r[0] for r in table.filter(F.col(column).isin(*periods)).select(column).distinct().collect()}
    new = {r[0] for r in rows.select(column).distinct().collect()}
    with _replacing_partitions(spark):
        (rows.select(*table.columns).hint("rebalance", column).sortWithinPartitions(column, key)
         .write.mode("overwrite").insertInto(name))
    for period in sorted(held - new):       # a period that lost all of its rows
        rows.limit(0).drop(column).createOrReplaceTempView("no_rows")
        columns = ", ".join(f"`{c}`" for c in table.columns if c != column)
        spark.sql(f"insert overwrite {name} partition ({column} = date'{period}') select {columns} from no_rows")
