"""Reading the report inputs.

Inputs are plain Parquet tables, one folder or file per table, or tables of
the session catalog.  Reads stay lazy so Catalyst can push the report filters
and column choices into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Column names used under other spellings by older job versions, mapped to the
# canonical names the operators expect.
CANONICAL_NAMES = {
    "plan": "subscription_plan",
    "session_start_date": "session_date",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, root: str, namespace: str, names: Iterable[str]) -> None:
    """Make the tables below ``root`` readable as ``<namespace>.<name>``, creating the namespace.

    Only their names enter the catalog; dropping one leaves its files.
    """
    spark.sql(f"create database if not exists {namespace}")
    for name in names:
        spark.catalog.createTable(f"{namespace}.{name}", path=f"{root.rstrip('/')}/{name}.parquet", source="parquet")


def table_scan(spark: SparkSession, name: str, namespace: str | None = None,
               rename: Mapping[str, str] | None = None) -> DataFrame:
    """Read a catalog table by name, optionally qualified, with canonical columns.

    ``rename`` maps source column names to the names the operators use; the
    default maps the known legacy spellings when they occur.
    """
    qualified = f"{namespace}.{name}" if namespace else name
    df = spark.table(qualified)
    mapping = dict(CANONICAL_NAMES if rename is None else rename)
    present = {old: new for old, new in mapping.items()
               if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(present) if present else df


def parameterized_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
                      params: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``sql`` over ``tables`` registered as temporary views.

    Parameters are bound by Spark as named markers (``:name``); values are
    never spliced into the text.  A ``None`` binds as NULL.
    """
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    return spark.sql(sql, args=dict(params or {}))
