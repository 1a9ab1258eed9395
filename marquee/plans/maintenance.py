"""Table maintenance and recovery jobs for published report tables.

* :func:`compact_partitions` rewrites small files into about
  ``target_bytes``-sized files;
* :func:`cluster_partitions` re-lays rows out by a lookup key so each file
  holds one key range;
* :func:`resume_daily_backfill` finishes an interrupted daily backfill;
* :func:`rerun_late_days` republishes days that received late rows;
* :func:`restate_leaderboards` does so for every day and lists who moved;
* :func:`publish_with_new_column` adds a column going forward.

Rewrites are staged in a fresh folder first and swapped in with a dynamic
partition overwrite, so a failure midway leaves the table readable with its
previous rows; partitions outside the chosen periods keep their files.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import MICROS_PER_DAY, utc_day
from marquee.operators.changes import changed_entries, list_entries
from marquee.operators.viewing import valid_duration
from marquee.plans import reports
from marquee.plans.publish import read_report_table, write_partition, write_partitions
from marquee.plans.storage import data_files, partition_folders, partition_path, remove_own_folder
from marquee.session import scratch_path


def _chosen(spark: SparkSession, table_path: str, column: str, periods) -> list[str]:
    present = partition_folders(spark, table_path, column)
    if periods is None:
        return present
    wanted = {p.isoformat() if isinstance(p, dt.date) else str(p) for p in periods}
    return [p for p in present if p in wanted]


def _swap_in(df: DataFrame, table_path: str, column: str,
             lay_out: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
    """Stage ``df`` (read from ``table_path``) and overwrite its partitions from the copy.

    ``lay_out`` arranges the rows of the final files.  The staged copy is removed
    only after the swap, so a failure midway loses nothing.
    """
    spark = df.sparkSession
    staging = scratch_path(spark, "rewrite")
    df.write.mode("overwrite").partitionBy(column).parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging).select(*df.columns)
    (lay_out(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(table_path))
    remove_own_folder(spark, staging)


def compact_partitions(spark: SparkSession, table_path: str, column: str, periods=None,
                       target_bytes: int = 128 * 1024 * 1024) -> dict[str, int]:
    """Rewrite each chosen partition into ``ceil(bytes / target_bytes)`` files or fewer.

    Rows are spread by a hash salt in ``[0, files)`` per partition when the final files
    are written, so one task writes each file, however large it is, and the rows
    themselves are untouched.  Returns the planned file count per partition.
    """
    chosen = _chosen(spark, table_path, column, periods)
    if not chosen:
        return {}
    plan = {}
    for value in chosen:
        size = sum(s for _, s in data_files(spark, partition_path(table_path, column, value)))
        plan[value] = max(1, math.ceil(size / target_bytes))
    table = read_report_table(spark, table_path)
    rows = table.filter(F.col(column).cast("string").isin(*chosen))
    files = F.element_at(F.create_map(*[x for v, n in plan.items() for x in (F.lit(v), F.lit(n))]),
                         F.col(column).cast("string"))
    salt = F.pmod(F.xxhash64(*table.columns), files)
    _swap_in(rows, table_path, column, lambda staged: staged.repartition(sum(plan.values()), F.col(column), salt))
    return plan


def cluster_partitions(spark: SparkSession, table_path: str, column: str, key: str,
                       periods=None, rows_per_file: int = 1_000_000) -> list[str]:
    """Sort each chosen partition by ``key`` into files with disjoint key ranges.

    Range partitioning on (period, key) never splits one key value, so files
    of a partition cover non-overlapping, sorted key ranges.
    """
    chosen = _chosen(spark, table_path, column, periods)
    if not chosen:
        return []
    rows = read_report_table(spark, table_path).filter(F.col(column).cast("string").isin(*chosen))
    n_files = max(len(chosen), math.ceil(rows.count() / rows_per_file))
    _swap_in(rows, table_path, column, lambda staged: staged.repartitionByRange(n_files, column, key)
             .sortWithinPartitions(column, key))
    return chosen


def publish_with_new_column(df: DataFrame, table_path: str, column: str, period) -> DataFrame:
    """Write one period whose rows carry columns the table lacks, then read the
    whole table with merged schemas: older periods read the new columns as NULL."""
    write_partition(df, table_path, column, period)
    return read_report_table(df.sparkSession, table_path, merge_schema=True)


def weekly_with_distinct_viewers(sessions: DataFrame, catalog: DataFrame,
                                 week_start_date: dt.date, top_n: int | None = None) -> DataFrame:
    """Weekly ranking plus distinct non-NULL viewers per title in the week's rows."""
    end = week_start_date + dt.timedelta(days=7)
    rows = sessions.filter((F.col("session_date") >= F.lit(week_start_date))
                           & (F.col("session_date") < F.lit(end))
                           & F.col("session_id").isNotNull() & F.col("content_id").isNotNull())
    viewers = rows.groupBy("content_id").agg(F.countDistinct("subscriber_id").alias("distinct_viewers"))
    ranked = reports.weekly_top_content(sessions, catalog, week_start_date, top_n)
    return ranked.join(viewers, "content_id", "left").select(*reports.WEEKLY_COLUMNS,
                                                           "distinct_viewers")


# ---------------------------------------------------------------- recovery

_FIXED_DAILY = [c for c in reports.DAILY_COLUMNS if c != "pipeline_run_ts"]


def _day_contents(df: DataFrame) -> dict[dt.date, tuple]:
    """What each day of the daily table holds, but for the run time, as something to compare."""
    rows = df.groupBy("run_date").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum(F.pmod(F.xxhash64(*_FIXED_DAILY), F.lit(2_147_483_647))).alias("h"))
    return {r["run_date"]: (r["n"], r["h"]) for r in rows.collect()}


def resume_daily_backfill(profiles: DataFrame, sessions: DataFrame, start: dt.date,
                          end: dt.date, table_path: str, top_n: int = 10,
                          ties: str = "shared") -> list[dt.date]:
    """Finish an interrupted daily backfill of ``[start, end]``.

    The whole range is recomputed (a top-N per day is cheap) and compared,
    day by day and as a multiset of the fixed columns, with what the table
    holds; only days that are missing, partial or stale are rewritten, each
    wholly.  Returns the rewritten days.
    """
    spark = profiles.sparkSession
    fresh = reports.top_subscribers_periods(profiles, sessions, start, end, top_n, ties)
    fresh = fresh.persist()
    try:
        existing_days = set(partition_folders(spark, table_path, "run_date"))
        if existing_days:
            held = read_report_table(spark, table_path).filter(
                (F.col("run_date") >= F.lit(start)) & (F.col("run_date") <= F.lit(end)))
            old = _day_contents(held)
        else:
            old = {}
        new = _day_contents(fresh)
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        redo = [d for d in days if old.get(d) != new.get(d)]
        if redo:
            write_partitions(fresh.filter(F.col("run_date").isin(*redo)), table_path,
                             "run_date", redo, cluster_by="subscriber_id")
        return redo
    finally:
        fresh.unpersist()


def days_needing_rerun(sessions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """UTC days with a valid row ingested after ``cutoff``."""
    late = sessions.filter((F.col("ingested_at") > F.lit(cutoff)) & valid_duration(True)
                           & F.col("subscriber_id").isNotNull())
    return late.select(utc_day("session_start").alias("run_date")).distinct()


def rerun_late_days(profiles: DataFrame, sessions: DataFrame, cutoff: dt.datetime,
                    table_path: str, top_n: int = 10, ties: str = "shared"
                    ) -> tuple[list[dt.date], DataFrame]:
    """Republish the daily leaderboard of every day that got late rows after ``cutoff``.

    Returns the rerun days and their fresh rows; other days stay untouched.
    """
    days = sorted(r[0] for r in days_needing_rerun(sessions, cutoff).collect())
    if not days:
        return [], reports.top_subscribers(profiles, sessions, dt.date(1970, 1, 1)).limit(0)
    fresh = reports.top_subscribers_periods(profiles, sessions, days[0], days[-1], top_n, ties)
    fresh = fresh.filter(F.col("run_date").isin(*days)).persist()
    try:
        write_partitions(fresh, table_path, "run_date", days, cluster_by="subscriber_id")
    finally:
        fresh.unpersist()
    return days, fresh


def seen_by_scheduled_run(sessions: DataFrame, run_hour: int = 7) -> Column:
    """Whether a row had arrived when the report of its UTC day ran, at ``run_hour`` the next morning."""
    after_midnight = (24 + run_hour) * 3_600_000_000
    return F.col("ingested_at") <= F.timestamp_micros(
        F.unix_date(utc_day("session_start")).cast("bigint") * MICROS_PER_DAY + after_midnight)


def restate_leaderboards(profiles: DataFrame, sessions: DataFrame, table_path: str, top_n: int = 10,
                         run_hour: int = 7) -> DataFrame:
    """Rerun the daily leaderboard where rows came in after its scheduled run, and tell what changed.

    Only days with such rows are computed, and of these only days that turn out different are
    written. Returns ``(run_date, subscriber_id, change, old_position, new_position, old_minutes,
    new_minutes)`` for every subscriber whose first position or minutes differ from what was
    published, with change entered, left or changed.
    """
    spark = profiles.sparkSession
    late = sessions.filter(~seen_by_scheduled_run(sessions, run_hour) & valid_duration(True) & F.col("subscriber_id").isNotNull())
    days = sorted(r[0] for r in late.select(utc_day("session_start")).distinct().collect())
    chosen = F.col("run_date").isin(*days)
    first, last = (days[0], days[-1]) if days else (dt.date(1970, 1, 1),) * 2
    fresh = reports.top_subscribers_periods(profiles, sessions, first, last, top_n).filter(chosen).persist()
    try:
        published = read_report_table(spark, table_path, fresh.schema).filter(chosen)
        entries = lambda df: list_entries(df.withColumnRenamed("total_watch_time_minutes", "minutes"),
                                          ["run_date", "subscriber_id"], "row_num", ["minutes"])
        found = scratch_path(spark, "restated")
        changed_entries(entries(published), entries(fresh), ["run_date", "subscriber_id"]).write.parquet(found)
        old, new = _day_contents(published), _day_contents(fresh)
        stale = [d for d in days if old.get(d) != new.get(d)]
        if stale:
            write_partitions(fresh.filter(F.col("run_date").isin(*stale)), table_path, "run_date", stale,
                             cluster_by="subscriber_id")
    finally:
        fresh.unpersist()
    return spark.read.parquet(found)
