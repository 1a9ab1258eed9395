"""Publishing flows of the four reports: gates, writes and backfills.

Each flow builds its report with :mod:`marquee.plans.reports`, runs the
report's gates on the materialised rows and writes its period(s).  Gate
thresholds are arguments with the reports' usual defaults.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import day_range, mondays_in, month_starts_in, on_utc_day
from marquee.operators.quality import (evaluate_checks, load_check_specs)
from marquee.operators.viewing import valid_duration
from marquee.plans import reports
from marquee.plans.publish import (GateFailure, GateResult, PublishSummary, gated_publish,
                                   read_partition, write_partitions)

REPORT_NAMES = ("churn_inactive", "daily_top_subscribers", "weekly_top_content",
                "monthly_premium_content")


def _count_gate(name: str, rows: int, minimum: int, severity: str) -> GateResult:
    return GateResult(name, severity, rows >= minimum, rows)


# ---------------------------------------------------------------- single periods

def publish_churn(profiles: DataFrame, sessions: DataFrame, run_date: dt.date, table_path: str,
                  threshold_days: int = 30) -> tuple[PublishSummary, DataFrame]:
    """Churn report for one date: zero rows only warns; the period is always written."""
    df = reports.churn_inactive(profiles, sessions, run_date, threshold_days)
    summary = gated_publish(df, table_path, "run_date", run_date,
                            gates=lambda d, n: [_count_gate("empty_result_warns", n, 1, "warn")])
    return summary, read_partition(df.sparkSession, table_path, "run_date", run_date, df.schema)


def daily_source_rows(sessions: DataFrame, run_date: dt.date) -> int:
    return sessions.filter(on_utc_day("session_start", run_date) & valid_duration(True)).count()


def publish_daily(profiles: DataFrame, sessions: DataFrame, run_date: dt.date, table_path: str,
                  top_n: int = 10, ties: str = "shared", min_source_rows: int = 1,
                  run_ts: dt.datetime | None = None) -> tuple[PublishSummary, DataFrame]:
    """Daily leaderboard: source gate before ranking, zero rows fail, short lists warn."""
    source = daily_source_rows(sessions, run_date)
    source_gate = GateResult("source_rows_present", "fail", source >= min_source_rows, source)
    if source_gate.blocking:
        raise GateFailure("too few valid source rows",
                          PublishSummary(table_path, run_date, None, "failed_gate", [source_gate]))
    df = reports.top_subscribers(profiles, sessions, run_date, top_n, ties, run_ts)
    summary = gated_publish(
        df, table_path, "run_date", run_date, cluster_by="subscriber_id",
        gates=lambda d, n: [source_gate, _count_gate("some_rows_out", n, 1, "fail"),
                            _count_gate("full_top_list", n, top_n, "warn")])
    return summary, read_partition(df.sparkSession, table_path, "run_date", run_date, df.schema)


def weekly_gates(df: DataFrame, rows: int) -> list[GateResult]:
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c)
                     for c in ("content_id", "view_count", "title")]).first()
    return [_count_gate("some_titles_out", rows, 1, "fail"),
            GateResult("content_key_present", "fail", nulls["content_id"] == 0, nulls["content_id"]),
            GateResult("views_present", "warn", nulls["view_count"] == 0, nulls["view_count"]),
            GateResult("title_known", "warn", nulls["title"] == 0, nulls["title"])]


def publish_weekly(sessions: DataFrame, catalog: DataFrame, week_start_date: dt.date,
                   table_path: str, top_n: int | None = None) -> tuple[PublishSummary, DataFrame]:
    """Weekly ranking of one week; the written partition is clustered by title."""
    df = reports.weekly_top_content(sessions, catalog, week_start_date, top_n)
    summary = gated_publish(df, table_path, "week_start_date", week_start_date,
                            gates=weekly_gates, cluster_by="content_id")
    return summary, read_partition(df.sparkSession, table_path, "week_start_date",
                                   week_start_date, df.schema)


def monthly_gates(check_specs: DataFrame):
    specs = load_check_specs(check_specs, "monthly_premium_content")

    def gates(df: DataFrame, rows: int) -> list[GateResult]:
        results = evaluate_checks(df, specs).collect()
        return [GateResult(r["check_name"], r["severity"], bool(r["passed"]), r["observed"])
                for r in results]
    return gates


def publish_monthly(profiles: DataFrame, sessions: DataFrame, catalog: DataFrame,
                    check_specs: DataFrame, month_start_date: dt.date, table_path: str,
                    stats_path: str | None = None, top_n: int = 20,
                    run_ts: dt.datetime | None = None) -> tuple[PublishSummary, DataFrame]:
    """Monthly premium report: declared checks, schema guard, clustered write, stats row."""
    df = reports.top_premium_content(profiles, sessions, catalog, month_start_date, top_n, run_ts)
    summary = gated_publish(df, table_path, "month_start_date", month_start_date,
                            gates=monthly_gates(check_specs), cluster_by="content_id",
                            guard_schema=True)
    spark = df.sparkSession
    written = read_partition(spark, table_path, "month_start_date", month_start_date, df.schema)
    if stats_path:
        stats = reports.monthly_period_stats(written, month_start_date)
        gated_publish(stats, stats_path, "month_start_date", month_start_date)
    return summary, written


# ---------------------------------------------------------------- backfills

def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def backfill_churn(profiles: DataFrame, sessions: DataFrame, start: dt.date, end: dt.date,
                   table_path: str, threshold_days: int = 30) -> tuple[list, DataFrame]:
    """Every run date of ``[start, end]`` in one job; empty dates are cleared."""
    df = _persisted(reports.churn_inactive_periods(profiles, sessions, start, end, threshold_days))
    try:
        empty = write_partitions(df, table_path, "run_date", day_range(start, end),
                                 cluster_by="subscriber_id")
    finally:
        df.unpersist()
    return empty, df


def backfill_daily(profiles: DataFrame, sessions: DataFrame, start: dt.date, end: dt.date,
                   table_path: str, top_n: int = 10, ties: str = "shared",
                   run_ts: dt.datetime | None = None) -> tuple[list, DataFrame]:
    """Every day of ``[start, end]`` in one job; days without rows are cleared and
    returned as failed."""
    df = _persisted(reports.top_subscribers_periods(profiles, sessions, start, end, top_n, ties,
                                                    run_ts))
    try:
        empty = write_partitions(df, table_path, "run_date", day_range(start, end),
                                 cluster_by="subscriber_id")
    finally:
        df.unpersist()
    return empty, df


def backfill_weekly(sessions: DataFrame, catalog: DataFrame, start: dt.date, end: dt.date,
                    table_path: str, top_n: int | None = None) -> tuple[list, DataFrame]:
    df = _persisted(reports.weekly_top_content_periods(sessions, catalog, start, end, top_n))
    try:
        empty = write_partitions(df, table_path, "week_start_date", mondays_in(start, end),
                                 cluster_by="content_id")
    finally:
        df.unpersist()
    return empty, df


def monthly_periods_checked(profiles: DataFrame, sessions: DataFrame, catalog: DataFrame,
                            check_specs: DataFrame, start: dt.date, end: dt.date,
                            top_n: int = 20, run_ts: dt.datetime | None = None
                            ) -> tuple[DataFrame, DataFrame]:
    """Monthly rows of every month in range, persisted, plus per-month check results."""
    months = month_starts_in(start, end)
    df = _persisted(reports.top_premium_content_periods(profiles, sessions, catalog, start, end, top_n, run_ts))
    specs = load_check_specs(check_specs, "monthly_premium_content")
    spark = df.sparkSession
    groups = spark.createDataFrame([(m,) for m in months], "month_start_date date")
    results = evaluate_checks(df, specs, group_by=["month_start_date"], groups=groups)
    return df, results


def backfill_monthly(profiles: DataFrame, sessions: DataFrame, catalog: DataFrame,
                     check_specs: DataFrame, start: dt.date, end: dt.date, table_path: str,
                     top_n: int = 20, run_ts: dt.datetime | None = None
                     ) -> tuple[list, DataFrame]:
    """Check each month, write passing months, leave failing ones unwritten.

    Returns the failing months and the rows of the passing ones.
    """
    df, results = monthly_periods_checked(profiles, sessions, catalog, check_specs, start, end,
                                          top_n, run_ts)
    failing = sorted({r["month_start_date"] for r in results.filter("blocking").collect()})
    months = [m for m in month_starts_in(start, end) if m not in failing]
    passing = df.filter(~F.col("month_start_date").isin(failing)) if failing else df
    try:
        if months:
            write_partitions(passing, table_path, "month_start_date", months,
                             cluster_by="content_id")
    finally:
        df.unpersist()
    if failing:
        warnings.warn(f"months failing their declared checks were not written: {failing}")
    return failing, passing


def churn_written_reconciliation(profiles: DataFrame, sessions: DataFrame, run_date: dt.date,
                                 table_path: str, threshold_days: int = 30,
                                 table_name: str = "churn_inactive") -> DataFrame:
    """Publish one churn date, re-read only that partition and compare row counts.

    Returns one row (table_name, run_date, expected_rows, written_rows,
    passed); the write itself raises when the counts differ.
    """
    spark = profiles.sparkSession
    df = reports.churn_inactive(profiles, sessions, run_date, threshold_days)
    summary = gated_publish(df, table_path, "run_date", run_date)
    written = read_partition(spark, table_path, "run_date", run_date, df.schema).count()
    return spark.createDataFrame(
        [(table_name, run_date, summary.rows_written, written, summary.rows_written == written)],
        "table_name string, run_date date, expected_rows bigint, written_rows bigint, "
        "passed boolean")
