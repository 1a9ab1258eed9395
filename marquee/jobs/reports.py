"""Report jobs: publish one period, backfill ranges, gates and check results.

Default periods follow the newest data, as a scheduler running the morning
after it would: the churn date is the day after the newest ``session_date``,
the daily leaderboard reports the newest UTC day, the weekly ranking the ISO
week before the churn date's week and the monthly report the month before it.
Backfills default to the whole span of the sessions.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import (day_range, mondays_in, month_starts_in, parse_run_date,
                                     previous_iso_week, previous_month)
from marquee.jobs.common import DataSpan, catalog, profiles, sessions, table, tables_root
from marquee.operators.quality import evaluate_checks, load_check_specs, row_count_verdict
from marquee.plans import publishing, reports
from marquee.plans.publish import read_report_table, write_partitions
from marquee.plans.storage import path_exists


def _span(spark: SparkSession, data_dir: str) -> DataSpan:
    return DataSpan(sessions(spark, data_dir))


def default_periods(span: DataSpan) -> dict[str, dt.date]:
    """The period each report processes by default, from the data span."""
    return {"churn_inactive": span.report_date,
            "daily_top_subscribers": span.last_utc_day,
            "weekly_top_content": previous_iso_week(span.report_date, warn=False)[0],
            "monthly_premium_content": previous_month(span.report_date)[0]}


def report_table_path(spark: SparkSession, report: str, table_root: str | None = None,
                      environment: str = "dev") -> str:
    return f"{tables_root(spark, table_root, environment)}/{report}"


# ---------------------------------------------------------------- single periods

def churn_inactive_report(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None,
                          threshold_days: int = 30, table_root: str | None = None) -> DataFrame:
    """Publish the churn list of ``run_date`` and return the written partition."""
    s = sessions(spark, data_dir)
    run_date = parse_run_date(run_date or DataSpan(s).report_date)
    _, written = publishing.publish_churn(profiles(spark, data_dir), s, run_date,
                                          report_table_path(spark, "churn_inactive", table_root),
                                          threshold_days)
    return written


_REPORT_DATE = "(SELECT MAX(session_date) + 1 FROM viewing_sessions)"

CHURN_INACTIVE_REPORT_SQL = f"""
WITH l AS (SELECT subscriber_id, MAX(session_date) AS last_watch_date FROM viewing_sessions
           WHERE subscriber_id IS NOT NULL GROUP BY 1),
     r AS (SELECT p.subscriber_id, p.subscription_plan, p.churn_date, l.last_watch_date,
                  CAST({_REPORT_DATE} - l.last_watch_date AS INTEGER) AS days_since_last_watch,
                  CAST({_REPORT_DATE} AS DATE) AS run_date
           FROM subscriber_profiles p LEFT JOIN l USING (subscriber_id)
           WHERE p.is_active = FALSE)
SELECT * FROM r WHERE days_since_last_watch > 30 OR last_watch_date IS NULL
"""


def daily_top_subscribers_report(spark: SparkSession, data_dir: str,
                                 run_date: dt.date | str | None = None, top_n: int = 10,
                                 ties: str = "shared", table_root: str | None = None) -> DataFrame:
    """Publish the daily leaderboard of ``run_date`` and return the written partition."""
    s = sessions(spark, data_dir)
    run_date = parse_run_date(run_date or DataSpan(s).last_utc_day)
    _, written = publishing.publish_daily(
        profiles(spark, data_dir), s, run_date,
        report_table_path(spark, "daily_top_subscribers", table_root), top_n, ties)
    return written


def daily_top_subscribers_by_plan(spark: SparkSession, data_dir: str, top_n: int = 10,
                                  table_root: str | None = None) -> DataFrame:
    """Publish each day's leaderboard within every plan, one partition for each day."""
    s = sessions(spark, data_dir)
    span = DataSpan(s)
    path = report_table_path(spark, "daily_top_subscribers_by_plan", table_root)
    rows = reports.top_subscribers_by_plan(profiles(spark, data_dir), s, span.first_utc_day, span.last_utc_day, top_n).persist()
    try:
        write_partitions(rows, path, "run_date", day_range(span.first_utc_day, span.last_utc_day), cluster_by="subscriber_id")
    finally:
        rows.unpersist()
    return _read_range(spark, path, reports.PLAN_COLUMNS, "run_date", span.first_utc_day, span.last_utc_day)


DAILY_TOP_SUBSCRIBERS_BY_PLAN_SQL = """
WITH w AS (SELECT CAST(timezone('UTC', session_start) AS DATE) AS run_date, subscriber_id,
                  CAST(SUM(duration_minutes) AS BIGINT) AS total_watch_time_minutes, COUNT(*) AS session_count
           FROM viewing_sessions WHERE duration_minutes >= 0 GROUP BY 1, 2),
     c AS (SELECT w.*, lower(p.subscription_plan) AS plan_key, p.name AS subscriber_name
           FROM w JOIN subscriber_profiles p USING (subscriber_id))
SELECT run_date, plan_key,
  CAST(DENSE_RANK() OVER (PARTITION BY run_date, plan_key ORDER BY total_watch_time_minutes DESC) AS INTEGER) AS watch_time_rank,
  CAST(ROW_NUMBER() OVER (PARTITION BY run_date, plan_key ORDER BY total_watch_time_minutes DESC, subscriber_id, subscriber_name NULLS LAST) AS INTEGER) AS row_num,
  subscriber_id, subscriber_name, total_watch_time_minutes, session_count
FROM c QUALIFY row_num <= 10
"""


def weekly_top_content_report(spark: SparkSession, data_dir: str,
                              execution_date: dt.date | str | None = None, top_n: int | None = None,
                              table_root: str | None = None) -> DataFrame:
    """Publish the ranking of the ISO week before ``execution_date``'s week."""
    s = sessions(spark, data_dir)
    execution_date = parse_run_date(execution_date or DataSpan(s).report_date)
    week, _ = previous_iso_week(execution_date)
    _, written = publishing.publish_weekly(
        s, catalog(spark, data_dir), week,
        report_table_path(spark, "weekly_top_content", table_root), top_n)
    return written


_WEEK = "(SELECT CAST(date_trunc('week', MAX(session_date) + 1) - INTERVAL 7 DAY AS DATE) FROM viewing_sessions)"

WEEKLY_TOP_CONTENT_REPORT_SQL = f"""
WITH v AS (SELECT content_id, COUNT(DISTINCT session_id) AS view_count FROM viewing_sessions
           WHERE session_date >= {_WEEK} AND session_date < {_WEEK} + 7
             AND session_id IS NOT NULL AND content_id IS NOT NULL GROUP BY 1)
SELECT v.content_id, c.title, c.genre, c.content_type, c.release_year, v.view_count,
  CAST(DENSE_RANK() OVER (ORDER BY v.view_count DESC) AS INTEGER) AS view_count_rank,
  CAST(ROW_NUMBER() OVER (ORDER BY v.view_count DESC, v.content_id, c.title NULLS FIRST, c.genre NULLS FIRST, c.content_type NULLS FIRST, c.release_year NULLS FIRST) AS INTEGER) AS row_num,
  {_WEEK} AS week_start_date
FROM v LEFT JOIN content_catalog c USING (content_id)
"""


def monthly_premium_content_report(spark: SparkSession, data_dir: str,
                                   month_start_date: dt.date | str | None = None, top_n: int = 20,
                                   table_root: str | None = None) -> DataFrame:
    """Publish the monthly premium top titles after the declared checks pass."""
    s = sessions(spark, data_dir)
    month = parse_run_date(month_start_date or previous_month(DataSpan(s).report_date)[0])
    path = report_table_path(spark, "monthly_premium_content", table_root)
    _, written = publishing.publish_monthly(
        profiles(spark, data_dir), s, catalog(spark, data_dir),
        table(spark, data_dir, "check_specs"), month, path, stats_path=f"{path}_period_stats",
        top_n=top_n)
    return written


def monthly_report_period_stats(spark: SparkSession, data_dir: str,
                                month_start_date: dt.date | str | None = None) -> DataFrame:
    """Row count, minutes, viewers and dense-rank range of one monthly report."""
    s = sessions(spark, data_dir)
    month = parse_run_date(month_start_date or previous_month(DataSpan(s).report_date)[0])
    rows = reports.top_premium_content(profiles(spark, data_dir), s, catalog(spark, data_dir), month)
    return reports.monthly_period_stats(rows, month)


_MONTH = "(SELECT CAST(date_trunc('month', date_trunc('month', MAX(session_date) + 1) - INTERVAL 1 DAY) AS DATE) FROM viewing_sessions)"

MONTHLY_PREMIUM_TITLES_SQL = f"""
WITH cohort AS (SELECT subscriber_id FROM subscriber_profiles
                WHERE is_active = TRUE AND lower(subscription_plan) = 'premium'),
     t AS (SELECT s.content_id, CAST(SUM(s.duration_minutes) AS BIGINT) AS total_watch_time_minutes,
                  COUNT(DISTINCT s.subscriber_id) AS unique_viewers
           FROM viewing_sessions s JOIN cohort USING (subscriber_id)
           WHERE s.session_date >= {_MONTH} AND s.session_date < CAST({_MONTH} + INTERVAL 1 MONTH AS DATE)
             AND s.duration_minutes > 0 GROUP BY 1),
     j AS (SELECT t.*, c.title, c.genre, c.content_type, c.release_year
           FROM t JOIN content_catalog c ON c.content_id = t.content_id AND c.is_active = TRUE),
     top AS (SELECT * FROM j ORDER BY total_watch_time_minutes DESC, content_id LIMIT 20)
SELECT {_MONTH} AS month_start_date,
  CAST(ROW_NUMBER() OVER (ORDER BY total_watch_time_minutes DESC, content_id) AS INTEGER) AS rank_position,
  CAST(DENSE_RANK() OVER (ORDER BY total_watch_time_minutes DESC) AS INTEGER) AS watch_time_dense_rank,
  content_id, title, genre, content_type, release_year, total_watch_time_minutes, unique_viewers
FROM top
"""

MONTHLY_REPORT_PERIOD_STATS_SQL = f"""
WITH r AS ({MONTHLY_PREMIUM_TITLES_SQL})
SELECT {_MONTH} AS month_start_date, COUNT(*) AS row_count,
  CAST(SUM(total_watch_time_minutes) AS BIGINT) AS total_platform_watch_time_minutes,
  CAST(SUM(unique_viewers) AS BIGINT) AS total_unique_viewers,
  MIN(watch_time_dense_rank) AS min_dense_rank, MAX(watch_time_dense_rank) AS max_dense_rank
FROM r
"""


def churned_counts_by_plan(spark: SparkSession, data_dir: str,
                           run_date: dt.date | str | None = None) -> DataFrame:
    """Churn report rows of ``run_date`` counted per plan, lapsed versus never watched."""
    s = sessions(spark, data_dir)
    run_date = parse_run_date(run_date or DataSpan(s).report_date)
    rows = reports.churn_inactive(profiles(spark, data_dir), s, run_date)
    return (rows.groupBy("subscription_plan")
            .agg(F.count(F.lit(1)).alias("churned_rows"),
                 F.count_if(F.col("last_watch_date").isNull()).alias("never_watched_rows"),
                 F.max("days_since_last_watch").alias("max_days_since_last_watch"))
            .select(F.lit(run_date).alias("run_date"), "*"))


CHURNED_COUNTS_BY_PLAN_SQL = f"""
WITH r AS ({CHURN_INACTIVE_REPORT_SQL})
SELECT CAST({_REPORT_DATE} AS DATE) AS run_date, subscription_plan, COUNT(*) AS churned_rows,
  COUNT(*) FILTER (WHERE last_watch_date IS NULL) AS never_watched_rows,
  MAX(days_since_last_watch) AS max_days_since_last_watch
FROM r GROUP BY subscription_plan
"""


# ---------------------------------------------------------------- backfills

def _range(span_start: dt.date, span_end: dt.date, start, end) -> tuple[dt.date, dt.date]:
    return start or span_start, end or span_end


def backfill_churn_inactive(spark: SparkSession, data_dir: str, start_date: dt.date | None = None,
                            end_date: dt.date | None = None, threshold_days: int = 30,
                            table_root: str | None = None) -> DataFrame:
    """Churn lists for every date of the range, written in one job."""
    s = sessions(spark, data_dir)
    span = DataSpan(s)
    start, end = _range(span.first_session_date, span.report_date, start_date, end_date)
    path = report_table_path(spark, "churn_inactive", table_root)
    publishing.backfill_churn(profiles(spark, data_dir), s, start, end, path, threshold_days)
    return _read_range(spark, path, reports.CHURN_COLUMNS, "run_date", start, end)


def _read_range(spark: SparkSession, path: str, columns: list[str], column: str,
                start: dt.date, end: dt.date) -> DataFrame:
    df = read_report_table(spark, path)
    return (df.filter((F.col(column) >= F.lit(start)) & (F.col(column) <= F.lit(end)))
            .select(*columns))


BACKFILL_CHURN_INACTIVE_SQL = """
WITH l AS (SELECT subscriber_id, MAX(session_date) AS last_watch_date FROM viewing_sessions
           WHERE subscriber_id IS NOT NULL GROUP BY 1),
     d AS (SELECT CAST(unnest(generate_series(MIN(session_date), MAX(session_date) + 1, INTERVAL 1 DAY)) AS DATE) AS run_date
           FROM viewing_sessions),
     r AS (SELECT p.subscriber_id, p.subscription_plan, p.churn_date, l.last_watch_date,
                  CAST(d.run_date - l.last_watch_date AS INTEGER) AS days_since_last_watch, d.run_date
           FROM subscriber_profiles p LEFT JOIN l USING (subscriber_id) CROSS JOIN d
           WHERE p.is_active = FALSE)
SELECT * FROM r WHERE days_since_last_watch > 30 OR last_watch_date IS NULL
"""


def backfill_daily_top_subscribers(spark: SparkSession, data_dir: str,
                                   start_date: dt.date | None = None,
                                   end_date: dt.date | None = None, top_n: int = 10,
                                   ties: str = "shared", table_root: str | None = None) -> DataFrame:
    """Daily leaderboards for every day of the range, written in one job."""
    s = sessions(spark, data_dir)
    span = DataSpan(s)
    start, end = _range(span.first_utc_day, span.last_utc_day, start_date, end_date)
    path = report_table_path(spark, "daily_top_subscribers", table_root)
    failed, _ = publishing.backfill_daily(profiles(spark, data_dir), s, start, end, path, top_n, ties)
    if failed:
        warnings.warn(f"days without any valid session have no leaderboard: {failed}")
    return _read_range(spark, path, reports.DAILY_COLUMNS, "run_date", start, end)


def backfill_weekly_top_content(spark: SparkSession, data_dir: str,
                                start_date: dt.date | None = None, end_date: dt.date | None = None,
                                top_n: int | None = None, table_root: str | None = None) -> DataFrame:
    """Weekly rankings of every ISO week whose Monday lies in the range."""
    s = sessions(spark, data_dir)
    span = DataSpan(s)
    start, end = _range(span.first_session_date, span.last_session_date, start_date, end_date)
    path = report_table_path(spark, "weekly_top_content", table_root)
    publishing.backfill_weekly(s, catalog(spark, data_dir), start, end, path, top_n)
    return _read_range(spark, path, reports.WEEKLY_COLUMNS, "week_start_date", start, end)


BACKFILL_WEEKLY_TOP_CONTENT_SQL = """
WITH b AS (SELECT MIN(session_date) AS a, MAX(session_date) AS z FROM viewing_sessions),
     v AS (SELECT CAST(date_trunc('week', session_date) AS DATE) AS week_start_date, content_id,
                  COUNT(DISTINCT session_id) AS view_count
           FROM viewing_sessions, b
           WHERE session_id IS NOT NULL AND content_id IS NOT NULL
             AND date_trunc('week', session_date) >= b.a AND date_trunc('week', session_date) <= b.z
           GROUP BY 1, 2)
SELECT v.content_id, c.title, c.genre, c.content_type, c.release_year, v.view_count,
  CAST(DENSE_RANK() OVER (PARTITION BY week_start_date ORDER BY v.view_count DESC) AS INTEGER) AS view_count_rank,
  CAST(ROW_NUMBER() OVER (PARTITION BY week_start_date ORDER BY v.view_count DESC, v.content_id, c.title NULLS FIRST, c.genre NULLS FIRST, c.content_type NULLS FIRST, c.release_year NULLS FIRST) AS INTEGER) AS row_num,
  week_start_date
FROM v LEFT JOIN content_catalog c USING (content_id)
"""


def backfill_monthly_premium_content(spark: SparkSession, data_dir: str,
                                     start_date: dt.date | None = None,
                                     end_date: dt.date | None = None, top_n: int = 20,
                                     table_root: str | None = None) -> DataFrame:
    """Monthly reports of every month in range; months failing their checks are skipped."""
    s = sessions(spark, data_dir)
    span = DataSpan(s)
    start, end = _range(span.first_session_date, span.last_session_date, start_date, end_date)
    path = report_table_path(spark, "monthly_premium_content", table_root)
    failing, passing = publishing.backfill_monthly(profiles(spark, data_dir), s, catalog(spark, data_dir),
                                             table(spark, data_dir, "check_specs"), start, end,
                                             path, top_n)
    if not path_exists(spark, path):  # a new table, and no month passed
        return passing.select(*reports.MONTHLY_COLUMNS).limit(0)
    written = _read_range(spark, path, reports.MONTHLY_COLUMNS, "month_start_date", start, end)
    return written.filter(~F.col("month_start_date").isin(failing)) if failing else written


# ---------------------------------------------------------------- gates and checks

def report_rows(spark: SparkSession, data_dir: str, report: str, period: dt.date,
                top_n: int | None = None) -> DataFrame:
    """Output rows of ``report`` for one period, without publishing."""
    p, s, c = profiles(spark, data_dir), sessions(spark, data_dir), catalog(spark, data_dir)
    if report == "churn_inactive":
        return reports.churn_inactive(p, s, period)
    if report == "daily_top_subscribers":
        return reports.top_subscribers(p, s, period, top_n or 10)
    if report == "weekly_top_content":
        return reports.weekly_top_content(s, c, period, top_n)
    if report == "monthly_premium_content":
        return reports.top_premium_content(p, s, c, period, top_n or 20)
    raise ValueError(f"unknown report {report!r}")


def declared_check_results(spark: SparkSession, data_dir: str,
                           report: str = "monthly_premium_content",
                           period: dt.date | None = None) -> DataFrame:
    """Evaluate the declared output rules of one report on one period's rows."""
    period = period or default_periods(_span(spark, data_dir))[report]
    specs = load_check_specs(table(spark, data_dir, "check_specs"), report)
    return evaluate_checks(report_rows(spark, data_dir, report, period), specs)


def _counted(rows: DataFrame, period_col: str) -> DataFrame:
    return rows.groupBy(period_col).agg(F.count(F.lit(1)).alias("row_count"))


def report_row_gates(spark: SparkSession, data_dir: str, start_date: dt.date | None = None,
                     end_date: dt.date | None = None) -> DataFrame:
    """Row count and gate verdict of each report for every period of the range."""
    p, s, c = profiles(spark, data_dir), sessions(spark, data_dir), catalog(spark, data_dir)
    span = DataSpan(s)
    start, end = _range(span.first_session_date, span.last_session_date, start_date, end_date)
    plans = [
        ("churn_inactive", "run_date", day_range(start, end),
         reports.churn_inactive_counts(p, s, start, end), (None, 1, None)),
        ("daily_top_subscribers", "run_date", day_range(start, end),
         _counted(reports.top_subscribers_periods(p, s, start, end, 10), "run_date"), (1, 10, None)),
        ("weekly_top_content", "week_start_date", mondays_in(start, end),
         _counted(reports.weekly_titles(s, c, start, end), "week_start_date"), (1, None, None)),
        ("monthly_premium_content", "month_start_date", month_starts_in(start, end),
         _counted(reports.top_premium_content_periods(p, s, c, start, end, 20), "month_start_date"),
         (None, None, 20)),
    ]
    out = None
    for name, column, periods, counts, (fail_below, warn_below, exact) in plans:
        counts = counts.withColumnRenamed(column, "period_start")
        listed = spark.createDataFrame([(d,) for d in periods], "period_start date")
        part = (listed.join(counts, "period_start", "left")
                .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint")))
        if name == "churn_inactive":
            verdict = F.when(F.col("row_count") == 0, "warn").otherwise("pass")
        else:
            verdict = row_count_verdict(F.col("row_count"), fail_below, warn_below, exact)
        part = part.select(F.lit(name).alias("report"), "period_start", "row_count",
                           verdict.alias("verdict"))
        out = part if out is None else out.unionByName(part)
    return out
