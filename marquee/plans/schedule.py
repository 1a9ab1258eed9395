"""Reports over catalog tables: scheduled runs, and refreshes of outdated periods.

Both read their inputs and write the report tables by qualified name. Each report is
computed once for all of its periods, every period passes or fails its own gate, and a
failed one keeps the rows it had. What happened is appended to a table.

* :func:`run_schedule` runs what a schedule makes due in a range of dates: the churn and
  daily reports every day, the weekly one on Mondays, the monthly one on the 1st;
* :func:`refresh_reports` compares the source rows of every period with those it was last
  made from, and runs the new and the changed ones.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import (day_range, month_start, parse_run_date, previous_iso_week, previous_month, utc_day,
                                     week_start)
from marquee.operators.viewing import not_null, valid_duration
from marquee.plans.catalog import append_rows, replace_periods
from marquee.plans.runs import JOBS, PERIOD_COLUMN, blocked_periods, period_rows
from marquee.sources.tables import table_scan

RUN_LOG = "report_runs"
PERIOD_LOG = "report_periods"
TOP_N = {"daily_top_subscribers": 10, "monthly_premium_content": 20}
BATCH = 100               # periods of a report that a refresh writes and records together
RUN_COLUMNS = ["report", "run_date", "period_start", "table_name", "status", "rows_written", "warnings"]
OUTCOME = "status string, rows_written bigint, warnings array<string>"


class Inputs(NamedTuple):
    profiles: DataFrame
    sessions: DataFrame
    catalog: DataFrame
    check_specs: DataFrame


class Outcome(NamedTuple):
    status: str               # written or failed
    rows_written: int | None
    warnings: list[str]


def read_inputs(spark: SparkSession, namespace: str) -> Inputs:
    return Inputs(*(table_scan(spark, name, namespace) for name in
                    ("subscriber_profiles", "viewing_sessions", "content_catalog", "check_specs")))


def yesterday() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def due_runs(start: dt.date, end: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """``(report, run date, first day of the reported period)`` of every run due in ``[start, end]``."""
    runs = []
    for day in day_range(start, end):
        runs += [("churn_inactive", day, day), ("daily_top_subscribers", day, day)]
        if day.weekday() == 0:
            runs.append(("weekly_top_content", day, previous_iso_week(day)[0]))
        if day.day == 1:
            runs.append(("monthly_premium_content", day, previous_month(day)[0]))
    return runs


def _warnings(report: str, rows: int, null_titles: int) -> list[str]:
    if report == "churn_inactive" and not rows:
        return ["no_rows"]
    if report == "daily_top_subscribers" and 0 < rows < TOP_N[report]:
        return ["fewer_than_top_n"]
    return ["null_title"] if report == "weekly_top_content" and null_titles else []


def publish_periods(inputs: Inputs, report: str, periods: Iterable[dt.date], table: str) -> dict[dt.date, Outcome]:
    """Compute a report for all ``periods`` in one go and write those that pass their gate."""
    column, periods, top_n = PERIOD_COLUMN[report], sorted(set(periods)), TOP_N.get(report)
    rows = period_rows(report, inputs.profiles, inputs.sessions, inputs.catalog, periods, top_n)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        untitled = F.count_if(F.col("title").isNull()) if "title" in rows.columns else F.lit(0)
        found = {r[0]: (r[1], r[2]) for r in rows.groupBy(column).agg(F.count(F.lit(1)), untitled).collect()}
        failed = blocked_periods(report, rows, inputs.sessions, inputs.check_specs, periods, set(found))
        if report == "monthly_premium_content":
            failed |= {p for p in periods if found.get(p, (0, 0))[0] != top_n}
        passed = [p for p in periods if p not in failed]
        if passed:
            replace_periods(rows.filter(F.col(column).isin(*passed)), table, column, passed,
                            "content_id" if "content_id" in rows.columns else "subscriber_id")
    finally:
        rows.unpersist()
    return {p: Outcome("failed", None, _warnings(report, *found.get(p, (0, 0)))) if p in failed else
            Outcome("written", found.get(p, (0, 0))[0], _warnings(report, *found.get(p, (0, 0)))) for p in periods}


def run_schedule(spark: SparkSession, source: str, target: str, start_date: str | dt.date | None = None,
                 end_date: str | dt.date | None = None) -> DataFrame:
    """Run every report due from ``start_date`` to ``end_date`` and return one record for each run.

    Dates are ``YYYY-MM-DD``; others raise ``ValueError`` before anything is written, and a missing
    one is yesterday in UTC. Inputs are the tables of namespace ``source``; reports go to
    ``<target>.<report>``, and records to ``<target>.report_runs`` as soon as their report is done.
    """
    start, end = (yesterday() if d is None else parse_run_date(d) for d in (start_date, end_date))
    runs, inputs, run_id = due_runs(start, end), read_inputs(spark, source), uuid.uuid4().hex
    log = f"{target}.{RUN_LOG}"
    spark.sql(f"create database if not exists {target}")

    def record(rows: list[tuple]) -> None:
        schema = f"report string, run_date date, period_start date, table_name string, {OUTCOME}"
        append_rows(spark.createDataFrame(rows, schema).withColumn("run_id", F.lit(run_id))
                    .withColumn("recorded_at", F.current_timestamp()), log)

    record([])
    for report in JOBS:
        due = {period: day for name, day, period in runs if name == report}
        if due:
            table = f"{target}.{report}"
            done = publish_periods(inputs, report, due, table)
            record([(report, due[p], p, table, *outcome) for p, outcome in done.items()])
    return spark.table(log).filter(F.col("run_id") == run_id).select(*RUN_COLUMNS)


# ---------------------------------------------------------------- refreshes

def source_rows(sessions: DataFrame) -> DataFrame:
    """``(report, period_start, source_rows)``: rows that each period of a report is made from."""
    parts = [("daily_top_subscribers", utc_day("session_start"), valid_duration(allow_zero=True)),
             ("weekly_top_content", week_start("session_date"), not_null("session_id", "content_id")),
             ("monthly_premium_content", month_start("session_date"), valid_duration(allow_zero=False))]
    of = F.array(*(F.when(valid, F.struct(F.lit(report).alias("report"), period.alias("period_start")))
                   for report, period, valid in parts))
    return (sessions.select(F.explode(of).alias("of")).filter("of is not null")
            .groupBy("of").agg(F.count(F.lit(1)).alias("source_rows")).select("of.*", "source_rows"))


def latest_records(spark: SparkSession, log: str) -> DataFrame:
    """The newest record of every report and period, its source rows as ``recorded_rows``."""
    newest = F.max_by(F.struct("source_rows", "status", "rows_written"), "recorded_at").alias("r")
    return (spark.table(log).groupBy("report", "period_start").agg(newest)
            .select("report", "period_start", F.col("r.source_rows").alias("recorded_rows"), "r.status", "r.rows_written"))


def refresh_reports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Bring the daily, weekly and monthly report tables up to date with the sessions.

    A period is ``new`` when no record has source rows for it, ``refreshed`` when their number
    has changed since, else ``kept``, which costs nothing but the count. Periods are written and
    recorded in batches, so a run that stops is taken up where it ended. Returns ``(report,
    period_start, action, recorded_rows, source_rows, status, rows_written)``, one row for each
    period that has source rows.
    """
    inputs, log = read_inputs(spark, source), f"{target}.{PERIOD_LOG}"
    spark.sql(f"create database if not exists {target}")

    def record(rows: list[tuple]) -> None:
        schema = f"report string, period_start date, source_rows bigint, {OUTCOME}"
        append_rows(spark.createDataFrame(rows, schema).withColumn("recorded_at", F.current_timestamp()), log)

    record([])
    recorded = F.coalesce("recorded_rows", F.lit(0)).cast("bigint")
    action = F.when(recorded == 0, "new").when(recorded != F.col("source_rows"), "refreshed").otherwise("kept")
    plan = (source_rows(inputs.sessions).join(latest_records(spark, log), ["report", "period_start"], "left")
            .select("report", "period_start", action.alias("action"), recorded.alias("recorded_rows"), "source_rows")
            .collect())                       # one row for each period
    for report in JOBS:
        stale = sorted((r.period_start, r.source_rows) for r in plan if r.report == report and r.action != "kept")
        for at in range(0, len(stale), BATCH):
            counts = dict(stale[at:at + BATCH])
            done = publish_periods(inputs, report, counts, f"{target}.{report}")
            record([(report, p, counts[p], *outcome) for p, outcome in done.items()])
    planned = spark.createDataFrame(
        plan, "report string, period_start date, action string, recorded_rows bigint, source_rows bigint")
    return planned.join(latest_records(spark, log).drop("recorded_rows"), ["report", "period_start"]).select(
        *planned.columns, "status", "rows_written")
