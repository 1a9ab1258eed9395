"""Run requests: validate raw parameters, resolve periods and run the reports.

:func:`validate_run_requests` is a pure DataFrame transform over the request
table.  :func:`run_requested_reports` computes each report once, for all
requested periods and environments together, so a thousand requests cost at
most four computations.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import strict_date
from marquee.operators.quality import evaluate_checks, load_check_specs
from marquee.plans import reports
from marquee.plans.publish import write_partitions

JOBS = ("churn_inactive", "daily_top_subscribers", "weekly_top_content",
        "monthly_premium_content")
ENVIRONMENTS = ("dev", "stage", "prod")
VALIDATION_COLUMNS = ["run_id", "job_name", "run_date", "is_valid", "error", "period_start",
                      "period_end", "effective_top_n"]
OUTCOME_COLUMNS = ["run_id", "job_name", "environment", "period_start", "outcome", "error",
                   "rows_written"]
# Unicode white space plus the information separators, trimmed from top_n.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
_MAX_INT = 2_147_483_647


def _positive_int(text: Column) -> Column:
    """The integer value of an all-digit text in 1..2^31-1, else NULL."""
    digits = text.rlike(r"^0*[0-9]{1,10}\z")  # zeros in front do not count
    value = F.when(digits, F.regexp_replace(text, "^0+(?=[0-9])", "").cast("long"))
    return F.when((value >= 1) & (value <= _MAX_INT), value.cast("int"))


def validate_run_requests(requests: DataFrame) -> DataFrame:
    """Validity, first error, resolved period and effective top-N of every request."""
    job, env = F.col("job_name"), F.col("environment")
    day = strict_date(F.col("run_date"))
    top = F.regexp_replace(F.col("top_n"), _EDGE_SPACE, "")
    top_value = _positive_int(top)
    no_cap = F.col("top_n").isNull() | (F.lower(top) == "null")
    top_ok = (F.when(job == "daily_top_subscribers", F.col("top_n").isNull() | top_value.isNotNull())
              .when(job == "weekly_top_content", no_cap | top_value.isNotNull())
              .otherwise(F.lit(True)))
    error = (F.when(~F.coalesce(job.isin(*JOBS), F.lit(False)), "unknown_job")
             .when(day.isNull(), "bad_run_date")
             .when(~F.coalesce(env.isin(*ENVIRONMENTS), F.lit(False)), "bad_environment")
             .when(~top_ok, "bad_top_n"))
    monday = F.trunc(day, "week")
    first_of_month = F.trunc(day, "month")
    start = (F.when(job.isin("churn_inactive", "daily_top_subscribers"), day)
             .when(job == "weekly_top_content", F.date_sub(monday, 7))
             .when(job == "monthly_premium_content", F.add_months(first_of_month, -1)))
    end = (F.when(job.isin("churn_inactive", "daily_top_subscribers"), F.date_add(day, 1))
           .when(job == "weekly_top_content", monday)
           .when(job == "monthly_premium_content", first_of_month))
    effective = (F.when(job == "daily_top_subscribers", F.coalesce(top_value, F.lit(10)))
                 .when(job == "weekly_top_content", F.when(~no_cap, top_value))
                 .when(job == "monthly_premium_content", F.lit(20)))
    out = requests.withColumn("error", error).withColumn("is_valid", F.col("error").isNull())
    valid = F.col("is_valid")
    return out.select("run_id", "job_name",
                      F.when(valid, day).alias("run_date"), "is_valid", "error",
                      F.when(valid, start).alias("period_start"),
                      F.when(valid, end).alias("period_end"),
                      F.when(valid, effective).cast("int").alias("effective_top_n"))


def warn_weekly_not_monday(validated: DataFrame) -> int:
    """Warn about valid weekly requests whose date is not a Monday; returns their count."""
    n = validated.filter(F.col("is_valid") & (F.col("job_name") == "weekly_top_content")
                         & (F.dayofweek("run_date") != 2)).count()
    if n:
        warnings.warn(f"{n} weekly run requests are not dated on a Monday; "
                      "each reports the ISO week before its date's week")
    return n


PERIOD_COLUMN = {"churn_inactive": "run_date", "daily_top_subscribers": "run_date",
                 "weekly_top_content": "week_start_date",
                 "monthly_premium_content": "month_start_date"}
# The column that a request's top-N limits.
CAPPED_BY = {"daily_top_subscribers": "row_num", "weekly_top_content": "view_count_rank"}


def period_rows(job: str, profiles, sessions, catalog, periods: list[dt.date],
                top_n: int | None) -> DataFrame:
    """Rows of one report for all ``periods``, computed together."""
    start, end = min(periods), max(periods)
    if job == "churn_inactive":
        return reports.churn_inactive_periods(profiles, sessions, start, end, dates=periods)
    if job == "daily_top_subscribers":
        rows = reports.top_subscribers_periods(profiles, sessions, start, end, top_n)
    elif job == "weekly_top_content":
        rows = reports.weekly_top_content_periods(sessions, catalog, start, end, top_n)
    else:
        rows = reports.top_premium_content_periods(profiles, sessions, catalog, start, end, top_n)
    return rows.filter(F.col(PERIOD_COLUMN[job]).isin(*periods))


def blocked_periods(job: str, rows: DataFrame, sessions: DataFrame, check_specs: DataFrame,
                    periods: list[dt.date], present: set) -> set:
    """Periods whose blocking gate fails; ``present`` are those with rows."""
    spark = rows.sparkSession
    if job == "churn_inactive":
        return set()
    if job == "daily_top_subscribers":
        start, end = min(periods), max(periods)
        valid = reports.daily_valid_sessions(sessions, start, end + dt.timedelta(days=1))
        sourced = {r[0] for r in valid.select(reports.utc_day("session_start").alias("d"))
                   .distinct().collect()}
        return {p for p in periods if p not in sourced or p not in present}
    if job == "weekly_top_content":
        null_keys = {r[0] for r in rows.filter(F.col("content_id").isNull())
                     .select("week_start_date").distinct().collect()}
        return {p for p in periods if p not in present or p in null_keys}
    specs = load_check_specs(check_specs, "monthly_premium_content")
    groups = spark.createDataFrame([(p,) for p in periods], "month_start_date date")
    results = evaluate_checks(rows, specs, group_by=["month_start_date"], groups=groups)
    return {r[0] for r in results.filter("blocking").select("month_start_date").distinct().collect()}


def run_requested_reports(requests: DataFrame, profiles: DataFrame, sessions: DataFrame,
                          catalog: DataFrame, check_specs: DataFrame, tables_root: str
                          ) -> DataFrame:
    """Run every valid request's report into its environment's table; one status row each.

    Invalid requests are rejected before any report runs.  A period whose
    blocking gate fails is not written (outcome ``failed_gate``); otherwise
    it is overwritten and ``rows_written`` is its row count.  When requests for
    one report, environment and period differ in their top-N, the largest holds
    for all of them, and no cap is larger than any.
    """
    spark = requests.sparkSession
    validated = validate_run_requests(requests).join(
        requests.select("run_id", "environment"), "run_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        warn_weekly_not_monday(validated)
        keys = ["job_name", "environment", "period_start"]
        plan = (validated.filter("is_valid").groupBy(*keys)
                .agg(F.max("effective_top_n").alias("top_n"),
                     F.bool_or(F.col("effective_top_n").isNull()).alias("no_cap")).collect())
        results = []
        for job in JOBS:
            wanted = {(r["environment"], r["period_start"]): None if r["no_cap"] else r["top_n"]
                      for r in plan if r["job_name"] == job}
            if wanted:
                results += _run_report(job, wanted, profiles, sessions, catalog, check_specs, tables_root)
        outcomes = spark.createDataFrame(results, "job_name string, environment string, period_start date, "
                                                  "outcome string, rows_written bigint")
        return validated.join(outcomes, keys, "left").select(
            "run_id", *keys, F.when(~F.col("is_valid"), "rejected").otherwise(F.col("outcome")).alias("outcome"),
            "error", "rows_written").select(*OUTCOME_COLUMNS)
    finally:
        validated.unpersist()


def _run_report(job: str, wanted: dict[tuple[str, dt.date], int | None], profiles: DataFrame,
                sessions: DataFrame, catalog: DataFrame, check_specs: DataFrame, tables_root: str) -> list[tuple]:
    """Compute one report once for all environments and periods, then write each its share.

    ``wanted`` maps (environment, period) to the top-N.
    """
    column = PERIOD_COLUMN[job]
    periods = sorted({p for _, p in wanted})
    top_n = None if None in wanted.values() else max(wanted.values())
    rows = period_rows(job, profiles, sessions, catalog, periods, top_n).persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        present = {r[0] for r in rows.select(column).distinct().collect()}
        blocked = blocked_periods(job, rows, sessions, check_specs, periods, present)
        for env in sorted({e for e, _ in wanted}):
            caps = {p: n for (e, p), n in wanted.items() if e == env}
            passing = sorted(set(caps) - blocked)
            share = rows.filter(F.col(column).isin(*passing))
            if job in CAPPED_BY:
                listed = rows.sparkSession.createDataFrame([(p, caps[p]) for p in passing],
                                                           f"{column} date, _cap int")
                share = (share.join(F.broadcast(listed), column)  # one row for each requested period
                         .filter(F.col("_cap").isNull() | (F.col(CAPPED_BY[job]) <= F.col("_cap")))
                         .select(*rows.columns))
            counts = {r[0]: r[1] for r in share.groupBy(column).count().collect()}
            if passing:
                write_partitions(share, f"{tables_root}/{env}/{job}", column, passing,
                                 cluster_by="content_id" if "content_id" in rows.columns else "subscriber_id")
            results += [(job, env, p, "failed_gate", None) if p in blocked else
                        (job, env, p, "written", counts.get(p, 0)) for p in sorted(caps)]
    finally:
        rows.unpersist()
    return results
