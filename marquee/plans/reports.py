"""The four viewing reports and their multi-period (backfill) forms.

Every function here is a pure DataFrame transform: it takes the input tables
and parameters and returns the report rows, leaving gates and writes to
:mod:`marquee.plans.publish`.  The multi-period forms compute all periods in
one job by adding the period to the grouping key and partitioning the rank
windows by it; each period's rows equal its single-period run.

* churn   - churned profiles idle for more than ``threshold_days`` (or never seen)
* daily   - top subscribers by watch minutes on one UTC day
* weekly  - titles by distinct sessions in the previous ISO week
* monthly - top active titles by minutes of active premium subscribers
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import (day_range, days_since, in_period, in_utc_days,
                                     month_start, next_month_start, on_utc_day,
                                     run_timestamp, utc_day, week_start)
from marquee.operators.ranking import top_n_exact, top_n_with_ties
from marquee.operators.viewing import (distinct_views_by_content, flag_is,
                                       inactive_beyond, not_null, plan_is,
                                       valid_duration, watch_time_by_subscriber)

CHURN_COLUMNS = ["subscriber_id", "subscription_plan", "churn_date", "last_watch_date",
                 "days_since_last_watch", "run_date"]
DAILY_COLUMNS = ["run_date", "watch_time_rank", "row_num", "subscriber_id", "subscriber_name",
                 "subscription_plan", "total_watch_time_minutes", "session_count",
                 "pipeline_run_ts"]
PLAN_COLUMNS = ["run_date", "plan_key", "watch_time_rank", "row_num", "subscriber_id", "subscriber_name",
                "total_watch_time_minutes", "session_count"]
WEEKLY_COLUMNS = ["content_id", "title", "genre", "content_type", "release_year", "view_count",
                  "view_count_rank", "row_num", "week_start_date"]
MONTHLY_COLUMNS = ["month_start_date", "rank_position", "watch_time_dense_rank", "content_id",
                   "title", "genre", "content_type", "release_year", "total_watch_time_minutes",
                   "unique_viewers", "pipeline_run_timestamp"]
CATALOG_FIELDS = ["content_id", "title", "genre", "content_type", "release_year"]


# ---------------------------------------------------------------- churn

def last_watch_dates(sessions: DataFrame) -> DataFrame:
    """Latest ``session_date`` per subscriber over all history (NULL ids match nobody)."""
    return (sessions.filter(F.col("subscriber_id").isNotNull())
            .groupBy("subscriber_id").agg(F.max("session_date").alias("last_watch_date")))


def churned_profiles(profiles: DataFrame) -> DataFrame:
    return (profiles.filter(flag_is("is_active", False))
            .select("subscriber_id", "subscription_plan", "churn_date"))


def churn_inactive(profiles: DataFrame, sessions: DataFrame, run_date: dt.date,
                   threshold_days: int = 30) -> DataFrame:
    """Churned profile rows whose last watch is more than ``threshold_days`` before
    ``run_date``, or who never watched.

    The latest watch is taken over all history, also after ``run_date``, so an
    old date rerun later sees later sessions: the report is not point-in-time.
    """
    joined = churned_profiles(profiles).join(last_watch_dates(sessions), "subscriber_id", "left")
    out = (joined.withColumn("days_since_last_watch", days_since(run_date, "last_watch_date"))
           .filter(inactive_beyond("days_since_last_watch", threshold_days))
           .withColumn("run_date", F.lit(run_date)))
    return out.select(*CHURN_COLUMNS)


def _churned_from(profiles: DataFrame, sessions: DataFrame, start: dt.date,
                  end_inclusive: dt.date, threshold_days: int) -> DataFrame:
    """Churned profile rows with ``_first``, the first date of the range on which they are listed."""
    joined = churned_profiles(profiles).join(last_watch_dates(sessions), "subscriber_id", "left")
    first = F.when(F.col("last_watch_date").isNull(), F.lit(start)).otherwise(
        F.greatest(F.lit(start), F.date_add("last_watch_date", threshold_days + 1)))
    return joined.withColumn("_first", first).filter(F.col("_first") <= F.lit(end_inclusive))


def churn_inactive_counts(profiles: DataFrame, sessions: DataFrame, start: dt.date,
                          end_inclusive: dt.date, threshold_days: int = 30) -> DataFrame:
    """``(run_date, row_count)`` of the churn list of every date, without building the lists.

    A listed row stays listed, so a date's count is the number of rows listed first
    on it or before.
    """
    first = (_churned_from(profiles, sessions, start, end_inclusive, threshold_days)
             .groupBy(F.col("_first").alias("run_date")).agg(F.count(F.lit(1)).alias("_new")))
    days = profiles.sparkSession.createDataFrame([(d,) for d in day_range(start, end_inclusive)],
                                                 "run_date date")
    total = F.sum(F.coalesce("_new", F.lit(0))).over(Window.orderBy("run_date"))
    return days.join(first, "run_date", "left").select("run_date", total.alias("row_count"))


def churn_inactive_periods(profiles: DataFrame, sessions: DataFrame, start: dt.date,
                           end_inclusive: dt.date, threshold_days: int = 30,
                           dates: list[dt.date] | None = None) -> DataFrame:
    """Churn rows for every run date in ``[start, end_inclusive]``, or those of ``dates``, in one job.

    A profile row qualifies on date ``d`` exactly when ``d > last + threshold``
    (or it has no sessions), so its qualifying dates form one interval that is
    generated directly: the work is proportional to the output, and no date
    list is joined against the profiles.
    """
    if dates is None:
        days = F.sequence(F.col("_first"), F.lit(end_inclusive))
    else:
        days = F.filter(F.array(*map(F.lit, dates)), lambda d: d >= F.col("_first"))
    dated = (_churned_from(profiles, sessions, start, end_inclusive, threshold_days)
             .withColumn("run_date", F.explode(days))
             .withColumn("days_since_last_watch", days_since(F.col("run_date"), "last_watch_date")))
    return dated.select(*CHURN_COLUMNS)


# ---------------------------------------------------------------- daily

def daily_valid_sessions(sessions: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """Rows starting in ``[start, end)`` (UTC) with a non-negative duration."""
    return sessions.filter(in_utc_days("session_start", start, end_exclusive)
                           & valid_duration(allow_zero=True))


def _profile_fields(profiles: DataFrame) -> DataFrame:
    return profiles.select("subscriber_id", F.col("name").alias("subscriber_name"),
                           "subscription_plan")


def top_subscribers(profiles: DataFrame, sessions: DataFrame, run_date: dt.date,
                    top_n: int = 10, ties: str = "shared",
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Top ``top_n`` subscribers by minutes on ``run_date`` (UTC day of session_start).

    Minutes and row counts are aggregated first, then joined to the profiles
    (an unprofiled subscriber vanishes, ``k`` profile rows give ``k``
    candidates) and only then ranked.
    """
    valid = sessions.filter(on_utc_day("session_start", run_date) & valid_duration(True))
    candidates = watch_time_by_subscriber(valid).join(_profile_fields(profiles), "subscriber_id")
    ranked = top_n_exact(candidates, "total_watch_time_minutes", "subscriber_id", top_n,
                         ties=ties, rank_name="watch_time_rank", position_name="row_num")
    return (ranked.withColumn("run_date", F.lit(run_date))
            .withColumn("pipeline_run_ts", run_timestamp(run_ts))
            .select(*DAILY_COLUMNS))


def top_subscribers_periods(profiles: DataFrame, sessions: DataFrame, start: dt.date,
                            end_inclusive: dt.date, top_n: int = 10, ties: str = "shared",
                            run_ts: dt.datetime | None = None) -> DataFrame:
    """Daily leaderboards for every day of ``[start, end_inclusive]`` in one job."""
    valid = daily_valid_sessions(sessions, start, end_inclusive + dt.timedelta(days=1))
    per_day = watch_time_by_subscriber(valid.withColumn("run_date", utc_day("session_start")),
                                       by=["run_date"])
    candidates = per_day.join(_profile_fields(profiles), "subscriber_id")
    ranked = top_n_exact(candidates, "total_watch_time_minutes", "subscriber_id", top_n,
                         partition_by="run_date", ties=ties, rank_name="watch_time_rank",
                         position_name="row_num")
    return ranked.withColumn("pipeline_run_ts", run_timestamp(run_ts)).select(*DAILY_COLUMNS)


def top_subscribers_by_plan(profiles: DataFrame, sessions: DataFrame, start: dt.date, end_inclusive: dt.date,
                            top_n: int = 10) -> DataFrame:
    """Leaderboards of every day within each plan, whose case does not matter; no plan is one of its own.

    Every profile row of a subscriber stands in the list of its plan. Equal minutes go by
    subscriber, then by name, those without one last.
    """
    valid = daily_valid_sessions(sessions, start, end_inclusive + dt.timedelta(days=1))
    per_day = watch_time_by_subscriber(valid.withColumn("run_date", utc_day("session_start")), by=["run_date"])
    candidates = per_day.join(_profile_fields(profiles), "subscriber_id").withColumn("plan_key", F.lower("subscription_plan"))
    plan, minutes = Window.partitionBy("run_date", "plan_key"), F.desc("total_watch_time_minutes")
    order = plan.orderBy(minutes, "subscriber_id", F.asc_nulls_last("subscriber_name"))
    kept = candidates.withColumn("row_num", F.row_number().over(order)).filter(F.col("row_num") <= top_n)
    return kept.withColumn("watch_time_rank", F.dense_rank().over(plan.orderBy(minutes))).select(*PLAN_COLUMNS)


# ---------------------------------------------------------------- weekly

def _catalog_fields(catalog: DataFrame) -> DataFrame:
    return catalog.select(*CATALOG_FIELDS)


def weekly_top_content(sessions: DataFrame, catalog: DataFrame, week_start_date: dt.date,
                       top_n: int | None = None) -> DataFrame:
    """Titles by distinct sessions in ``[week_start_date, +7 days)`` of session_date.

    Titles missing from the catalog keep NULL metadata; ``top_n`` caps the
    dense rank, so ties can yield more than ``top_n`` rows.  Positions order
    by views descending, then title id, then the catalog fields (NULLs
    first), so a title with several catalog rows gets a repeatable order.
    """
    end = week_start_date + dt.timedelta(days=7)
    rows = sessions.filter(in_period("session_date", week_start_date, end)
                           & not_null("session_id", "content_id"))
    joined = distinct_views_by_content(rows).join(_catalog_fields(catalog), "content_id", "left")
    ranked = top_n_with_ties(joined, "view_count", CATALOG_FIELDS, top_n,
                             rank_name="view_count_rank", position_name="row_num")
    return ranked.withColumn("week_start_date", F.lit(week_start_date)).select(*WEEKLY_COLUMNS)


def weekly_titles(sessions: DataFrame, catalog: DataFrame, start: dt.date,
                  end_inclusive: dt.date) -> DataFrame:
    """Titles with their distinct views, unranked, of every ISO week whose Monday lies in the range."""
    first_monday = start + dt.timedelta(days=(7 - start.weekday()) % 7)
    last_monday = end_inclusive - dt.timedelta(days=end_inclusive.weekday())
    rows = sessions.filter(in_period("session_date", first_monday,
                                     last_monday + dt.timedelta(days=7))
                           & not_null("session_id", "content_id"))
    per_week = distinct_views_by_content(
        rows.withColumn("week_start_date", week_start("session_date")), by=["week_start_date"])
    return per_week.join(_catalog_fields(catalog), "content_id", "left")


def weekly_top_content_periods(sessions: DataFrame, catalog: DataFrame, start: dt.date,
                               end_inclusive: dt.date, top_n: int | None = None) -> DataFrame:
    """Weekly rankings for every ISO week whose Monday lies in the range."""
    titles = weekly_titles(sessions, catalog, start, end_inclusive)
    ranked = top_n_with_ties(titles, "view_count", CATALOG_FIELDS, top_n,
                             partition_by="week_start_date", rank_name="view_count_rank",
                             position_name="row_num")
    return ranked.select(*WEEKLY_COLUMNS)


# ---------------------------------------------------------------- monthly

def premium_cohort(profiles: DataFrame, plan: str = "premium") -> DataFrame:
    """Cohort rows per subscriber: active profile rows on the plan, any case, untrimmed."""
    return (profiles.filter(flag_is("is_active", True) & plan_is(plan))
            .groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("cohort_rows")))


def _monthly_titles(profiles: DataFrame, catalog: DataFrame,
                    rows: DataFrame, by: list[str]) -> DataFrame:
    """Per-title minutes and viewers of the cohort, joined to active catalog rows.

    Sessions are first summed per (period, subscriber, title); each sum is then
    multiplied by the subscriber's number of cohort rows, which equals counting
    every session once per matching cohort row without repeating session rows.
    """
    per_viewer = (rows.groupBy(*by, "subscriber_id", "content_id")
                  .agg(F.sum("duration_minutes").alias("_minutes")))
    counted = per_viewer.join(premium_cohort(profiles), "subscriber_id")
    per_title = (counted.groupBy(*by, "content_id")
                 .agg(F.sum(F.col("_minutes") * F.col("cohort_rows")).alias("total_watch_time_minutes"),
                      F.countDistinct("subscriber_id").alias("unique_viewers")))
    active = _catalog_fields(catalog.filter(flag_is("is_active", True)))
    return per_title.join(active, "content_id")


def top_premium_content(profiles: DataFrame, sessions: DataFrame, catalog: DataFrame,
                        month_start_date: dt.date, top_n: int = 20,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Top ``top_n`` active titles by minutes of active premium subscribers in one month."""
    end = next_month_start(month_start_date)
    rows = sessions.filter(in_period("session_date", month_start_date, end)
                           & valid_duration(allow_zero=False))
    titles = _monthly_titles(profiles, catalog, rows, [])
    ranked = top_n_exact(titles, "total_watch_time_minutes", "content_id", top_n,
                         rank_name="watch_time_dense_rank", position_name="rank_position")
    return (ranked.withColumn("month_start_date", F.lit(month_start_date))
            .withColumn("pipeline_run_timestamp", run_timestamp(run_ts))
            .select(*MONTHLY_COLUMNS))


def top_premium_content_periods(profiles: DataFrame, sessions: DataFrame, catalog: DataFrame,
                                start: dt.date, end_inclusive: dt.date, top_n: int = 20,
                                run_ts: dt.datetime | None = None) -> DataFrame:
    """Monthly reports for every month whose first day lies in the range."""
    first = start if start.day == 1 else next_month_start(start.replace(day=1))
    last = end_inclusive.replace(day=1)
    if last < first:
        return top_premium_content(profiles, sessions, catalog, first, top_n, run_ts).limit(0)
    rows = sessions.filter(in_period("session_date", first, next_month_start(last))
                           & valid_duration(allow_zero=False))
    rows = rows.withColumn("month_start_date", month_start("session_date"))
    titles = _monthly_titles(profiles, catalog, rows, ["month_start_date"])
    ranked = top_n_exact(titles, "total_watch_time_minutes", "content_id", top_n,
                         partition_by="month_start_date", rank_name="watch_time_dense_rank",
                         position_name="rank_position")
    return ranked.withColumn("pipeline_run_timestamp", run_timestamp(run_ts)).select(*MONTHLY_COLUMNS)


def monthly_period_stats(report: DataFrame, month_start_date: dt.date | None = None) -> DataFrame:
    """Row count, summed minutes and viewers, and the dense-rank range per month.

    ``total_unique_viewers`` sums per-title distinct counts, so a person who
    watched two titles counts twice.  With ``month_start_date`` given, a month
    without report rows still yields one row with count 0 and NULL sums.
    """
    aggs = [F.count(F.lit(1)).alias("row_count"),
            F.sum("total_watch_time_minutes").alias("total_platform_watch_time_minutes"),
            F.sum("unique_viewers").alias("total_unique_viewers"),
            F.min("watch_time_dense_rank").alias("min_dense_rank"),
            F.max("watch_time_dense_rank").alias("max_dense_rank")]
    if month_start_date is None:
        return report.groupBy("month_start_date").agg(*aggs)
    one = report.filter(F.col("month_start_date") == F.lit(month_start_date)).agg(*aggs)
    return one.select(F.lit(month_start_date).alias("month_start_date"), "*")
