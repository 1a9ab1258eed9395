"""Viewing analytics jobs: the aggregates behind the reports and their monitors.

Each job reads whole tables from ``data_dir`` and returns a DataFrame.  The
``*_SQL`` constants state the same results as DuckDB SQL over views named
like the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import days_since, month_start, utc_day, week_start
from marquee.jobs.common import DataSpan, catalog, profiles, sessions, tables_root
from marquee.operators.quality import duplicate_keys, null_profile
from marquee.operators.ranking import rank_all
from marquee.operators.related import related_titles
from marquee.operators.viewing import (SESSION_COLUMNS, distinct_views_by_content,
                                       last_activity, not_null, valid_duration,
                                       watch_time_and_viewers_by_content,
                                       watch_time_by_subscriber)
from marquee.plans import reports
from marquee.plans.churn_risk import churn_risk

# UTC calendar day of a TIMESTAMPTZ in DuckDB.
_UTC_DAY = "CAST(timezone('UTC', session_start) AS DATE)"


def daily_watch_time_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and valid rows per (UTC day, subscriber) over the whole history."""
    valid = sessions(spark, data_dir).filter(
        F.col("subscriber_id").isNotNull() & valid_duration(allow_zero=True))
    return watch_time_by_subscriber(valid.withColumn("watch_date", utc_day("session_start")),
                                    by=["watch_date"])


DAILY_WATCH_TIME_BY_SUBSCRIBER_SQL = f"""
SELECT {_UTC_DAY} AS watch_date, subscriber_id,
       CAST(SUM(duration_minutes) AS BIGINT) AS total_watch_time_minutes,
       COUNT(*) AS session_count
FROM viewing_sessions
WHERE subscriber_id IS NOT NULL AND duration_minutes IS NOT NULL AND duration_minutes >= 0
GROUP BY 1, 2
"""


def daily_subscriber_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewing subscriber of every UTC day, ranked by minutes with no cap."""
    per_day = daily_watch_time_by_subscriber(spark, data_dir).drop("session_count")
    ranked = rank_all(per_day, "total_watch_time_minutes", "subscriber_id",
                      partition_by="watch_date", rank_name="watch_time_rank",
                      position_name="row_num")
    return ranked.select("watch_date", "subscriber_id", "total_watch_time_minutes",
                         "watch_time_rank", "row_num")


DAILY_SUBSCRIBER_FULL_RANKING_SQL = f"""
WITH d AS (
  SELECT {_UTC_DAY} AS watch_date, subscriber_id,
         CAST(SUM(duration_minutes) AS BIGINT) AS total_watch_time_minutes
  FROM viewing_sessions
  WHERE subscriber_id IS NOT NULL AND duration_minutes IS NOT NULL AND duration_minutes >= 0
  GROUP BY 1, 2)
SELECT watch_date, subscriber_id, total_watch_time_minutes,
  CAST(DENSE_RANK() OVER (PARTITION BY watch_date ORDER BY total_watch_time_minutes DESC) AS INTEGER) AS watch_time_rank,
  CAST(ROW_NUMBER() OVER (PARTITION BY watch_date ORDER BY total_watch_time_minutes DESC, subscriber_id) AS INTEGER) AS row_num
FROM d
"""


def monthly_content_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and distinct viewers per (month of session_date, title)."""
    rows = sessions(spark, data_dir).filter(valid_duration(allow_zero=False))
    return watch_time_and_viewers_by_content(
        rows.withColumn("month_start_date", month_start("session_date")), by=["month_start_date"])


MONTHLY_CONTENT_WATCH_TIME_SQL = """
SELECT CAST(date_trunc('month', session_date) AS DATE) AS month_start_date, content_id,
       CAST(SUM(duration_minutes) AS BIGINT) AS total_watch_time_minutes,
       COUNT(DISTINCT subscriber_id) AS unique_viewers
FROM viewing_sessions WHERE duration_minutes > 0
GROUP BY 1, 2
"""


def approx_monthly_content_viewers(spark: SparkSession, data_dir: str,
                                   log2_registers: int = 12) -> DataFrame:
    """As :func:`monthly_content_watch_time` with distinct viewers from a HyperLogLog sketch.

    The sketch lists the values of small groups, so those are counted almost
    exactly; 4,096 registers keep the standard error of large ones below 2%.  It is
    merged map-side, so no group is shuffled as raw rows.
    """
    rows = sessions(spark, data_dir).filter(valid_duration(allow_zero=False))
    return (rows.withColumn("month_start_date", month_start("session_date"))
            .groupBy("month_start_date", "content_id")
            .agg(F.sum("duration_minutes").alias("total_watch_time_minutes"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("subscriber_id", log2_registers))
                 .alias("approx_unique_viewers")))


def weekly_distinct_views_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per (ISO week, title)."""
    rows = sessions(spark, data_dir).filter(not_null("session_id", "content_id"))
    return distinct_views_by_content(rows.withColumn("week_start_date", week_start("session_date")),
                                     by=["week_start_date"])


WEEKLY_DISTINCT_VIEWS_BY_CONTENT_SQL = """
SELECT CAST(date_trunc('week', session_date) AS DATE) AS week_start_date, content_id,
       COUNT(DISTINCT session_id) AS view_count
FROM viewing_sessions WHERE session_id IS NOT NULL AND content_id IS NOT NULL
GROUP BY 1, 2
"""


def last_activity_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest session date and row count of every subscriber id in the sessions."""
    return last_activity(sessions(spark, data_dir))


LAST_ACTIVITY_BY_SUBSCRIBER_SQL = """
SELECT subscriber_id, MAX(session_date) AS last_watch_date, COUNT(*) AS session_rows
FROM viewing_sessions WHERE subscriber_id IS NOT NULL GROUP BY 1
"""


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each report input table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in (("subscriber_profiles", profiles(spark, data_dir)),
                              ("viewing_sessions", sessions(spark, data_dir)),
                              ("content_catalog", catalog(spark, data_dir)))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


INPUT_ROW_COUNTS_SQL = """
SELECT 'subscriber_profiles' AS table_name, COUNT(*) AS row_count FROM subscriber_profiles
UNION ALL SELECT 'viewing_sessions', COUNT(*) FROM viewing_sessions
UNION ALL SELECT 'content_catalog', COUNT(*) FROM content_catalog
"""


def session_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and NULL count of every session column, in one pass."""
    return null_profile(sessions(spark, data_dir), SESSION_COLUMNS)


SESSION_NULL_PROFILE_SQL = "SELECT COUNT(*) AS total_rows, " + ", ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in SESSION_COLUMNS
) + " FROM viewing_sessions"


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys of the profile and catalog dimensions, with version counts."""
    out = None
    for name, df, key in (("subscriber_profiles", profiles(spark, data_dir), "subscriber_id"),
                          ("content_catalog", catalog(spark, data_dir), "content_id")):
        part = duplicate_keys(df, key).select(F.lit(name).alias("table_name"),
                                              F.col(key).alias("key_value"), "row_count",
                                              "distinct_versions")
        out = part if out is None else out.unionByName(part)
    return out


DUPLICATE_DIMENSION_KEYS_SQL = """
WITH p AS (SELECT subscriber_id, name, subscription_plan, is_active, churn_date, signup_date,
                  updated_at, COUNT(*) AS n FROM subscriber_profiles GROUP BY ALL),
     c AS (SELECT content_id, title, genre, content_type, release_year, is_active,
                  COUNT(*) AS n FROM content_catalog GROUP BY ALL)
SELECT 'subscriber_profiles' AS table_name, subscriber_id AS key_value,
       CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS distinct_versions
FROM p GROUP BY 1, 2 HAVING SUM(n) >= 2
UNION ALL
SELECT 'content_catalog', content_id, CAST(SUM(n) AS BIGINT), COUNT(*)
FROM c GROUP BY 1, 2 HAVING SUM(n) >= 2
"""


def daily_source_row_check(spark: SparkSession, data_dir: str,
                           min_source_rows: int = 1) -> DataFrame:
    """Valid source rows of every UTC day from the first to the last, gaps included."""
    s = sessions(spark, data_dir)
    counts = (s.filter(valid_duration(allow_zero=True))
              .groupBy(utc_day("session_start").alias("run_date"))
              .agg(F.count(F.lit(1)).alias("valid_rows")))
    span = s.agg(F.min(utc_day("session_start")).alias("a"), F.max(utc_day("session_start")).alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("run_date"))
    out = days.join(counts, "run_date", "left").withColumn(
        "valid_rows", F.coalesce("valid_rows", F.lit(0)).cast("bigint"))
    return out.withColumn("passed", F.col("valid_rows") >= min_source_rows)


DAILY_SOURCE_ROW_CHECK_SQL = f"""
WITH c AS (SELECT {_UTC_DAY} AS run_date, COUNT(*) AS valid_rows FROM viewing_sessions
           WHERE duration_minutes IS NOT NULL AND duration_minutes >= 0 GROUP BY 1),
     s AS (SELECT MIN({_UTC_DAY}) AS a, MAX({_UTC_DAY}) AS b FROM viewing_sessions),
     d AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS run_date FROM s)
SELECT d.run_date, COALESCE(c.valid_rows, 0) AS valid_rows, COALESCE(c.valid_rows, 0) >= 1 AS passed
FROM d LEFT JOIN c USING (run_date)
"""


def inactivity_snapshot(spark: SparkSession, data_dir: str,
                        as_of_date: dt.date | None = None) -> DataFrame:
    """Every profile row with its last viewing date and days since ``as_of_date``.

    ``as_of_date`` defaults to the day after the newest session date.
    """
    s = sessions(spark, data_dir)
    as_of = as_of_date or DataSpan(s).report_date
    joined = (profiles(spark, data_dir).select("subscriber_id", "subscription_plan", "is_active")
              .join(reports.last_watch_dates(s), "subscriber_id", "left"))
    return (joined.withColumn("days_since_last_watch", days_since(as_of, "last_watch_date"))
            .withColumn("as_of_date", F.lit(as_of)))


_REPORT_DATE = "(SELECT MAX(session_date) + 1 FROM viewing_sessions)"

INACTIVITY_SNAPSHOT_SQL = f"""
WITH l AS (SELECT subscriber_id, MAX(session_date) AS last_watch_date FROM viewing_sessions
           WHERE subscriber_id IS NOT NULL GROUP BY 1)
SELECT p.subscriber_id, p.subscription_plan, p.is_active, l.last_watch_date,
       CAST({_REPORT_DATE} - l.last_watch_date AS INTEGER) AS days_since_last_watch,
       CAST({_REPORT_DATE} AS DATE) AS as_of_date
FROM subscriber_profiles p LEFT JOIN l USING (subscriber_id)
"""


def session_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and viewers per (UTC day of start, stored session_date minus that day)."""
    s = sessions(spark, data_dir).withColumn("utc_date", utc_day("session_start"))
    return (s.groupBy("utc_date", F.datediff("session_date", "utc_date").alias("day_offset"))
            .agg(F.count(F.lit(1)).alias("session_rows"),
                 F.countDistinct("subscriber_id").alias("distinct_subscribers")))


SESSION_DATE_DRIFT_SQL = f"""
SELECT {_UTC_DAY} AS utc_date, CAST(session_date - {_UTC_DAY} AS INTEGER) AS day_offset,
       COUNT(*) AS session_rows, COUNT(DISTINCT subscriber_id) AS distinct_subscribers
FROM viewing_sessions GROUP BY 1, 2
"""


def subscriber_watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime minutes, rows, distinct sessions and titles, first/last day, profile flag."""
    s = sessions(spark, data_dir).filter(F.col("subscriber_id").isNotNull())
    minutes = F.when(valid_duration(allow_zero=True), F.col("duration_minutes"))
    summary = s.groupBy("subscriber_id").agg(
        F.coalesce(F.sum(minutes), F.lit(0)).alias("total_watch_time_minutes"),
        F.count(F.lit(1)).alias("session_rows"),
        F.countDistinct("session_id").alias("distinct_sessions"),
        F.countDistinct("content_id").alias("distinct_titles"),
        F.min("session_date").alias("first_watch_date"),
        F.max("session_date").alias("last_watch_date"))
    known = (profiles(spark, data_dir).select("subscriber_id").distinct()
             .withColumn("has_profile", F.lit(True)))
    return (summary.join(known, "subscriber_id", "left")
            .withColumn("has_profile", F.coalesce("has_profile", F.lit(False))))


SUBSCRIBER_WATCH_SUMMARY_SQL = """
SELECT s.subscriber_id,
  CAST(COALESCE(SUM(duration_minutes) FILTER (WHERE duration_minutes >= 0), 0) AS BIGINT) AS total_watch_time_minutes,
  COUNT(*) AS session_rows, COUNT(DISTINCT session_id) AS distinct_sessions,
  COUNT(DISTINCT content_id) AS distinct_titles,
  MIN(session_date) AS first_watch_date, MAX(session_date) AS last_watch_date,
  s.subscriber_id IN (SELECT subscriber_id FROM subscriber_profiles) AS has_profile
FROM viewing_sessions s WHERE s.subscriber_id IS NOT NULL GROUP BY s.subscriber_id
"""


def content_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions and viewers and minutes per (session_date, title)."""
    s = sessions(spark, data_dir).filter(F.col("content_id").isNotNull())
    minutes = F.when(valid_duration(allow_zero=False), F.col("duration_minutes"))
    return s.groupBy("session_date", "content_id").agg(
        F.countDistinct("session_id").alias("distinct_sessions"),
        F.countDistinct("subscriber_id").alias("distinct_viewers"),
        F.coalesce(F.sum(minutes), F.lit(0)).alias("total_watch_time_minutes"))


CONTENT_DAILY_VIEWS_SQL = """
SELECT session_date, content_id, COUNT(DISTINCT session_id) AS distinct_sessions,
  COUNT(DISTINCT subscriber_id) AS distinct_viewers,
  CAST(COALESCE(SUM(duration_minutes) FILTER (WHERE duration_minutes > 0), 0) AS BIGINT) AS total_watch_time_minutes
FROM viewing_sessions WHERE content_id IS NOT NULL GROUP BY 1, 2
"""


def monthly_watch_time_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly minutes, viewers and rows per lower-cased plan.

    Sessions are summed per (month, subscriber) before meeting the distinct
    plan keys of the subscriber's profile rows, so a session counts once per
    distinct plan key and repeated profile rows do not multiply it.
    """
    s = sessions(spark, data_dir).filter(
        F.col("subscriber_id").isNotNull() & valid_duration(allow_zero=False))
    per_viewer = (s.groupBy(month_start("session_date").alias("month_start_date"), "subscriber_id")
                  .agg(F.sum("duration_minutes").alias("_m"), F.count(F.lit(1)).alias("_r")))
    plans = (profiles(spark, data_dir)
             .select("subscriber_id", F.lower("subscription_plan").alias("plan_key")).distinct())
    return (per_viewer.join(plans, "subscriber_id")
            .groupBy("month_start_date", "plan_key")
            .agg(F.sum("_m").alias("total_watch_time_minutes"),
                 F.count(F.lit(1)).alias("unique_viewers"),
                 F.sum("_r").alias("session_rows")))


MONTHLY_WATCH_TIME_BY_PLAN_SQL = """
WITH k AS (SELECT DISTINCT subscriber_id, lower(subscription_plan) AS plan_key FROM subscriber_profiles)
SELECT CAST(date_trunc('month', s.session_date) AS DATE) AS month_start_date, k.plan_key,
  CAST(SUM(s.duration_minutes) AS BIGINT) AS total_watch_time_minutes,
  COUNT(DISTINCT s.subscriber_id) AS unique_viewers, COUNT(*) AS session_rows
FROM viewing_sessions s JOIN k USING (subscriber_id)
WHERE s.subscriber_id IS NOT NULL AND s.duration_minutes > 0
GROUP BY 1, 2
"""


def monthly_watch_time_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly minutes, titles and viewers per catalog genre (as stored).

    Sessions are summed per (month, title, subscriber) first; each sum then
    meets the distinct genres of its title's catalog rows.
    """
    s = sessions(spark, data_dir).filter(
        F.col("content_id").isNotNull() & valid_duration(allow_zero=False))
    per_pair = (s.groupBy(month_start("session_date").alias("month_start_date"),
                          "content_id", "subscriber_id")
                .agg(F.sum("duration_minutes").alias("_m")))
    genres = catalog(spark, data_dir).select("content_id", "genre").distinct()
    return (per_pair.join(genres, "content_id")
            .groupBy("month_start_date", "genre")
            .agg(F.sum("_m").alias("total_watch_time_minutes"),
                 F.countDistinct("content_id").alias("distinct_titles"),
                 F.countDistinct("subscriber_id").alias("unique_viewers")))


MONTHLY_WATCH_TIME_BY_GENRE_SQL = """
WITH g AS (SELECT DISTINCT content_id, genre FROM content_catalog)
SELECT CAST(date_trunc('month', s.session_date) AS DATE) AS month_start_date, g.genre,
  CAST(SUM(s.duration_minutes) AS BIGINT) AS total_watch_time_minutes,
  COUNT(DISTINCT s.content_id) AS distinct_titles, COUNT(DISTINCT s.subscriber_id) AS unique_viewers
FROM viewing_sessions s JOIN g USING (content_id)
WHERE s.content_id IS NOT NULL AND s.duration_minutes > 0
GROUP BY 1, 2
"""


def late_rows_by_day(spark: SparkSession, data_dir: str, run_hour_utc: int = 7) -> DataFrame:
    """Per UTC day, rows ingested after the next morning's scheduled run."""
    s = sessions(spark, data_dir).withColumn("session_day", utc_day("session_start"))
    run_at = F.timestamp_micros(
        F.unix_date(F.date_add("session_day", 1)).cast("long") * 86_400_000_000
        + run_hour_utc * 3_600_000_000)
    late = F.col("ingested_at") > run_at
    valid = valid_duration(allow_zero=True) & F.col("subscriber_id").isNotNull()
    out = s.groupBy("session_day").agg(F.count(F.lit(1)).alias("total_rows"),
                                       F.count_if(late).alias("late_rows"),
                                       F.count_if(late & valid).alias("late_valid_rows"))
    return out.withColumn("needs_rerun", F.col("late_valid_rows") > 0)


LATE_ROWS_BY_DAY_SQL = f"""
WITH s AS (SELECT *, {_UTC_DAY} AS session_day,
             ingested_at > (CAST({_UTC_DAY} AS TIMESTAMP) + INTERVAL 31 HOUR) AT TIME ZONE 'UTC' AS late
           FROM viewing_sessions)
SELECT session_day, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE late) AS late_rows,
  COUNT(*) FILTER (WHERE late AND duration_minutes >= 0 AND subscriber_id IS NOT NULL) AS late_valid_rows,
  COUNT(*) FILTER (WHERE late AND duration_minutes >= 0 AND subscriber_id IS NOT NULL) > 0 AS needs_rerun
FROM s GROUP BY 1
"""


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows and ids of sessions naming an unknown subscriber or title.

    Rows are counted per (month, id) first, so the anti-joins see one row per
    id and month instead of every session row.
    """
    s = sessions(spark, data_dir).withColumn("month_start_date", month_start("session_date"))
    out = None
    for reason, key, dim in (("unknown_subscriber", "subscriber_id", profiles(spark, data_dir)),
                             ("unknown_content", "content_id", catalog(spark, data_dir))):
        per_id = (s.filter(F.col(key).isNotNull()).groupBy("month_start_date", key)
                  .agg(F.count(F.lit(1)).alias("_n")))
        orphans = per_id.join(dim.select(key).distinct(), key, "left_anti")
        part = (orphans.groupBy("month_start_date")
                .agg(F.sum("_n").alias("orphan_rows"), F.count(F.lit(1)).alias("distinct_ids"))
                .select("month_start_date", F.lit(reason).alias("reason"), "orphan_rows",
                        "distinct_ids"))
        out = part if out is None else out.unionByName(part)
    return out


ORPHAN_SESSIONS_SQL = """
SELECT CAST(date_trunc('month', session_date) AS DATE) AS month_start_date, 'unknown_subscriber' AS reason,
  COUNT(*) AS orphan_rows, COUNT(DISTINCT subscriber_id) AS distinct_ids
FROM viewing_sessions WHERE subscriber_id IS NOT NULL
  AND subscriber_id NOT IN (SELECT subscriber_id FROM subscriber_profiles) GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', session_date) AS DATE), 'unknown_content', COUNT(*), COUNT(DISTINCT content_id)
FROM viewing_sessions WHERE content_id IS NOT NULL
  AND content_id NOT IN (SELECT content_id FROM content_catalog) GROUP BY 1
"""


def session_defect(column_prefix: str = "") -> F.Column:
    """First defect that makes the reports drop a session row, or NULL when clean."""
    def c(name: str) -> F.Column:
        return F.col(column_prefix + name)
    return (F.when(c("subscriber_id").isNull(), "null_subscriber_id")
            .when(c("session_id").isNull(), "null_session_id")
            .when(c("content_id").isNull(), "null_content_id")
            .when(c("duration_minutes").isNull(), "null_duration")
            .when(c("duration_minutes") < 0, "negative_duration")
            .when(c("session_end").isNotNull() & (c("session_end") < c("session_start")),
                  "end_before_start"))


def label_sessions(s: DataFrame) -> DataFrame:
    return s.withColumn("reject_reason", session_defect())


def session_quarantine(spark: SparkSession, data_dir: str, table_root: str | None = None
                       ) -> DataFrame:
    """Label every session row and route clean and defective rows to two tables.

    Returns both tables read back, every row with its ``reject_reason``.
    """
    labelled = label_sessions(sessions(spark, data_dir))
    root = tables_root(spark, table_root)
    clean_path, quarantine_path = f"{root}/sessions_clean", f"{root}/sessions_quarantine"
    labelled.filter(F.col("reject_reason").isNull()).drop("reject_reason") \
        .write.mode("overwrite").parquet(clean_path)
    labelled.filter(F.col("reject_reason").isNotNull()) \
        .write.mode("overwrite").parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).withColumn("reject_reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(quarantine_path)
    return clean.unionByName(bad).select(*SESSION_COLUMNS, "reject_reason")


SESSION_QUARANTINE_SQL = """
SELECT *, CASE WHEN subscriber_id IS NULL THEN 'null_subscriber_id'
  WHEN session_id IS NULL THEN 'null_session_id' WHEN content_id IS NULL THEN 'null_content_id'
  WHEN duration_minutes IS NULL THEN 'null_duration' WHEN duration_minutes < 0 THEN 'negative_duration'
  WHEN session_end IS NOT NULL AND session_end < session_start THEN 'end_before_start' END AS reject_reason
FROM viewing_sessions
"""


def dedupe_viewing_sessions(spark: SparkSession, data_dir: str, table_root: str | None = None
                            ) -> DataFrame:
    """Drop exact repeated rows (all columns, NULLs equal) and write the session table.

    ``distinct`` is a grouped aggregate over all columns: copies collapse in
    the map tasks, so a row repeated millions of times is shuffled once per
    task, not once per copy.
    """
    out_path = f"{tables_root(spark, table_root)}/viewing_sessions_dedup"
    sessions(spark, data_dir).select(*SESSION_COLUMNS).distinct() \
        .write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(*SESSION_COLUMNS)


DEDUPE_VIEWING_SESSIONS_SQL = """
SELECT DISTINCT session_id, subscriber_id, content_id, session_start, session_end, session_date,
  duration_minutes, ingested_at FROM viewing_sessions
"""


def active_premium_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers of the monthly report's cohort with their number of cohort rows."""
    return reports.premium_cohort(profiles(spark, data_dir))


ACTIVE_PREMIUM_COHORT_SQL = """
SELECT subscriber_id, COUNT(*) AS cohort_rows FROM subscriber_profiles
WHERE is_active = TRUE AND lower(subscription_plan) = 'premium' GROUP BY 1
"""


def titles_watched_together(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """For each title, the ``top_n`` others whose audience overlaps most with its own."""
    return related_titles(sessions(spark, data_dir), top_n)


TITLES_WATCHED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT content_id, subscriber_id FROM viewing_sessions
           WHERE content_id IS NOT NULL AND subscriber_id IS NOT NULL AND duration_minutes > 0),
     n AS (SELECT content_id, COUNT(*) AS viewers FROM v GROUP BY 1),
     p AS (SELECT a.content_id, b.content_id AS related_content_id, COUNT(*) AS shared_viewers
           FROM v a JOIN v b ON a.subscriber_id = b.subscriber_id AND a.content_id <> b.content_id GROUP BY 1, 2),
     s AS (SELECT p.*, shared_viewers / (x.viewers + y.viewers - shared_viewers) AS similarity
           FROM p JOIN n x USING (content_id) JOIN n y ON y.content_id = related_content_id)
SELECT content_id, CAST(ROW_NUMBER() OVER (PARTITION BY content_id
         ORDER BY similarity DESC, shared_viewers DESC, related_content_id) AS INTEGER) AS position,
  related_content_id, shared_viewers, similarity
FROM s QUALIFY position <= 10
"""


def churn_risk_scores(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 4, 30),
                      horizon_days: int = 60) -> DataFrame:
    """Chance of every current subscriber to churn in the days after ``cutoff``."""
    return churn_risk(profiles(spark, data_dir), sessions(spark, data_dir), cutoff, horizon_days)
