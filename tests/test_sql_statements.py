"""Every job that has a DuckDB statement returns exactly that statement's rows."""

import pytest

from marquee.jobs import reports as R
from marquee.jobs import runs as RU
from marquee.jobs import viewing as V

from .helpers import duck, duck_rows, rows_of

CASES = [
    (V.daily_watch_time_by_subscriber, V.DAILY_WATCH_TIME_BY_SUBSCRIBER_SQL),
    (V.daily_subscriber_full_ranking, V.DAILY_SUBSCRIBER_FULL_RANKING_SQL),
    (V.monthly_content_watch_time, V.MONTHLY_CONTENT_WATCH_TIME_SQL),
    (V.weekly_distinct_views_by_content, V.WEEKLY_DISTINCT_VIEWS_BY_CONTENT_SQL),
    (V.last_activity_by_subscriber, V.LAST_ACTIVITY_BY_SUBSCRIBER_SQL),
    (V.input_row_counts, V.INPUT_ROW_COUNTS_SQL),
    (V.session_null_profile, V.SESSION_NULL_PROFILE_SQL),
    (V.duplicate_dimension_keys, V.DUPLICATE_DIMENSION_KEYS_SQL),
    (V.daily_source_row_check, V.DAILY_SOURCE_ROW_CHECK_SQL),
    (V.inactivity_snapshot, V.INACTIVITY_SNAPSHOT_SQL),
    (V.session_date_drift, V.SESSION_DATE_DRIFT_SQL),
    (V.subscriber_watch_summary, V.SUBSCRIBER_WATCH_SUMMARY_SQL),
    (V.content_daily_views, V.CONTENT_DAILY_VIEWS_SQL),
    (V.monthly_watch_time_by_plan, V.MONTHLY_WATCH_TIME_BY_PLAN_SQL),
    (V.monthly_watch_time_by_genre, V.MONTHLY_WATCH_TIME_BY_GENRE_SQL),
    (V.late_rows_by_day, V.LATE_ROWS_BY_DAY_SQL),
    (V.orphan_sessions, V.ORPHAN_SESSIONS_SQL),
    (V.session_quarantine, V.SESSION_QUARANTINE_SQL),
    (V.dedupe_viewing_sessions, V.DEDUPE_VIEWING_SESSIONS_SQL),
    (V.active_premium_cohort, V.ACTIVE_PREMIUM_COHORT_SQL),
    (V.titles_watched_together, V.TITLES_WATCHED_TOGETHER_SQL),
    (R.daily_top_subscribers_by_plan, R.DAILY_TOP_SUBSCRIBERS_BY_PLAN_SQL),
    (R.churn_inactive_report, R.CHURN_INACTIVE_REPORT_SQL),
    (R.weekly_top_content_report, R.WEEKLY_TOP_CONTENT_REPORT_SQL),
    (R.monthly_report_period_stats, R.MONTHLY_REPORT_PERIOD_STATS_SQL),
    (R.churned_counts_by_plan, R.CHURNED_COUNTS_BY_PLAN_SQL),
    (R.backfill_churn_inactive, R.BACKFILL_CHURN_INACTIVE_SQL),
    (R.backfill_weekly_top_content, R.BACKFILL_WEEKLY_TOP_CONTENT_SQL),
    (RU.validate_run_requests, RU.VALIDATE_RUN_REQUESTS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, data_root, dataset, job, sql):
    data_dir = f"{data_root}/{dataset}"
    df = job(spark, data_dir)
    con = duck(data_dir)
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    if job in OPEN_ORDER:
        # Which of a title's catalog rows takes which position is left open,
        # so positions are compared per title and the rows without them.
        keys = ["content_id", "week_start_date", "row_num"]
        assert rows_of(df.select(*keys)) == duck_rows(
            con, f"SELECT {', '.join(keys)} FROM ({sql})")[1]
        rest = [c for c in cols if c != "row_num"]
        assert rows_of(df.select(*rest)) == duck_rows(
            con, f"SELECT {', '.join(rest)} FROM ({sql})")[1]
    else:
        assert rows_of(df) == expected


OPEN_ORDER = {R.weekly_top_content_report, R.backfill_weekly_top_content}


def test_daily_report_matches_statement_without_run_time(spark, sf001):
    df = R.daily_top_subscribers_report(spark, sf001).drop("pipeline_run_ts")
    sql = """
    WITH d AS (SELECT CAST(timezone('UTC', session_start) AS DATE) AS day, subscriber_id,
                 CAST(SUM(duration_minutes) AS BIGINT) AS total_watch_time_minutes, COUNT(*) AS session_count
               FROM viewing_sessions WHERE duration_minutes >= 0
                 AND CAST(timezone('UTC', session_start) AS DATE) =
                     (SELECT MAX(CAST(timezone('UTC', session_start) AS DATE)) FROM viewing_sessions)
               GROUP BY 1, 2),
         c AS (SELECT d.*, p.name AS subscriber_name, p.subscription_plan FROM d JOIN subscriber_profiles p USING (subscriber_id)),
         t AS (SELECT * FROM c ORDER BY total_watch_time_minutes DESC, subscriber_id LIMIT 10)
    SELECT day AS run_date,
      CAST(DENSE_RANK() OVER (ORDER BY total_watch_time_minutes DESC) AS INTEGER) AS watch_time_rank,
      CAST(ROW_NUMBER() OVER (ORDER BY total_watch_time_minutes DESC, subscriber_id) AS INTEGER) AS row_num,
      subscriber_id, subscriber_name, subscription_plan, total_watch_time_minutes, session_count FROM t
    """
    cols, expected = duck_rows(duck(sf001), sql)
    assert df.columns == cols
    assert rows_of(df.drop("subscriber_name")) == rows_of_drop(expected, cols, "subscriber_name")


def rows_of_drop(counter, cols, name):
    i = cols.index(name)
    from collections import Counter
    return Counter({tuple(v for j, v in enumerate(k) if j != i): n for k, n in counter.items()})


def test_monthly_report_matches_statement_without_run_time(spark, sf001):
    df = R.monthly_premium_content_report(spark, sf001).drop("pipeline_run_timestamp")
    cols, expected = duck_rows(duck(sf001), R.MONTHLY_PREMIUM_TITLES_SQL)
    assert df.columns == cols
    assert rows_of(df) == expected
