"""Hand-built edge cases for ranking, periods, reports and checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.functions.dates import parse_run_date, previous_iso_week, previous_month
from marquee.operators.quality import CheckSpec, duplicate_keys, evaluate_checks
from marquee.operators.ranking import rank_all, top_n_exact, top_n_with_ties
from marquee.plans import reports

D = dt.date
UTC = dt.timezone.utc

PROFILE_SCHEMA = ("subscriber_id long, name string, subscription_plan string, is_active boolean, "
                  "churn_date date, signup_date date, updated_at timestamp")
SESSION_SCHEMA = ("session_id long, subscriber_id long, content_id long, session_start timestamp, "
                  "session_end timestamp, session_date date, duration_minutes long, ingested_at timestamp")
CATALOG_SCHEMA = ("content_id long, title string, genre string, content_type string, "
                  "release_year int, is_active boolean")


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def session(sid, sub, content, start, minutes, day=None):
    return (sid, sub, content, start, None, day or start.date(), minutes, start)


def test_top_n_exact_shared_and_broken(spark):
    df = spark.createDataFrame([(1, 9), (2, 9), (3, 7), (4, 7), (5, 5)], "k long, m long")
    shared = top_n_exact(df, "m", "k", 2).orderBy("row_num").collect()
    assert [(r.k, r.dense_rank, r.row_num) for r in shared] == [(1, 1, 1), (2, 1, 2)]
    broken = top_n_exact(df, "m", "k", 2, ties="broken").orderBy("row_num").collect()
    assert [r.dense_rank for r in broken] == [1, 2]
    with_ties = top_n_with_ties(df, "m", "k", 2).orderBy("row_num").collect()
    assert [(r.k, r.dense_rank, r.row_num) for r in with_ties] == [
        (1, 1, 1), (2, 1, 2), (3, 2, 3), (4, 2, 4)]


def test_rank_all_equals_window(spark):
    rows = [(p, k, (k * 7919) % 13) for p in range(3) for k in range(200)]
    rows += [(1, 1000 + k, 5) for k in range(300)]  # a large tie group
    df = spark.createDataFrame(rows, "p long, k long, m long").repartition(7)
    got = rank_all(df, "m", "k", partition_by="p")
    w = Window.partitionBy("p")
    naive = df.select("p", "k", "m",
                      F.dense_rank().over(w.orderBy(F.desc("m"))).alias("dense_rank"),
                      F.row_number().over(w.orderBy(F.desc("m"), "k")).alias("row_num"))
    assert sorted(got.select("p", "k", "m", "dense_rank", "row_num").collect()) == \
        sorted(naive.collect())


def test_periods():
    assert previous_iso_week(D(2025, 1, 6), warn=False) == (D(2024, 12, 30), D(2025, 1, 6))
    with pytest.warns(UserWarning):
        assert previous_iso_week(D(2025, 1, 12)) == (D(2024, 12, 30), D(2025, 1, 6))
    assert previous_month(D(2024, 3, 15)) == (D(2024, 2, 1), D(2024, 3, 1))
    assert parse_run_date("2025-03-15") == D(2025, 3, 15)
    for bad in ("2025-3-15", "20250315", "2025-02-30", "2025-03-15\n", " 2025-03-15"):
        with pytest.raises(ValueError):
            parse_run_date(bad)


def test_churn_boundaries(spark):
    run = D(2025, 5, 15)
    profiles = spark.createDataFrame([
        (1, "a", "basic", False, None, D(2024, 1, 1), ts(2024, 1, 1)),
        (2, "b", "basic", False, None, D(2024, 1, 1), ts(2024, 1, 1)),
        (3, "c", "basic", False, None, D(2024, 1, 1), ts(2024, 1, 1)),
        (4, "d", "basic", False, None, D(2024, 1, 1), ts(2024, 1, 1)),
        (5, "e", "basic", None, None, D(2024, 1, 1), ts(2024, 1, 1)),
        (2, "b", "basic", False, None, D(2024, 1, 1), ts(2024, 1, 1)),
    ], PROFILE_SCHEMA)
    sessions = spark.createDataFrame([
        session(1, 1, 1, ts(2025, 4, 15, 12), 5),   # exactly 30 days: out
        session(2, 2, 1, ts(2025, 4, 14, 12), 5),   # 31 days: in (twice, repeated profile)
        session(3, 4, 1, ts(2025, 5, 20, 12), 5),   # after the run date: out
        session(4, 5, 1, ts(2025, 1, 1, 12), 5),    # NULL flag: never churned
    ], SESSION_SCHEMA)
    got = reports.churn_inactive(profiles, sessions, run).collect()
    assert sorted((r.subscriber_id, r.days_since_last_watch) for r in got) == [
        (2, 31), (2, 31), (3, None)]
    ranged = reports.churn_inactive_periods(profiles, sessions, D(2025, 5, 14), D(2025, 5, 16))
    singles = [r for d in (D(2025, 5, 14), D(2025, 5, 15), D(2025, 5, 16))
               for r in reports.churn_inactive(profiles, sessions, d).collect()]
    assert sorted(ranged.collect()) == sorted(singles)


def test_daily_report_rules(spark):
    day = D(2025, 3, 15)
    profiles = spark.createDataFrame([
        (1, "one", "basic", True, None, D(2024, 1, 1), ts(2024, 1, 1)),
        (2, "two", "premium", True, None, D(2024, 1, 1), ts(2024, 1, 1)),
    ], PROFILE_SCHEMA)
    sessions = spark.createDataFrame([
        session(1, 1, 1, ts(2025, 3, 15, 10), None),
        session(2, 1, 1, ts(2025, 3, 15, 11), -1),
        session(3, 1, 1, ts(2025, 3, 15, 12), 0),
        session(4, 1, 1, ts(2025, 3, 15, 23, 59, 59), 5),
        session(5, 1, 1, ts(2025, 3, 16, 0, 0, 0), 50),   # next UTC day
        session(6, 9, 1, ts(2025, 3, 15, 9), 500),          # heaviest viewer, no profile
        session(7, 2, 1, ts(2025, 3, 15, 9), 3),
    ], SESSION_SCHEMA)
    got = reports.top_subscribers(profiles, sessions, day).orderBy("row_num").collect()
    assert [(r.subscriber_id, r.total_watch_time_minutes, r.session_count, r.watch_time_rank)
            for r in got] == [(1, 5, 2, 1), (2, 3, 1, 2)]
    ranged = reports.top_subscribers_periods(profiles, sessions, day, D(2025, 3, 16)).drop(
        "pipeline_run_ts")
    assert ranged.filter(F.col("run_date") == D(2025, 3, 16)).count() == 1


def test_weekly_and_monthly_rules(spark):
    catalog = spark.createDataFrame([
        (1, "t1", "drama", "movie", 2000, True), (1, "t1", "drama", "movie", 2000, True),
        (2, "t2", "drama", "movie", 2000, False), (3, "t3", "comedy", "movie", 2000, True)],
        CATALOG_SCHEMA)
    sessions = spark.createDataFrame([
        session(10, 1, 1, ts(2025, 1, 7, 8), 10), session(10, 1, 1, ts(2025, 1, 7, 9), 10),
        session(None, 1, 1, ts(2025, 1, 7, 9), 10), session(11, 1, 99, ts(2025, 1, 8, 9), 10),
        session(20, 1, 3, ts(2024, 2, 29, 9), 7), session(21, 1, 3, ts(2024, 3, 1, 9), 7),
        session(22, 2, 3, ts(2024, 2, 10, 9), 7), session(23, 3, 3, ts(2024, 2, 10, 9), 7),
    ], SESSION_SCHEMA)
    weekly = reports.weekly_top_content(sessions, catalog, D(2025, 1, 6)).collect()
    assert sorted((r.content_id, r.view_count, r.title) for r in weekly) == [
        (1, 1, "t1"), (1, 1, "t1"), (99, 1, None)]
    profiles = spark.createDataFrame([
        (1, "a", "PREMIUM", True, None, D(2024, 1, 1), ts(2024, 1, 1)),
        (1, "a", "PREMIUM", True, None, D(2024, 1, 1), ts(2024, 1, 1)),
        (2, "b", " premium", True, None, D(2024, 1, 1), ts(2024, 1, 1)),
        (3, "c", "premium", None, None, D(2024, 1, 1), ts(2024, 1, 1)),
    ], PROFILE_SCHEMA)
    monthly = reports.top_premium_content(profiles, sessions, catalog, D(2024, 2, 1)).collect()
    assert [(r.content_id, r.total_watch_time_minutes, r.unique_viewers) for r in monthly] == [
        (3, 14, 1)]


def test_declared_checks(spark):
    df = spark.createDataFrame([(1, 5), (1, 6), (1, None), (2, 0)], "k long, v long")
    specs = [CheckSpec(1, "n", "exact_count", "fail", None, 4),
             CheckSpec(2, "u", "unique_check", "fail", "k"),
             CheckSpec(3, "r", "range_check", "warn", "v", None, 1, 5),
             CheckSpec(4, "z", "null_check", "fail", "v")]
    got = {r.check_id: (r.observed, r.passed, r.blocking) for r in evaluate_checks(df, specs).collect()}
    assert got == {1: (4, True, False), 2: (1, False, True), 3: (2, False, False),
                   4: (1, False, True)}
    empty = evaluate_checks(df.limit(0), specs[:1]).first()
    assert (empty.observed, empty.passed) == (0, False)


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "x"), (None, "x")],
                               "k long, v string")
    got = sorted(duplicate_keys(df, "k").collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.row_count, r.distinct_versions) for r in got] == [(1, 3, 2), (None, 2, 1)]


def test_sql_with_bound_values(spark):
    from marquee.sources import parameterized_sql
    df = spark.createDataFrame([(1, D(2025, 1, 1)), (2, D(2025, 1, 9))], "k long, d date")
    out = parameterized_sql(spark, "SELECT k FROM t WHERE d >= :start", {"t": df},
                            {"start": D(2025, 1, 5)})
    assert [r.k for r in out.collect()] == [2]
