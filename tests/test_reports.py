import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.jobs import reports as jobs
from marquee.jobs import text
from marquee.operators.ranking import rank_all
from marquee.plans import reports, runs
from marquee.plans.publish import GateFailure
from marquee.plans.publishing import publish_daily
from marquee.session import scratch_path

DAY = dt.date(2025, 3, 3)  # a Monday


@pytest.fixture(scope="module")
def tables(spark):
    """Twelve viewers; viewer n watches title n % 3 for n minutes on each of two days."""
    start = dt.datetime(2025, 3, 3, 12)
    watched = [(f"s{n}-{d}", n, n % 3, start + dt.timedelta(days=d), DAY + dt.timedelta(days=d), n)
               for n in range(1, 13) for d in (0, 1)]
    sessions = spark.createDataFrame(watched, "session_id string, subscriber_id bigint, content_id bigint, "
                                     "session_start timestamp, session_date date, duration_minutes bigint")
    profiles = spark.createDataFrame(
        [(n, f"v{n}", "premium", n > 2, None) for n in range(1, 14)],
        "subscriber_id bigint, name string, subscription_plan string, is_active boolean, churn_date date")
    catalog = spark.createDataFrame([(n, f"t{n}", "drama", "film", 2000, True) for n in range(2)],
                                    "content_id bigint, title string, genre string, content_type string, "
                                    "release_year int, is_active boolean")
    specs = spark.createDataFrame([], "report string, check_name string, check_type string, column_name string, "
                                      "min_value double, max_value double, severity string")
    return profiles, sessions, catalog, specs


def test_requests_for_one_period_share_the_largest_top_n(spark, tables):
    requests = spark.createDataFrame(
        [(1, "daily_top_subscribers", "2025-03-03", "dev", "5"), (2, "daily_top_subscribers", "2025-03-03", "dev", "11"),
         (3, "daily_top_subscribers", "2025-03-03", "prod", "2"), (4, "daily_top_subscribers", "2025-03-09", "dev", None),
         (5, "weekly_top_content", "2025-03-10", "dev", "1"), (6, "weekly_top_content", "2025-03-10", "prod", None),
         (7, "churn_inactive", "2025-06-01", "dev", None), (8, "churn_inactive", "2025-03-05", "dev", None),
         (9, "unknown", "2025-03-05", "dev", None)],
        "run_id bigint, job_name string, run_date string, environment string, top_n string")
    root = scratch_path(spark, "requested")
    out = {r.run_id: (r.outcome, r.rows_written) for r in
           runs.run_requested_reports(requests, *tables, root).collect()}
    assert out == {1: ("written", 11), 2: ("written", 11), 3: ("written", 2), 4: ("failed_gate", None),
                   5: ("written", 3), 6: ("written", 3), 7: ("written", 2), 8: ("written", 0), 9: ("rejected", None)}
    assert spark.read.parquet(f"{root}/dev/daily_top_subscribers").count() == 11
    assert spark.read.parquet(f"{root}/prod/daily_top_subscribers").count() == 2


def test_churn_counts_equal_the_lists(tables):
    profiles, sessions, *_ = tables
    start, end = DAY, dt.date(2025, 4, 10)
    counts = {r.run_date: r.row_count for r in reports.churn_inactive_counts(profiles, sessions, start, end).collect()}
    assert len(counts) == 39
    # Last watched on 4 March: more than 30 days ago from 4 April on.
    assert {d for d, n in counts.items() if n == 2} == {dt.date(2025, 4, d) for d in range(4, 11)}
    assert {n for d, n in counts.items() if d < dt.date(2025, 4, 4)} == {0}


def test_a_blocked_write_leaves_nothing(spark, tables):
    path = scratch_path(spark, "daily")
    with pytest.raises(GateFailure):
        publish_daily(tables[0], tables[1], dt.date(2025, 3, 20), path)
    with pytest.raises(GateFailure):  # sessions, but no known subscriber
        publish_daily(tables[0].limit(0), tables[1], DAY, path)
    publish_daily(tables[0], tables[1], DAY, path)
    assert spark.read.parquet(path).select("run_date").distinct().count() == 1


def test_uncapped_ranks_hold_across_tasks(spark):
    # Few values, so ties run over many sorted partitions; null periods and values rank too.
    rows = spark.range(3000).select(
        "id", F.when(F.col("id") % 10 > 0, F.col("id") % 2).alias("period"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("value"))
    found = sorted((r.period is not None, r.period or 0, r.row_num, r.dense_rank, r.id, r.value)
                   for r in rank_all(rows, "value", "id", "period").collect())
    groups = {}
    for r in rows.collect():
        groups.setdefault((r.period is not None, r.period or 0), []).append((r.value, r.id))
    expected = []
    for period, members in groups.items():
        members.sort(key=lambda m: (m[0] is None, -(m[0] or 0), m[1]))
        order = list(dict.fromkeys(v for v, _ in members))
        expected += [(*period, n + 1, order.index(v) + 1, i, v) for n, (v, i) in enumerate(members)]
    assert [f[:5] for f in found] == [e[:5] for e in sorted(expected, key=lambda e: e[:3])]


def test_search_reads_a_written_index(spark, sf001):
    root = scratch_path(spark, "tables")
    text.knowledge_base_build(spark, sf001, root)
    near = lambda df: sorted((r.request_id, [h.chunk_id for h in r.hits], r.context) for r in df.collect())
    assert near(text.knowledge_base_search(spark, sf001, table_root=root)) == near(text.knowledge_base_search(spark, sf001))


def test_row_gates_count_report_rows(spark, sf001):
    gates = jobs.report_row_gates(spark, sf001, dt.date(2025, 3, 1), dt.date(2025, 3, 31)).collect()
    for report, period in (("churn_inactive", dt.date(2025, 3, 20)), ("weekly_top_content", dt.date(2025, 3, 10)),
                           ("monthly_premium_content", dt.date(2025, 3, 1))):
        count, = [g.row_count for g in gates if (g.report, g.period_start) == (report, period)]
        assert count == jobs.report_rows(spark, sf001, report, period).count()
