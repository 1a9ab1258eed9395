import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from marquee.plans import reports, schedule
from marquee.sources.tables import register_tables

from .helpers import rows_of

D = dt.date
INPUTS = ("subscriber_profiles", "viewing_sessions", "content_catalog", "check_specs")


@pytest.fixture
def spaces(spark, sf001):
    """Inputs as catalog tables, and the name of a namespace for the reports."""
    source, target = (f"{kind}_{uuid.uuid4().hex}" for kind in ("inputs", "reports"))
    register_tables(spark, sf001, source, INPUTS)
    return source, target


def test_reports_fall_due_on_their_days():
    runs = schedule.due_runs(D(2025, 8, 31), D(2025, 9, 1))       # a Sunday, then a Monday that is a 1st
    assert [r[0] for r in runs] == ["churn_inactive", "daily_top_subscribers"] * 2 + ["weekly_top_content", "monthly_premium_content"]
    assert runs[-2:] == [("weekly_top_content", D(2025, 9, 1), D(2025, 8, 25)), ("monthly_premium_content", D(2025, 9, 1), D(2025, 8, 1))]


@pytest.mark.parametrize("bad", ["2025/06/01", "2025-6-1", "2025-02-30", "today", ""])
def test_bad_dates_stop_a_run_before_it_writes(spark, bad):
    for dates in ((bad, None), ("2025-06-01", bad)):
        with pytest.raises(ValueError):
            schedule.run_schedule(spark, "no_inputs", "never_made", *dates)
    assert not spark.catalog.databaseExists("never_made")


def test_scheduled_runs_write_what_single_runs_return(spark, spaces):
    source, target = spaces
    done = {(r.report, r.run_date): r for r in schedule.run_schedule(spark, source, target, "2025-06-01", "2025-06-02").collect()}
    assert len(done) == 6 and all(r.status == "written" for r in done.values())
    p, s, c, _ = schedule.read_inputs(spark, source)
    single = {"churn_inactive": (D(2025, 6, 2), reports.churn_inactive(p, s, D(2025, 6, 2))),
              "daily_top_subscribers": (D(2025, 6, 2), reports.top_subscribers(p, s, D(2025, 6, 2))),
              "weekly_top_content": (D(2025, 6, 2), reports.weekly_top_content(s, c, D(2025, 5, 26))),
              "monthly_premium_content": (D(2025, 6, 1), reports.top_premium_content(p, s, c, D(2025, 5, 1)))}
    for name, (day, rows) in single.items():
        record = done[name, day]
        keep = [x for x in rows.columns if not x.startswith("pipeline_run")]
        column = schedule.PERIOD_COLUMN[name]
        written = spark.table(record.table_name).filter(F.col(column) == F.lit(record.period_start))
        assert rows_of(written.select(*keep)) == rows_of(rows.select(*keep)) and record.rows_written == rows.count()


def test_a_failed_run_keeps_the_rows_and_is_recorded(spark, spaces):
    source, target = spaces
    table, day = f"{target}.daily_top_subscribers", "2025-06-03"
    schedule.run_schedule(spark, source, target, day, day)
    before = rows_of(spark.table(table))
    spark.sql(f"alter table {source}.viewing_sessions rename to {source}.all_sessions")
    spark.sql(f"create view {source}.viewing_sessions as select * from {source}.all_sessions where session_date > '2025-06-10'")
    done = {r.report: r for r in schedule.run_schedule(spark, source, target, day, day).collect()}
    assert (done["daily_top_subscribers"].status, done["daily_top_subscribers"].rows_written) == ("failed", None)
    assert sum(before.values()) == 10 and rows_of(spark.table(table)) == before
    assert spark.table(f"{target}.report_runs").filter(F.col("report") == "daily_top_subscribers").count() == 2


def test_an_empty_churn_list_clears_its_day(spark, spaces):
    source, target = spaces
    run = lambda: {r.report: r for r in schedule.run_schedule(spark, source, target, "2025-06-03", "2025-06-03").collect()}
    assert run()["churn_inactive"].rows_written > 0
    spark.sql(f"alter table {source}.subscriber_profiles rename to {source}.all_profiles")
    spark.sql(f"create view {source}.subscriber_profiles as select * from {source}.all_profiles where is_active")
    assert (run()["churn_inactive"].rows_written, run()["churn_inactive"].warnings) == (0, ["no_rows"])
    assert spark.table(f"{target}.churn_inactive").count() == 0


def test_a_refresh_does_only_what_changed_and_goes_on_where_it_stopped(spark, spaces, monkeypatch):
    source, target = spaces
    monkeypatch.setattr(schedule, "BATCH", 20)
    whole, calls = schedule.publish_periods, []

    def stops(inputs, report, periods, table):
        calls.append((report, len(periods)))
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return whole(inputs, report, periods, table)

    spark.sql(f"alter table {source}.viewing_sessions rename to {source}.all_sessions")
    view = f"create or replace view {source}.viewing_sessions as select * from {source}.all_sessions where session_date between"
    spark.sql(f"{view} '2025-01-10' and '2025-03-20'")
    monkeypatch.setattr(schedule, "publish_periods", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        schedule.refresh_reports(spark, source, target)
    first = {(r.report, r.period_start): r for r in schedule.refresh_reports(spark, source, target).collect()}
    assert sum(r.action == "kept" for r in first.values()) == 40       # two batches were done before the stop

    spark.sql(f"{view} '2025-01-10' and '2025-03-21'")
    files = lambda: {r[0] for r in spark.table(f"{target}.daily_top_subscribers").select(F.input_file_name()).distinct().collect()}
    before = files()
    second = [r for r in schedule.refresh_reports(spark, source, target).collect() if r.action != "kept"]
    assert 0 < len(second) <= 5 and {r.report for r in second} >= {"daily_top_subscribers", "weekly_top_content"}
    assert len(before - files()) <= 3
    assert {r.action for r in schedule.refresh_reports(spark, source, target).collect()} == {"kept"}
    p, s, _, _ = schedule.read_inputs(spark, source)
    keep = [c for c in reports.DAILY_COLUMNS if c != "pipeline_run_ts"]
    fresh = reports.top_subscribers_periods(p, s, D(2025, 1, 1), D(2025, 4, 1))
    assert rows_of(spark.table(f"{target}.daily_top_subscribers").select(*keep)) == rows_of(fresh.select(*keep))
