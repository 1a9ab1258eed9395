import datetime as dt
import json

import pytest

from marquee.operators import replies as rep
from marquee.operators import retrieval as ret
from marquee.plans import runs
from marquee.session import scratch_path
from marquee.streaming.jobs import watch_time_stream

AT = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def extracted(spark):
    # Made-up replies; the analyst's first one comes twice.
    spec = {"type": "existing", "pipeline_name": " Daily ", "input_tables": ["a", "b"], "schedule": 5,
            "existing_file": "a.py", "assumptions": ["x", 1]}
    review = {"pipeline_name": "p", "critical": [{"file": "a.py", "issue": "slow", "suggestion": None}, "text"],
              "warnings": {}, "suggestions": [{"issue": 3}], "overall_status": "pass"}
    said = [(1, 1, "Analyst", 1, json.dumps(spec)), (1, 1, "Analyst", 1, json.dumps(spec)),
            (2, 1, "builder", 1, json.dumps({"status": "error", "error": "no", "files_created": "a.py"})),
            (3, 1, "BUILDER", 2, json.dumps({"status": "success", "pipeline_name": "p",
                                             "files_created": ["a.py", "A.py", "A.py"]})),
            (4, 1, "builder", 3, "{broken}"), (5, 1, "qa", 1, json.dumps(review)), (6, 2, "qa", 1, "nothing"),
            (7, 2, None, 1, "{}")]
    rows = spark.createDataFrame([(*r[:4], AT, r[4]) for r in said],
                                 "reply_id bigint, request_id bigint, agent string, attempt int, "
                                 "replied_at timestamp, reply_text string")
    return rep.extract_replies(rows)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_specs_and_builds(extracted):
    assert rows(rep.analyst_specs(extracted)) == [
        (1, 1, "existing", " Daily ", ["a", "b"], None, None, None, None, "a.py", None, None)]
    assert rows(rep.build_results(extracted)) == [
        (2, 1, 1, "error", None, None, 0, None, "no"),
        (3, 1, 2, "success", "p", ["a.py", "A.py", "A.py"], 3, None, None)]


def test_findings(extracted):
    assert rows(rep.review_findings(extracted)) == [
        (5, "p", "critical", 0, "a.py", "slow", None), (5, "p", "critical", 1, None, None, None),
        (5, "p", "suggestion", 0, None, None, None)]


def test_status_shares(extracted):
    assert rows(rep.reply_status_summary(extracted)) == sorted([
        ("analyst", "parsed", 2, 1, 1.0), ("builder", "parsed", 2, 2, 2 / 3), ("builder", "unparseable", 1, 1, 1 / 3),
        ("qa", "parsed", 1, 1, 0.5), ("qa", "no_json", 1, 1, 0.5), (None, "parsed", 1, 1, 1.0)], key=repr)


def test_outcomes_and_unsaved_files(spark, extracted):
    requests = spark.createDataFrame([(n, AT) for n in (1, 2, 3)], "request_id bigint, requested_at timestamp")
    assert rows(rep.request_outcomes(requests, extracted)) == [
        (1, AT, 5, 1, "existing", 3, "success", "fail"), (2, AT, 2, 1, None, None, None, None),
        (3, AT, 0, 0, None, None, None, None)]
    files = spark.createDataFrame([("a.py",), ("x_notebook.py",), ("b.yml",), ("a.py",)], "filename string")
    assert rows(rep.unsaved_build_files(extracted, files)) == [(3, 1, "p", "A.py", 0)]
    assert rows(ret.document_manifest(files)) == [
        ("configs", ["b.yml"], 1), ("notebooks", ["x_notebook.py"], 1), ("pipelines", ["a.py"], 1)]


def test_zeros_before_a_top_n_do_not_count(spark):
    asked = [(n, "daily_top_subscribers", "2025-01-01", "dev", t) for n, t in
             enumerate(["0" * 30 + "7", "0" * 30, "2147483648", "0002147483647"])]
    out = runs.validate_run_requests(spark.createDataFrame(
        asked, "run_id bigint, job_name string, run_date string, environment string, top_n string"))
    assert [r.effective_top_n for r in out.orderBy("run_id").collect()] == [7, None, None, 2147483647]


def test_streamed_totals_keep_one_row_for_each_day_and_subscriber(spark):
    root = scratch_path(spark, "stream")
    schema = "session_id string, subscriber_id bigint, session_start timestamp, duration_minutes bigint"
    parts = [[("a", 1, AT, 5), ("b", 2, AT, 1), ("c", 3, None, 4)], [("d", 1, AT, 2), ("e", 4, None, 1)]]
    for part in parts:
        arrived = spark.createDataFrame(part, schema)
        arrived.write.mode("append").parquet(f"{root}/in")
        found = watch_time_stream(spark, f"{root}/in", arrived.schema, f"{root}/out", f"{root}/progress")
    assert rows(found) == sorted([(AT.date(), 1, 7, 2), (AT.date(), 2, 1, 1), (None, 3, 4, 1), (None, 4, 1, 1)], key=repr)
