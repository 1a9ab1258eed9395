from marquee.operators.viewing import SESSION_COLUMNS
from marquee.plans import knowledge
from marquee.plans.storage import partition_folders
from marquee.session import scratch_path
from marquee.streaming import jobs
from marquee.streaming.jobs import STATE_STORE, dedup_session_stream, watch_time_stream


def test_stream_state_is_kept_on_disk(spark):
    root = scratch_path(spark, "stream")
    rows = spark.range(20).selectExpr("id % 10 session_id", "1L subscriber_id", "2L content_id",
                                      "timestamp '2025-01-01' session_start", "timestamp '2025-01-02' session_end",
                                      "date '2025-01-01' session_date", "5L duration_minutes",
                                      "timestamp '2025-01-03' ingested_at").select(*SESSION_COLUMNS)
    for _ in range(2):
        rows.write.mode("append").parquet(f"{root}/in")
        found = dedup_session_stream(spark, f"{root}/in", rows.schema, f"{root}/out", f"{root}/progress")
        assert found.count() == 10
    assert "RocksDB" in spark.read.text(f"{root}/progress/offsets/0").filter("value like '%providerClass%'").first()[0]
    assert spark.conf.get(STATE_STORE, None) is None


def test_staged_rows_have_no_partitions(spark, monkeypatch):
    seen, remove = [], knowledge.remove_own_folder
    monkeypatch.setattr(knowledge, "remove_own_folder", lambda spark, folder: (
        seen.append(partition_folders(spark, folder, "day")), remove(spark, folder)))
    path = scratch_path(spark, "table")
    knowledge.replace_partitions(spark.range(40).selectExpr("id", "id % 4 day"), path, "day")
    knowledge.replace_partitions(spark.range(3).selectExpr("id", "2L day"), path, "day")
    assert seen == [[], []]
    assert spark.read.parquet(path).count() == 33


def test_totals_pass_the_state_store_once_a_batch(spark, monkeypatch):
    plans, replace = [], jobs.replace_partitions
    monkeypatch.setattr(jobs, "replace_partitions", lambda df, *to: (
        plans.append(df._jdf.queryExecution().toString()), replace(df, *to)))
    root = scratch_path(spark, "totals")
    for batch in range(2):
        rows = spark.range(12).selectExpr("id % 3 subscriber_id", f"timestamp '2025-01-01' + make_interval(0, 0, 0, cast(id % 2 as int) * {batch + 1}) session_start",
                                          "5L duration_minutes")
        rows.write.mode("append").parquet(f"{root}/in")
        found = watch_time_stream(spark, f"{root}/in", rows.schema, f"{root}/out", f"{root}/progress")
    assert sorted((r.watch_date.day, r.subscriber_id, r.total_watch_time_minutes, r.session_count) for r in found.collect()) == [
        (day, who, 5 * n, n) for day, n in ((1, 4), (2, 2), (3, 2)) for who in range(3)]
    assert len(plans) == 2 and not any("StateStore" in plan for plan in plans)
