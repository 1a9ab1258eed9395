import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.operators.replies import extract_replies, fix_round_progress
from marquee.plans import knowledge, maintenance, publishing, sql_reports
from marquee.plans.storage import data_files
from marquee.session import scratch_path
from marquee.sources.documents import read_documents, write_documents
from marquee.sources.tables import register_tables

T = dt.datetime
PROFILES = "subscriber_id bigint, name string, subscription_plan string, is_active boolean, churn_date date"


def test_late_rows_change_only_their_days(spark):
    at = lambda day, hour=12: T(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    # (subscriber, start, minutes, arrival); late rows arrive after 07:00 UTC of the next day.
    rows = [(1, at(1), 50, at(1)), (2, at(1), 40, at(2, 7)), (3, at(1), 45, at(2, 8)),
            (1, at(2), 10, at(2)), (2, at(2), 0, at(9)),
            (1, at(3), 10, at(3)), (2, at(3), 5, at(3)), (2, at(3), 20, at(9)),
            (1, at(4), 10, at(4)), (9, at(4), 99, at(9)), (1, at(5), 7, at(9))]
    s = spark.createDataFrame(rows, "subscriber_id bigint, session_start timestamp, duration_minutes bigint, ingested_at timestamp")
    p = spark.createDataFrame([(i, f"n{i}", "basic", True, None) for i in (1, 2, 2, 3)], PROFILES)   # 2 has two rows
    path = scratch_path(spark, "daily")
    day = lambda n: dt.date(2025, 3, n)
    publishing.backfill_daily(p, s.filter(maintenance.seen_by_scheduled_run(s)), day(1), day(5), path, top_n=3)
    files = lambda n: data_files(spark, f"{path}/run_date=2025-03-0{n}")
    before = {n: files(n) for n in range(1, 6)}
    got = {tuple(r) for r in maintenance.restate_leaderboards(p, s, path, top_n=3).collect()}
    assert got == {(day(1), 3, "entered", None, 2, None, 45), (day(1), 2, "changed", 2, 3, 40, 40),
                   (day(2), 2, "entered", None, 2, None, 0),
                   (day(3), 1, "changed", 1, 3, 10, 10), (day(3), 2, "changed", 2, 1, 5, 25),
                   (day(5), 1, "entered", None, 1, None, 7)}
    assert [n for n in before if files(n) != before[n]] == [1, 2, 3, 5]
    assert maintenance.restate_leaderboards(p, s, path, top_n=3).count() == 0


def test_fix_rounds_compare_with_the_last_reviewed_attempt(spark):
    # Made-up reviews.
    review = lambda *files: json.dumps({"critical": [{"file": f} if f else "loose" for f in files]})
    rows = [(1, 7, "qa", 1, 1, review("a", "b", "b", None)), (2, 7, "QA", 3, 2, review("b", "c")),
            (2, 7, "QA", 3, 2, review("b", "c")), (3, 7, "qa", 2, 3, "no object"), (4, 7, "qa", 4, 4, review("z")),
            (5, 7, "qa", 4, 5, '{"critical": "none"}'), (6, 8, "qa", 2, 1, review("a")), (7, None, "qa", 1, 1, review("a")),
            (8, 8, "builder", 1, 1, review("a"))]
    df = spark.createDataFrame([(*r[:4], T(2025, 1, r[4]), r[5]) for r in rows],
                               "reply_id bigint, request_id bigint, agent string, attempt int, replied_at timestamp, reply_text string")
    got = sorted(map(tuple, fix_round_progress(extract_replies(df)).collect()))
    assert got == [(7, 1, 1, 4, "fail", 0, 0, 2), (7, 3, 2, 2, "fail", 1, 1, 1), (7, 4, 5, 0, "pass", 2, 0, 0),
                   (8, 2, 6, 1, "fail", 0, 0, 1)]


def test_sql_text_misses_the_last_day_of_a_month(spark, tmp_path):
    day = lambda d: dt.date(2025, 4, d)
    tables = {
        "subscriber_profiles": ([(1, "a", "Premium", True, None), (2, "b", "premium", True, None), (2, "b", "premium", True, None),
                                 (3, "c", " premium", True, None)], PROFILES),
        "viewing_sessions": ([(1, 10, day(3), 30), (1, 11, day(30), 20), (2, 10, day(30), 5), (2, 12, day(1), 8), (3, 12, day(1), 90),
                              (1, 13, day(2), 3), (1, 14, day(2), 900)],
                             "subscriber_id bigint, content_id bigint, session_date date, duration_minutes bigint"),
        "content_catalog": ([(i, f"t{i}", None, None, 2000, i != 14) for i in (10, 11, 12, 13, 14)],
                            "content_id bigint, title string, genre string, content_type string, release_year int, is_active boolean")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    register_tables(spark, str(tmp_path), "sql_text_inputs", tables)
    found = {r.content_id: tuple(r)[2:] for r in sql_reports.monthly_sql_differences(spark, "sql_text_inputs").collect()}
    # 12 and 13 stand one place higher without 11; the second viewer counts twice.
    assert found == {10: (1, 1, 40, 30, 2, 1), 11: (2, None, 20, None, 1, None), 12: (3, 2, 16, 16, 1, 1), 13: (4, 3, 3, 3, 1, 1)}


ODD_NAMES = ["_hidden.sql", ".dot", " lead", "trail ", "a b%20c.yml", "ü?*#.sql", "x=1", "_temporary", "new\nline", "é" * 127]


def test_documents_keep_their_names_and_texts(spark, tmp_path):
    rows = [(f"{tmp_path}/one {i % 2}", name, f"text {i}\r\n\n é") for i, name in enumerate(ODD_NAMES)] + [(f"{tmp_path}/one 0", "empty", None)]
    assert write_documents(spark.createDataFrame(rows, "folder string, filename string, content string")) == len(rows)
    got = read_documents(spark, [f"{tmp_path}/one 0", f"file:{tmp_path}/one 1", f"{tmp_path}/missing"]).collect()
    assert {(r.filename, r.content) for r in got} == {(n, t or "") for _, n, t in rows}


FIXED = ["chunk_id", "filename", "chunk_index", "total_chunks", "document"]


def test_folder_sync_leaves_the_index_as_if_built_anew(spark, tmp_path):
    folder, path = str(tmp_path / "docs"), scratch_path(spark, "index")
    save = lambda files: write_documents(spark.createDataFrame([(folder, n, t) for n, t in files.items()], "folder string, filename string, content string"))
    sync = lambda: {r.filename: tuple(r)[1:] for r in knowledge.sync_folders(spark, [folder], path).collect()}
    long = " ".join(map(str, range(1000)))
    save({name: "some words" for name in ODD_NAMES} | {"long": long, "blank": " \n", "spaced": "a b", "turned": "a b"})
    assert sync() == {n: ("added", 0, 1) for n in [*ODD_NAMES, "spaced", "turned"]} | {"long": ("added", 0, 3)}
    (tmp_path / "docs" / "_hidden.sql").unlink()
    save({"long": "short now", "blank": "filled", "spaced": "a \t b\n", "turned": "b a", ".dot": ""})
    changed = {n: c for n, c in sync().items() if c[0] != "unchanged"}
    assert changed == {"_hidden.sql": ("removed", 1, 0), ".dot": ("removed", 1, 0), "long": ("replaced", 3, 1),
                       "blank": ("added", 0, 1), "turned": ("replaced", 1, 1)}
    assert {c[0] for c in sync().values()} == {"unchanged"}
    built = knowledge.build_index_table(read_documents(spark, [folder]).withColumn("file_version_id", F.lit(1).cast("bigint")),
                                        scratch_path(spark, "index"))
    rows = lambda df: sorted(map(tuple, df.select(*FIXED).collect()))
    assert rows(knowledge.read_index(spark, path)) == rows(built)


def test_compacted_files_are_few_though_they_are_read_in_pieces(spark):
    path = scratch_path(spark, "table")
    rows = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("key"), F.lit("2025-01-01").cast("date").alias("day"))
    rows.repartition(12).write.partitionBy("day").parquet(path)
    size = sum(n for _, n in data_files(spark, f"{path}/day=2025-01-01"))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size // 10))
    try:
        maintenance.compact_partitions(spark, path, "day", target_bytes=size // 2 + 1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert len(data_files(spark, f"{path}/day=2025-01-01")) <= 3 and spark.read.parquet(path).count() == 60_000
