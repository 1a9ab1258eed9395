import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions.json import extract_one
from marquee.jobs.reports import churn_inactive_report
from marquee.operators.replies import extract_replies
from marquee.plans import knowledge, maintenance
from marquee.plans.publish import write_partition
from marquee.plans.storage import data_files
from marquee.session import scratch_path


@pytest.mark.parametrize("extra", ['"n": ' + "9" * 5000, '"n": 1e999', '"s": "\\ud83d"',
                                   '"d": ' + "[" * 1500 + "]" * 1500, '"d": ' + '{"a":[' * 20_000 + "]}" * 20_000])
def test_every_legal_reply_is_read(spark, extra):
    # Made-up replies at the edges of what JSON allows.
    text = f'Here: {{"pipeline_name": "daily", {extra}}} done'
    rows = spark.createDataFrame([(1, 1, "analyst", 1, None, text)],
                                 "reply_id bigint, request_id bigint, agent string, attempt int, "
                                 "replied_at timestamp, reply_text string")
    row = extract_replies(rows).select("status", "pipeline_name").first()
    assert tuple(row) == ("parsed", "daily")


@pytest.mark.parametrize("end", ["]" * 19_999 + "}", "]" * 20_000 + ",}", ",]" + "]" * 19_999 + "}", "]" * 20_000 + "}}"])
def test_deep_but_broken_replies_are_unparseable(end):
    assert extract_one('{"a": ' + "[" * 20_000 + end)[0] == "unparseable"


FILES = "file_version_id bigint, filename string, content string, saved_at timestamp"


def test_a_blank_version_keeps_older_ones_out(spark):
    path, at = scratch_path(spark, "index"), lambda day: dt.datetime(2025, 1, day)
    put = lambda *rows: knowledge.upsert_index_table(spark.createDataFrame(rows, FILES), path)
    assert put((1, "a.sql", "  ", at(5))).count() == 0
    assert put((2, "a.sql", "select old", at(3))).count() == 0
    assert put((3, "a.sql", "select new", at(7)), (4, "b.sql", "x", at(1))).count() == 2
    assert [r.filename for r in put((5, "a.sql", "", at(8))).collect()] == ["b.sql"]
    assert put((6, "b.sql", None, at(9)), (7, "a.sql", "older", at(2))).count() == 0


def table_of(spark, days):
    path = scratch_path(spark, "table")
    rows = spark.range(6000).select(F.xxhash64("id").alias("key"), (F.col("id") % days).alias("n"))
    rows = rows.withColumn("day", F.date_add(F.lit("2025-01-01").cast("date"), F.col("n").cast("int")))
    rows.repartition(5).write.partitionBy("day").parquet(path)
    return path, rows


def test_clustered_files_are_sorted_and_disjoint(spark):
    path, rows = table_of(spark, 3)
    maintenance.cluster_partitions(spark, path, "day", "key", rows_per_file=500)
    assert spark.read.parquet(path).count() == 6000
    for day in ("2025-01-01", "2025-01-02", "2025-01-03"):
        ranges = []
        for file, _ in data_files(spark, f"{path}/day={day}"):
            keys = [r.key for r in spark.read.parquet(file).coalesce(1).collect()]
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
        ranges.sort()
        assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_failed_write_keeps_the_old_period_and_its_neighbours(spark):
    path, rows = table_of(spark, 2)
    day = dt.date(2025, 1, 1)
    bad = rows.filter(F.col("day") == F.lit(day)).withColumn("key", F.raise_error(F.lit("stop")).cast("bigint"))
    with pytest.raises(Exception, match="stop"):
        write_partition(bad, path, "day", day, rows=3000)
    assert spark.read.parquet(path).count() == 6000
    write_partition(rows.filter(F.col("day") == F.lit(day)).limit(10), path, "day", day)
    assert sorted(r["count"] for r in spark.read.parquet(path).groupBy("day").count().collect()) == [10, 3000]
    write_partition(rows.limit(0), path, "day", day)
    assert spark.read.parquet(path).count() == 3000


def test_report_dates_are_checked(spark, sf001):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        churn_inactive_report(spark, sf001, "2025/06/01")
    path = scratch_path(spark, "reports")
    days = churn_inactive_report(spark, sf001, "2025-06-01", table_root=path).select("run_date").distinct().collect()
    assert [r.run_date for r in days] == [dt.date(2025, 6, 1)]
