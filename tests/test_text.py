"""Chunking, JSON extraction, reply records and vector search against plain Python."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.functions.json import extract_one
from marquee.jobs import text as T
from marquee.operators import replies as rep
from marquee.operators import retrieval as ret

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def py_chunks(text):
    words = text.split() if text is not None else []
    return [words[i:i + 500] for i in range(0, len(words), 450)]


def test_python_whitespace_is_unicode_white_space_plus_separators():
    assert set(WS) >= {" ", " ", "　", "\x1c", "\x1f", "\t"}


def test_chunk_sizes(spark):
    texts = {"zero": "", "blank": " \n\t", "w450": " ".join(["a"] * 450),
             "w451": " ".join(["a"] * 451), "w500": " ".join(["a"] * 500),
             "w901": " ".join(["a"] * 901), "mixed": "x　y z\x1cq r"}
    df = spark.createDataFrame(list(texts.items()), "name string, content string")
    got = {}
    for r in ret.chunk_rows(df, "content").collect():
        got.setdefault(r.name, []).append((r.chunk_index, r.word_count, r.total_chunks))
    assert "zero" not in got and "blank" not in got
    assert [c[1] for c in sorted(got["w450"])] == [450]
    assert [c[1] for c in sorted(got["w451"])] == [451, 1]
    assert [c[1] for c in sorted(got["w500"])] == [500, 50]
    assert [c[1] for c in sorted(got["w901"])] == [500, 451, 1]
    assert got["mixed"] == [(0, 5, 1)]


def test_chunk_documents_match_python(spark, sf001):
    files = spark.read.parquet(f"{sf001}/pipeline_files.parquet").collect()
    expected = {(f.file_version_id, i): " ".join(c)
                for f in files for i, c in enumerate(py_chunks(f.content))}
    got = {(r.file_version_id, r.chunk_index): r.chunk_text
           for r in T.chunk_documents(spark, sf001).collect()}
    assert got == expected


def test_index_build_and_upsert(spark):
    def files(rows):
        return spark.createDataFrame(rows, "file_version_id long, filename string, content string, "
                                           "saved_at timestamp")
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    old = files([(1, "a.sql", " ".join(["w"] * 1000), t0), (2, "b.sql", "one two", t0)])
    index = ret.build_index(old)
    assert index.filter("filename = 'a.sql'").count() == 3
    doc = index.filter("chunk_id = 'b.sql_chunk_0'").first().document
    assert doc == "From file: b.sql\n\none two"
    new = files([(3, "a.sql", "short now", t0 + dt.timedelta(days=1))])
    by_file = ret.upsert_index(index, new)
    assert by_file.filter("filename = 'a.sql'").count() == 1
    by_id = ret.upsert_index(index, new, replace="id")
    assert by_id.filter("filename = 'a.sql'").count() == 3
    again = ret.upsert_index(by_file, new)
    assert sorted(again.select("chunk_id").collect()) == sorted(by_file.select("chunk_id").collect())


@pytest.mark.parametrize("text,status", [
    ('{"a": 1}', "parsed"), ('Here it is: {"a": 1} thanks', "parsed"), ("no braces", "no_json"),
    ("{bad}", "unparseable"), ('{"a": 1} {"b": 2}', "unparseable"), (None, "no_json"),
    ('```json\n{"a": [1, 2]}\n```', "parsed"), ('{"a": NaN}', "unparseable"),
    ("} before {", "no_json"), ('  {"a": 1, "a": 2}  ', "parsed"),
])
def test_extract_one(text, status):
    assert extract_one(text)[0] == status


def test_extract_one_keeps_last_member():
    assert json.loads(extract_one('{"a": 1, "a": "x"}')[2]) == {"a": "x"}


def test_reply_records_match_python(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/agent_replies.parquet")
    extracted = rep.extract_replies(raw)
    got = {r.reply_id: (r.status, r.json_text, r.pipeline_name)
           for r in rep.extraction_view(extracted).collect()}
    expected = {}
    for r in raw.collect():
        status, text, canon = extract_one(r.reply_text)
        obj = json.loads(canon) if canon else {}
        name = obj.get("pipeline_name") if isinstance(obj.get("pipeline_name"), str) else None
        expected[r.reply_id] = (status, text, name)
    assert got == expected
    verdicts = {r.reply_id: (r.critical_count, r.verdict, r.claimed_status)
                for r in rep.review_verdicts(extracted).collect()}
    want = {}
    for r in raw.collect():
        status, _, canon = extract_one(r.reply_text)
        if r.agent.lower() != "qa" or status != "parsed":
            continue
        obj = json.loads(canon)
        crit = obj.get("critical")
        n = len(crit) if isinstance(crit, list) else 0
        claimed = obj.get("overall_status") if isinstance(obj.get("overall_status"), str) else None
        want[r.reply_id] = (n, "fail" if n else "pass", claimed)
    assert verdicts == want


def test_search_and_context(spark, sf001):
    out = T.knowledge_base_search(spark, sf001).collect()
    assert out and all(len(r.hits) <= 3 for r in out)
    with_hits = [r for r in out if r.hits]
    assert all(f"[{h.hit_rank}] {h.filename}\n" in r.context for r in with_hits for h in r.hits)
