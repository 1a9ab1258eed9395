"""Columns of the caller pass through the corpus operators, whatever their names."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from marquee.llm.mixing import mix_sources
from marquee.llm.repeated_lines import build_index, drop_repeated_lines
from marquee.llm.url_rules import judge_urls

NAMES = ["_id", "_source", "_rank", "_group", "_score", "_hash", "_text", "row", "id", "hash", "bucket", "before", "share", "slots",
         "slot", "rank", "j", "period", "n", "marks", "cut", "score", "address", "component", "alias", "best", "rules", "weight", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    line = "a line that every page of this site repeats below"
    rows = [(i, f"text {i} of some words\n{line}", f"s{i % 3}", f"http://a{i}.com/de/") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, url string")
    return docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in NAMES))


@pytest.mark.parametrize("apply", [
    mix_sources,
    lambda docs: drop_repeated_lines(build_index(docs), docs),
    lambda docs: judge_urls(docs, docs.sparkSession.createDataFrame([("com", "/de/", "block")], "h string, p string, v string"),
                            docs.select("url", F.lit("http://b.org/")).toDF("from_url", "to_url")),
    lambda docs: corpus_pipeline.drop_boilerplate_lines(docs.sparkSession, docs, ""),
    lambda docs: corpus_pipeline.mix(docs.sparkSession, docs, ""),
    lambda docs: corpus_pipeline.keep_one_of_near_copies(docs.sparkSession, docs, ""),
], ids=["mixing", "lines", "urls", "line stage", "mixing stage", "near-copy stage"])
def test_columns_of_any_name_pass_through(docs, apply):
    done = apply(docs)
    assert done.columns[:len(docs.columns)] == docs.columns
    found = done.collect()
    assert len(found) == 12
    assert all(row[name] == f"{name} {row.doc_id}" for row in found for name in NAMES)
