"""Documents to a training corpus: filter, de-duplicate, decontaminate and mix.

``STAGES`` names the steps in order. Each takes the session, the documents that
its predecessor kept and the data folder, which holds the labels and the
benchmark. ``run`` applies them, writing and rereading the documents in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import without_leaks
from marquee.llm.mixing import mix_sources
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.quality import learn_quality, with_quality
from marquee.llm.repeated_lines import build_index, drop_repeated_lines
from marquee.session import scratch_path
from marquee.sources.tables import read_table

MIN_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    net = learn_quality(docs, read_table(spark, data_dir, "labels"))
    scored = with_quality(docs.select(F.struct("*").alias("row"), "text"), net)
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that many of them repeat; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(build_index(docs), docs)
    lengths = {"n_chars": "length(text)"} if "n_chars" in docs.columns else {}
    return kept.selectExpr(*(f"cast({lengths[c]} as bigint) {c}" if c in lengths else f"`{c}`" for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicate_groups(docs.select("doc_id", "text")).filter("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark")).select(*(f"`{c}`" for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their place in a mixture that lifts small sources."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
