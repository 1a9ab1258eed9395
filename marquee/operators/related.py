"""Titles with a common audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def related_titles(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """``(content_id, position, related_content_id, shared_viewers, similarity)`` of the ``top_n`` closest titles.

    ``similarity`` is the share of the viewers of either title who watched both. Sessions are first
    reduced to distinct (title, viewer) rows, so a viewer brings at most one row for each title, and
    each pair is counted once for both directions.
    """
    seen = (sessions.filter("content_id is not null and subscriber_id is not null and duration_minutes > 0")
            .select("content_id", "subscriber_id").distinct())
    viewers = seen.groupBy("content_id").agg(F.count(F.lit(1)).alias("viewers"))
    pairs = (seen.withColumnRenamed("content_id", "a").join(seen.withColumnRenamed("content_id", "b"), "subscriber_id")
             .filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_viewers")))
    of = lambda side: viewers.toDF(side, f"viewers_{side}")
    pairs = (pairs.join(of("a"), "a").join(of("b"), "b")
             .withColumn("similarity", F.col("shared_viewers") / (F.col("viewers_a") + F.col("viewers_b") - F.col("shared_viewers"))))
    ends = F.array(F.struct(F.col("a").alias("content_id"), F.col("b").alias("related_content_id")),
                   F.struct(F.col("b").alias("content_id"), F.col("a").alias("related_content_id")))
    both = pairs.select(F.inline(ends), "shared_viewers", "similarity")
    order = Window.partitionBy("content_id").orderBy(F.desc("similarity"), F.desc("shared_viewers"), "related_content_id")
    return (both.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= top_n)
            .select("content_id", "position", "related_content_id", "shared_viewers", "similarity"))
