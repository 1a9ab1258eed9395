"""What the chunk index held at earlier instants, replayed from saves and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import chunk_count, words


def version_lifetimes(files: DataFrame, deletions: DataFrame) -> DataFrame:
    """``(filename, file_version_id, since, until, chunks)`` of every version that was in force for a while.

    A version lasts until the next save or deletion of exactly its name; ``until`` is null when
    there is none. Of versions saved at one instant the greatest id counts, and a deletion at that
    instant comes before them. ``chunks`` is 0 for a version without words.
    """
    size = F.coalesce(chunk_count(words("content")), F.lit(0))
    saves = (files.select("filename", F.col("saved_at").alias("since"), F.struct("file_version_id", size.alias("chunks")).alias("v"))
             .groupBy("filename", "since").agg(F.max("v").alias("v")))
    gone = deletions.select("filename", F.col("deleted_at").alias("since"), F.lit(None).cast(saves.schema["v"].dataType).alias("v"))
    order = Window.partitionBy("filename").orderBy("since", F.col("v").isNotNull())
    return (saves.unionByName(gone).withColumn("until", F.lead("since").over(order)).filter("v is not null")
            .select("filename", "v.file_version_id", "since", "until", "v.chunks"))


def index_at(moments: DataFrame, lifetimes: DataFrame, at: str, name: str) -> DataFrame:
    """``moments`` with what was indexed at the instant ``at``, and under the file name in ``name``.

    Adds ``indexed_files`` and ``indexed_chunks``, and ``file_version_id`` with ``still_indexed`` of the
    version under that name. Totals are summed within each day and carried from day to day, so no
    task sees more than the events of one day. ``moments`` has a unique ``reply_id``.
    """
    indexed = lifetimes.filter("chunks > 0")
    change = lambda when, sign: F.struct(F.col(when).alias("t"), F.lit(sign).alias("files"), (sign * F.col("chunks")).alias("chunks"))
    events = indexed.select(F.inline(F.array(change("since", 1), change("until", -1)))).filter("t is not null")
    asked = moments.select(F.col(at).alias("t"), F.lit(0).alias("files"), F.lit(0).alias("chunks"), "reply_id")
    day = F.date_trunc("day", "t")
    line = events.withColumn("reply_id", F.lit(None).cast("bigint")).unionByName(asked).withColumn("day", day)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)          # one row for each day
    days = line.groupBy("day").agg(F.sum("files").alias("f"), F.sum("chunks").alias("c")).select(
        "day", *(F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_before") for x in ("f", "c")))
    so_far = Window.partitionBy("day").orderBy("t")                                    # includes all of the same instant
    counts = (line.withColumn("f", F.sum("files").over(so_far)).withColumn("c", F.sum("chunks").over(so_far))
              .filter("reply_id is not null").join(days, "day")
              .select("reply_id", (F.col("f") + F.col("f_before")).alias("indexed_files"),
                      (F.col("c") + F.col("c_before")).alias("indexed_chunks")))
    held = indexed.select(F.col("filename").alias("held_name"), "file_version_id", "since", "until")
    then = (F.col(name) == F.col("held_name")) & (F.col("since") <= F.col(at)) & (F.col("until").isNull() | (F.col("until") > F.col(at)))
    still = F.when(F.col("file_version_id").isNotNull(), F.col("until").isNull())
    return (moments.join(held, then, "left").withColumn("still_indexed", still).drop("held_name", "since", "until")
            .join(counts, "reply_id"))
