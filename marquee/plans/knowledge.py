"""The chunk index as a table: build it, and upsert re-saved files into it.

The index table is partitioned by a hash bucket of the file name, so an
upsert rewrites only the buckets that hold re-saved files.  Rewritten buckets
are first staged in a fresh folder, then swapped in by a dynamic partition
overwrite (which itself commits through a staging folder), so a failure
leaves the previous index readable.  A file whose newest version is blank keeps a
row without chunk, which readers never see.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.retrieval import (INDEX_COLUMNS, VERSION_COLUMNS, Encoder, blank_marks, build_index,
                                         index_chunks, newest_versions, upsert_index)
from marquee.plans.storage import path_exists, remove_own_folder
from marquee.session import scratch_path
from marquee.sources.documents import read_documents

INDEX_BUCKETS = 64


def _bucketed(index: DataFrame, buckets: int = INDEX_BUCKETS) -> DataFrame:
    return index.withColumn("filename_bucket",
                            F.pmod(F.xxhash64("filename"), F.lit(buckets)).cast("int"))


def _schema(spark: SparkSession):
    none = spark.createDataFrame([], "file_version_id bigint, filename string, content string, saved_at timestamp")
    return _bucketed(build_index(none)).schema


def write_index(index: DataFrame, path: str) -> None:
    """Replace the whole index table."""
    (_bucketed(index).hint("rebalance", "filename_bucket").write.mode("overwrite")
     .partitionBy("filename_bucket").parquet(path))


def read_index(spark: SparkSession, path: str, with_versions: bool = False) -> DataFrame:
    df = spark.read.schema(_schema(spark)).parquet(path)
    if with_versions:
        return df.select(*INDEX_COLUMNS, *VERSION_COLUMNS)
    return df.filter("chunk_id is not null").select(*INDEX_COLUMNS)


def build_index_table(files: DataFrame, path: str, encoder: Encoder | None = None) -> DataFrame:
    """Build the index of the newest version of every file and write it."""
    newest = newest_versions(files)
    write_index(index_chunks(newest, encoder).unionByName(blank_marks(newest), allowMissingColumns=True), path)
    return read_index(files.sparkSession, path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Swap in the partitions present in ``df``, staged first when ``df`` reads ``path``.

    The staged copy goes only after the swap, so a failure midway loses nothing. It has
    no partitions of its own: every task would write a file into each of them.
    """
    spark = df.sparkSession
    staging = scratch_path(spark, "staging")
    df.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging)
    (staged.hint("rebalance", column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    remove_own_folder(spark, staging)


def _swap_buckets(rows: DataFrame, touched: DataFrame, path: str) -> None:
    """Let the ``touched`` buckets of the table hold exactly ``rows``; other buckets keep their files."""
    spark, rows = rows.sparkSession, _bucketed(rows)
    # Buckets that lost all of their files must still be rewritten (emptied).
    emptied = [r[0] for r in touched.join(rows.select("filename_bucket").distinct(), "filename_bucket", "left_anti").collect()]
    replace_partitions(rows, path, "filename_bucket")
    for bucket in emptied:
        (spark.createDataFrame([], rows.drop("filename_bucket").schema).write.mode("overwrite")
         .parquet(f"{path}/filename_bucket={bucket}"))


def _buckets_of(files: DataFrame) -> DataFrame:
    return _bucketed(files.select("filename")).select("filename_bucket").distinct()


def upsert_index_table(batch: DataFrame, path: str, encoder: Encoder | None = None,
                       replace: str = "file") -> DataFrame:
    """Re-index the files of ``batch`` into the index table at ``path``.

    Applying the same batch twice changes nothing: the second time no batch
    version is newer than the indexed one.
    """
    spark = batch.sparkSession
    if not path_exists(spark, path):
        return build_index_table(batch, path, encoder)
    touched = _buckets_of(batch)
    affected = (_bucketed(read_index(spark, path, with_versions=True)).join(touched, "filename_bucket", "left_semi")
                .drop("filename_bucket"))
    _swap_buckets(upsert_index(affected, batch, encoder, replace, mark_blank=True), touched, path)
    return read_index(spark, path)


# ---------------------------------------------------------------- folders

def _file_digests(chunks: DataFrame, prefix: str) -> DataFrame:
    """Number of chunks and a digest of all words for each file; equal digests mean equal words in order."""
    parts = F.array_sort(F.collect_list(F.struct("chunk_index", F.sha2(F.col("document").cast("binary"), 256).alias("sha"))))
    text = F.array_join(F.transform(parts, lambda c: c["sha"]), "")
    return chunks.groupBy("filename").agg(F.count(F.lit(1)).cast("int").alias(f"{prefix}_chunks"),
                                          F.sha2(text.cast("binary"), 256).alias(f"{prefix}_digest"))


def sync_index_table(documents: DataFrame, path: str, encoder: Encoder | None = None) -> DataFrame:
    """Bring the index in line with ``documents``, which hold every ``(filename, content, saved_at)`` there is.

    New and changed files are indexed and those no longer present are dropped; unchanged ones, and
    the buckets that hold nothing else, are left alone. Returns ``(filename, change, old_chunks,
    new_chunks)`` for every file with chunks before or after, where ``change`` is added, removed,
    replaced or unchanged. Blank documents have no chunks. Names are compared exactly and given once.
    """
    spark = documents.sparkSession
    files = documents.select("filename", "content", F.lit(None).cast("bigint").alias("file_version_id"), "saved_at")
    if not path_exists(spark, path):
        write_index(index_chunks(files.limit(0), encoder), path)
    index = read_index(spark, path, with_versions=True)
    both = (_file_digests(index.filter("chunk_id is not null"), "old")
            .join(_file_digests(index_chunks(files, encoder), "new"), "filename", "full"))
    change = (F.when(F.col("old_chunks").isNull(), "added").when(F.col("new_chunks").isNull(), "removed")
              .when(F.col("old_digest") == F.col("new_digest"), "unchanged").otherwise("replaced"))
    report = scratch_path(spark, "index-changes")
    both.select("filename", change.alias("change"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("old_chunks", "new_chunks"))
                ).write.parquet(report)
    changes = spark.read.parquet(report)
    names = changes.filter("change <> 'unchanged'").select("filename")
    if not names.isEmpty():
        touched = _buckets_of(names)
        kept = (_bucketed(index).join(touched, "filename_bucket", "left_semi").drop("filename_bucket")
                .join(names, "filename", "left_anti"))
        _swap_buckets(kept.unionByName(index_chunks(files.join(names, "filename", "left_semi"), encoder)), touched, path)
    return changes


def sync_folders(spark: SparkSession, folders: Sequence[str], path: str, encoder: Encoder | None = None) -> DataFrame:
    """:func:`sync_index_table` with the files of document folders; a name should be in one folder only."""
    return sync_index_table(read_documents(spark, folders), path, encoder)
