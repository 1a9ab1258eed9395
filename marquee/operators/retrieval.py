"""Document chunking, the chunk index, and retrieval over it.

The index holds one row per chunk of the newest version of every file:
``chunk_id = <filename>_chunk_<i>``, the chunk text prefixed with
``From file: <filename>`` and a blank line, and a vector of that text.

The default encoder is lexical: lower-cased letter/digit tokens are hashed
into ``dim`` buckets and the term counts are L2-normalised, so cosine
similarity measures shared vocabulary.  Tokenising and hashing run in the JVM;
only the bucket counting runs in Python, as one vectorised numpy call per
Arrow batch.  Callers can pass any other ``encoder`` (a function from a text
Column to an ``array<float>`` Column), for instance a model in a pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from marquee.functions.text import CHUNK_OVERLAP, CHUNK_SIZE, chunk_count, word_chunks, words
from marquee.operators.vectors import eligible_vectors, top_k_cosine

INDEX_COLUMNS = ["chunk_id", "filename", "chunk_index", "total_chunks", "document", "embedding"]
# Index rows also remember the file version they were cut from.
VERSION_COLUMNS = ["source_version_id", "source_saved_at"]
EMBEDDING_DIM = 256
ROWS = 500           # texts counted at once, which bounds the memory of a task
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

Encoder = Callable[[Column], Column]


# ---------------------------------------------------------------- chunking

def chunk_rows(docs: DataFrame, text_col: str, size: int = CHUNK_SIZE,
               overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """One row per chunk: all columns of ``docs`` plus chunk_index, total_chunks,
    word_count and chunk_text.  Blank or NULL text gives no rows."""
    w = words(text_col)
    exploded = (docs.withColumn("_words", w)
                .withColumn("total_chunks", chunk_count(F.col("_words"), size, overlap))
                .select("*", F.posexplode(word_chunks(F.col("_words"), size, overlap))
                        .alias("chunk_index", "_chunk")))
    return (exploded.withColumn("word_count", F.size("_chunk"))
            .withColumn("chunk_text", F.array_join("_chunk", " "))
            .drop("_words", "_chunk"))


def newest_versions(files: DataFrame) -> DataFrame:
    """Newest row per exact filename: greatest saved_at, ties by greatest version id.

    ``max_by`` is an aggregate with map-side partial results, so a file with
    very many versions is reduced before the shuffle.
    """
    newest = files.groupBy("filename").agg(F.max_by(
        F.struct("file_version_id", "content", "saved_at"),
        F.struct("saved_at", "file_version_id")).alias("_v"))
    return newest.select("filename", "_v.file_version_id", "_v.content", "_v.saved_at")


# ---------------------------------------------------------------- encoder

def _count_buckets(dim: int):
    @F.pandas_udf(ArrayType(FloatType()))
    def counts(buckets: pd.Series) -> pd.Series:
        out: list[np.ndarray] = []
        for at in range(0, len(buckets), ROWS):
            part = buckets.iloc[at:at + ROWS]
            lengths = part.map(len).to_numpy()
            flat = np.concatenate(part.to_numpy()) if lengths.sum() else np.zeros(0, dtype=np.int64)
            rows = np.repeat(np.arange(len(part)), lengths)
            mat = np.bincount(rows * dim + flat.astype(np.int64), minlength=len(part) * dim).reshape(-1, dim).astype(np.float64)
            norms = np.linalg.norm(mat, axis=1, keepdims=True)
            mat = np.divide(mat, norms, out=np.zeros_like(mat), where=norms > 0)
            out.extend(mat.astype(np.float32))
        return pd.Series(out, dtype=object)
    return counts


def hashed_term_encoder(dim: int = EMBEDDING_DIM) -> Encoder:
    """Lexical encoder: hashed lower-cased token counts, L2-normalised."""
    counter = _count_buckets(dim)

    def encode(text: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
        buckets = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(dim)).cast("int"))
        return counter(F.coalesce(buckets, F.array().cast("array<int>")))
    return encode


def embed(df: DataFrame, text_col: str, encoder: Encoder | None = None,
          name: str = "embedding") -> DataFrame:
    encoder = encoder or hashed_term_encoder()
    return df.withColumn(name, encoder(F.col(text_col)))


# ---------------------------------------------------------------- index

def index_chunks(files: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """Index rows (plus source version columns) for the given file versions."""
    chunks = chunk_rows(files, "content")
    docs = chunks.select(
        F.concat("filename", F.lit("_chunk_"), F.col("chunk_index").cast("string")).alias("chunk_id"),
        "filename", F.col("chunk_index").cast("int").alias("chunk_index"), "total_chunks",
        F.concat(F.lit("From file: "), "filename", F.lit("\n\n"), "chunk_text").alias("document"),
        F.col("file_version_id").alias("source_version_id"),
        F.col("saved_at").alias("source_saved_at"))
    return embed(docs, "document", encoder).select(*INDEX_COLUMNS, *VERSION_COLUMNS)


def blank_marks(files: DataFrame) -> DataFrame:
    """Name and version of the files without any word."""
    blank = F.coalesce(F.size(words(F.col("content"))), F.lit(0)) <= 0
    return files.filter(blank).select("filename", F.col("file_version_id").alias("source_version_id"),
                                      F.col("saved_at").alias("source_saved_at"))


def build_index(files: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """Chunk index of the newest version of every file; blank files are absent."""
    return index_chunks(newest_versions(files), encoder)


def upsert_index(index: DataFrame, batch: DataFrame, encoder: Encoder | None = None,
                 replace: str = "file", mark_blank: bool = False) -> DataFrame:
    """Re-index the files of ``batch`` into ``index``.

    Every old chunk of a file in the batch is removed (also tail chunks beyond
    the new chunk count) and the chunks of the file's newest batch version are
    added, unless the index already holds a newer version of that file.
    ``replace="id"`` instead removes only chunks whose ids are re-created,
    which keeps stale tail chunks of a shortened file.  ``mark_blank`` adds a row
    without chunk for a file whose newest version is blank, so that an older
    version arriving later is recognised as such.
    """
    newest = newest_versions(batch)
    current = (index.groupBy("filename")
               .agg(F.max(F.struct("source_saved_at", "source_version_id")).alias("_cur")))
    fresh = (newest.join(current, "filename", "left")
             .filter(F.col("_cur").isNull()
                     | (F.struct("saved_at", "file_version_id") > F.col("_cur")))
             .drop("_cur"))
    new_rows = index_chunks(fresh, encoder)
    if mark_blank:
        new_rows = new_rows.unionByName(blank_marks(fresh), allowMissingColumns=True)
    if replace == "file":
        kept = index.join(fresh.select("filename"), "filename", "left_anti")
    elif replace == "id":
        kept = index.join(new_rows.select("chunk_id"), "chunk_id", "left_anti")
    else:
        raise ValueError("replace must be 'file' or 'id'")
    return kept.unionByName(new_rows)


# ---------------------------------------------------------------- search

def search(index: DataFrame, queries: DataFrame, k: int = 3, query_id: str = "query_id",
           query_vec: str = "embedding") -> DataFrame:
    """The ``min(k, index size)`` most similar chunks per query, by cosine.

    Only ids and vectors enter the search; file names are joined back onto
    the at most ``k`` hits per query afterwards.
    """
    hits = top_k_cosine(eligible_vectors(queries, query_id, query_vec),
                        eligible_vectors(index, "chunk_id", "embedding"), k)
    return (hits.withColumnRenamed("hit_id", "chunk_id")
            .join(index.select("chunk_id", "filename"), "chunk_id")
            .select("query_id", "hit_rank", "chunk_id", "filename", "score"))


def assemble_context(queries: DataFrame, hits: DataFrame, index: DataFrame,
                     query_id: str = "query_id") -> DataFrame:
    """One context string per query: numbered file names, each above its text.

    A query without hits has an empty context.  At most ``k`` hits per query are gathered, so the per-query arrays stay small.
    """
    docs = hits.join(index.select("chunk_id", "document"), "chunk_id")
    grouped = docs.groupBy("query_id").agg(F.array_sort(F.collect_list(
        F.struct("hit_rank", "chunk_id", "filename", "score", "document"))).alias("hits"))
    parts = F.transform("hits", lambda h: F.concat(F.lit("["), h["hit_rank"].cast("string"), F.lit("] "),
                                                   h["filename"], F.lit("\n"), h["document"]))
    out = queries.select(F.col(query_id).alias("query_id")).join(grouped, "query_id", "left")
    context = F.coalesce(F.array_join(parts, "\n\n"), F.lit(""))
    return out.select(
        "query_id",
        F.transform(F.coalesce("hits", F.array()), lambda h: F.struct(
            h["hit_rank"].alias("hit_rank"), h["chunk_id"].alias("chunk_id"),
            h["filename"].alias("filename"), h["score"].alias("score"))).alias("hits"),
        context.alias("context"))


def classify_requests(queries: DataFrame, index: DataFrame, threshold: float = 0.35,
                      query_id: str = "query_id") -> DataFrame:
    """Label each query 'existing' when its nearest chunk scores at least
    ``threshold``, else 'new'; the nearest chunk's file names the match."""
    best = search(index, queries, k=1, query_id=query_id)
    out = queries.select(F.col(query_id).alias("query_id")).join(best, "query_id", "left")
    existing = F.coalesce(F.col("score") >= threshold, F.lit(False))
    return out.select("query_id",
                      F.when(existing, "existing").otherwise("new").alias("label"),
                      F.when(existing, F.col("filename")).alias("matched_file"),
                      F.col("chunk_id").alias("nearest_chunk_id"), "score")


# ---------------------------------------------------------------- manifest

def folder_of(filename: Column) -> Column:
    """Folder by case-sensitive suffix: notebooks, configs or pipelines."""
    return (F.when(filename.endswith("_notebook.py"), "notebooks")
            .when(filename.endswith(".yml"), "configs").otherwise("pipelines"))


def document_manifest(files: DataFrame) -> DataFrame:
    """Sorted distinct names per non-empty folder."""
    names = files.select("filename").distinct()
    return (names.groupBy(folder_of(F.col("filename")).alias("folder"))
            .agg(F.sort_array(F.collect_list("filename")).alias("filenames"))
            .withColumn("file_count", F.size("filenames").cast("bigint")))

