"""Document index, retrieval and assistant-reply jobs.

The chunk index is built from the saved pipeline files and searched with the
plain-English requests; the assistant's replies are parsed into specs, build
results and reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json import member_string
from marquee.jobs.common import table, tables_root
from marquee.operators import replies as rep
from marquee.operators import retrieval as ret
from marquee.operators.history import index_at, version_lifetimes
from marquee.operators.vector_index import approx_top_k_cosine
from marquee.operators.vectors import eligible_vectors, top_k_cosine
from marquee.plans.knowledge import build_index_table, read_index
from marquee.session import checkpoint_root


def _files(spark, data_dir):
    return table(spark, data_dir, "pipeline_files")


def _requests(spark, data_dir):
    return table(spark, data_dir, "pipeline_requests")


def _extracted(spark, data_dir):
    return rep.extract_replies(table(spark, data_dir, "agent_replies"))


def index_path(spark: SparkSession, table_root: str | None = None) -> str:
    return f"{tables_root(spark, table_root)}/knowledge_base"


# ---------------------------------------------------------------- chunk index

def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved file version split into 500-word chunks starting every 450 words."""
    chunks = ret.chunk_rows(_files(spark, data_dir), "content")
    return chunks.select("file_version_id", "filename", F.col("chunk_index").cast("int"),
                         "total_chunks", "word_count", "chunk_text")


def knowledge_base_build(spark: SparkSession, data_dir: str,
                         table_root: str | None = None) -> DataFrame:
    """Build and write the chunk index of the newest version of every file."""
    return build_index_table(_files(spark, data_dir), index_path(spark, table_root))


def indexed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct file names the chunk index holds."""
    newest = ret.newest_versions(_files(spark, data_dir))
    present = newest.filter(F.size(ret.words("content")) > 0)
    return present.select("filename").distinct().orderBy("filename")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved file names per folder (notebooks, configs, pipelines)."""
    return ret.document_manifest(_files(spark, data_dir))


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of every prefixed index chunk and of every raw request text."""
    chunks = ret.build_index(_files(spark, data_dir)).select(
        F.lit("chunk").alias("kind"), F.col("chunk_id").alias("item_id"),
        F.col("document").alias("text"), "embedding")
    reqs = ret.embed(_requests(spark, data_dir).select(
        F.lit("request").alias("kind"), F.col("request_id").cast("string").alias("item_id"),
        F.col("request_text").alias("text")), "text")
    return chunks.unionByName(reqs)


def _request_vectors(spark, data_dir):
    return ret.embed(_requests(spark, data_dir).select(
        F.col("request_id").alias("query_id"), "request_text"), "request_text")


def _index(spark: SparkSession, data_dir: str, table_root: str | None) -> DataFrame:
    """The index table below ``table_root``, or else one built now, once for all its readers."""
    if table_root:
        return read_index(spark, index_path(spark, table_root))
    checkpoint_root(spark)
    return ret.build_index(_files(spark, data_dir)).checkpoint()


def knowledge_base_search(spark: SparkSession, data_dir: str, k: int = 3,
                          table_root: str | None = None) -> DataFrame:
    """For each request, its ``k`` nearest chunks and the context string built from them.

    ``table_root`` names where :func:`knowledge_base_build` wrote the index to search.
    """
    index = _index(spark, data_dir, table_root)
    queries = _request_vectors(spark, data_dir)
    hits = ret.search(index, queries, k)
    return ret.assemble_context(queries, hits, index).withColumnRenamed("query_id", "request_id")


def request_classification(spark: SparkSession, data_dir: str, threshold: float = 0.35,
                           table_root: str | None = None) -> DataFrame:
    """Label each request new or existing by its nearest index chunk; ``table_root`` as in the search."""
    index = _index(spark, data_dir, table_root)
    out = ret.classify_requests(_request_vectors(spark, data_dir), index, threshold)
    return out.withColumnRenamed("query_id", "request_id")


def search_top_k_vectors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Exact top-k cosine neighbours of every stored vector among all of them."""
    vecs = eligible_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k_cosine(vecs, vecs, k)


def approx_nearest_vectors(spark: SparkSession, data_dir: str, k: int = 3, recall: float = 0.93) -> DataFrame:
    """Nearly all of the top-k cosine neighbours of every stored vector, for less work."""
    vecs = eligible_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return approx_top_k_cosine(vecs, vecs, k, recall)


# ---------------------------------------------------------------- replies

def agent_reply_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and JSON text of every raw agent reply."""
    return rep.extraction_view(_extracted(spark, data_dir))


def review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.review_verdicts(_extracted(spark, data_dir))


def review_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.review_findings(_extracted(spark, data_dir))


def fix_round_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every review round of a request fixed, left open or found anew."""
    return rep.fix_round_progress(_extracted(spark, data_dir))


def analyst_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.analyst_specs(_extracted(spark, data_dir))


def knowledge_base_at_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the chunk index held when each request was planned, and whether the file to build on was there."""
    specs = rep.parsed_of(_extracted(spark, data_dir), "analyst").select(
        "reply_id", "request_id", "replied_at", member_string(F.col("_v"), "existing_file").alias("existing_file"))
    lifetimes = version_lifetimes(_files(spark, data_dir), table(spark, data_dir, "file_deletions"))
    return index_at(specs, lifetimes, "replied_at", "existing_file").select(
        "reply_id", "request_id", "replied_at", "indexed_files", "indexed_chunks", "existing_file", "file_version_id", "still_indexed")


def build_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.build_results(_extracted(spark, data_dir))


def reply_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.reply_status_summary(_extracted(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.request_outcomes(_requests(spark, data_dir), _extracted(spark, data_dir))


def unsaved_build_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.unsaved_build_files(_extracted(spark, data_dir), _files(spark, data_dir))


def existing_file_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does each 'existing' analyst spec name a file that the chunk index holds?"""
    specs = rep.analyst_specs(_extracted(spark, data_dir)).filter(F.col("spec_type") == "existing")
    names = indexed_files(spark, data_dir).withColumn("_hit", F.lit(True))
    out = specs.join(names, specs["existing_file"] == names["filename"], "left")
    return out.select("reply_id", "request_id", "pipeline_name", "existing_file",
                      F.coalesce("_hit", F.lit(False)).alias("resolved"))
