"""Language of a text, by the nearest of several centroids for each language.

A text becomes a vector of its letter sequences: two to four bytes of the
lower-cased text, hashed into buckets, weighted by how few texts of the sample
have them. Texts of one language differ by subject and kind, so the vectors of each
language are clustered and every cluster gives a centroid. A text takes the
language of the centroid at the smallest angle, and counts as rejected when it
lies further away than nearly all texts that the centroid was made from.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

GRAM_BYTES = (2, 3, 4)
BITS = 14                 # of a bucket number
SAMPLE = 400              # texts of each language that centroids are made from, about
CENTROIDS = 4             # for each language
PASSES = 8                # of the clustering
FAR = 0.01                # share of a centroid's own texts that lie outside its reach
BLOCK = 128               # texts held as vectors at once
UNKNOWN = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


class Centroids(NamedTuple):
    weights: np.ndarray    # of each bucket
    vectors: np.ndarray    # unit rows, one for each centroid
    reach: np.ndarray      # similarity that nearly all texts of the centroid have
    languages: list[str]   # of each centroid


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """Damped counts of the letter sequences of every whole text, one row for each text."""
    out = np.zeros((len(texts), 1 << BITS), dtype=np.float32)
    for row, text in zip(out, texts):
        data = np.frombuffer(f" {(text or '').lower()} ".encode(), dtype=np.uint8)
        letter = _LETTER[data]
        data = np.where(letter, data, 32)[letter | np.append(True, letter[:-1])]  # one space between words
        code = data.astype(np.uint64)
        for size in range(2, max(GRAM_BYTES) + 1):
            code = (code[:-1] << np.uint64(8)) | data[size - 1:]
            if size in GRAM_BYTES and len(code):
                row += np.bincount((code * _MIX) >> np.uint64(64 - BITS), minlength=1 << BITS)
    return np.log1p(out, out=out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, most: int = CENTROIDS) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit rows, and the reach of each; the furthest rows start the clusters."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(most, len(rows)):
        centres = np.concatenate([centres, rows[[(rows @ centres.T).max(axis=1).argmin()]]])
    for _ in range(PASSES):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[nearest == k].sum(axis=0) for k in np.unique(nearest)]))
    near = rows @ centres.T
    nearest = near.argmax(axis=1)
    kept = np.unique(nearest)
    return centres[kept], np.array([np.quantile(near[nearest == k, k], FAR) for k in kept])


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id") -> Centroids:
    """Centroids from about ``SAMPLE`` texts of each language, chosen by a hash of their id, or from all if fewer.

    Rows with a null text, language or id are passed over. Without any other row
    there are no centroids. Each language is clustered in a task of its own, and only
    centroids reach the caller.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    share = known.groupBy("lang").agg((SAMPLE / F.count(F.lit(1))).alias("share"))
    # One number for each language is less than the centroids that the caller gets.
    sample = known.join(F.broadcast(share), "lang").filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def presence(batches):
        total, n = np.zeros(1 << BITS), 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                counts = gram_counts(batch["text"].iloc[at:at + BLOCK].tolist())
                total, n = total + (counts > 0).sum(axis=0), n + len(counts)
        yield pd.DataFrame({"n": [n], "held": [total.tobytes()]})

    parts = sample.select("text").repartition(8).mapInPandas(presence, "n bigint, held binary").collect()
    held = sum((np.frombuffer(p.held) for p in parts), np.zeros(1 << BITS))
    weights = np.log((1 + sum(p.n for p in parts)) / (1 + held)).astype(np.float32) + 0.1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "text"])
        vectors, reach = cluster(_unit(gram_counts(group["text"].tolist()) * weights))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "vector": [v.tobytes() for v in vectors], "reach": reach})

    found = sorted(sample.groupBy("lang").applyInPandas(centroids, "lang string, vector binary, reach double").collect())
    vectors = [np.frombuffer(r.vector, dtype=np.float32) for r in found]
    return Centroids(weights, np.stack(vectors) if found else np.zeros((0, 1 << BITS), np.float32),
                     np.array([r.reach for r in found]), [r.lang for r in found])


def nearest_language(text: Column, centroids: Centroids) -> Column:
    """``(lang, score, rejected)`` of a whole text.

    ``score`` is the cosine to the nearest centroid, from 0 to 1. A text that is
    null or has no letter is ``und`` with score 0 and rejected, and so is every text
    when there are no centroids. Equally near centroids give the first language.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        best, near = np.zeros(len(texts), dtype=int), np.zeros(len(texts))
        for at in range(0, len(texts), BLOCK):
            cosines = _unit(gram_counts(texts.iloc[at:at + BLOCK].tolist()) * centroids.weights) @ centroids.vectors.T
            best[at:at + BLOCK], near[at:at + BLOCK] = cosines.argmax(axis=1), cosines.max(axis=1)
        return pd.DataFrame({"lang": np.array(centroids.languages, dtype=object)[best], "score": near.clip(0, 1),
                             "rejected": near < centroids.reach[best]})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not centroids.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(unknown)


def with_language(docs: DataFrame, centroids: Centroids, text_col: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with the struct of :func:`nearest_language` as column ``name``, which replaces one of that name."""
    return docs.withColumn(name, nearest_language(F.col(text_col), centroids))


def held_out(id_col: str) -> Column:
    """The fifth of all documents that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it lies far from all that was learned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    centroids = learn_languages(docs.filter(~held_out("doc_id")))
    return with_language(docs.select("doc_id", "text"), centroids).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
        "language.rejected")
