"""Approximate top-k cosine search through an index of vector clusters.

Vectors are clustered around centroids, and a query is compared only with the members of
the clusters nearest to it. How many that takes depends on the data: a sample of queries is
answered exactly, and the smallest number of clusters that would have found the wanted share
of their true neighbours is used for all. Every vector is indexed and every query answered.

Clusters are packed into blocks. A task takes a few blocks of queries, reads a share of the
clusters and multiplies each with just those queries that look into it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.vectors import best_of_blocks, blocks_of, in_blocks, unit_rows

SAMPLE = 20_000           # vectors that the centroids are fitted on, about
TRIAL = 500               # of these, the ones asked to find out how far to look
PASSES = 8                # of the clustering
BLOCK_ROWS = 2048


class Clusters(NamedTuple):
    centroids: np.ndarray     # unit rows
    probes: int               # clusters that a query looks into


def fit_clusters(vectors: np.ndarray, count: int, k: int, recall: float, seed: int = 7) -> Clusters:
    """Cluster a sample, and find how many clusters hold ``recall`` of the true ``k`` nearest in it."""
    rng, vectors = np.random.default_rng(seed), unit_rows(vectors)
    centroids = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(PASSES):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centroids = unit_rows(sums[np.linalg.norm(sums, axis=1) > 1e-9]) if np.abs(sums).sum() else centroids
    nearest = (vectors @ centroids.T).argmax(axis=1)
    asked = vectors[rng.choice(len(vectors), min(TRIAL, len(vectors)), replace=False)]
    order = np.argsort(np.argsort(-(asked @ centroids.T), axis=1), axis=1)
    scores = asked @ vectors.T
    take = min(k + 1, len(vectors))           # an asked vector finds itself, which is no test
    true = np.argpartition(-scores, take - 1, axis=1)[:, :take]
    true = np.take_along_axis(true, np.argsort(-np.take_along_axis(scores, true, axis=1), axis=1), axis=1)[:, 1:]
    if not true.size:
        return Clusters(centroids, len(centroids))
    ranks = np.sort(np.take_along_axis(order, nearest[true], axis=1), axis=None)
    return Clusters(centroids, int(ranks[math.ceil(recall * len(ranks)) - 1]) + 1)


def approx_top_k_cosine(queries: DataFrame, index: DataFrame, k: int = 3, recall: float = 0.93) -> DataFrame:
    """About ``recall`` of the best ``k`` index vectors per query: ``(query_id, hit_rank, hit_id, score)``.

    Both inputs are ``(id, vec, dim)`` frames of usable vectors. Scores are exact. Vectors of a length
    that the sample misses, or that has few vectors, form one cluster and are searched whole. A query
    whose clusters hold fewer than ``k`` vectors gets those.
    """
    counts = {r[0]: r[1] for r in index.groupBy("dim").count().collect()}      # one row for each vector length
    share = SAMPLE / max(1, sum(counts.values()))
    sample = (index.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("dim", "vec").toPandas())
    fitted = {dim: fit_clusters(np.stack(rows["vec"].to_numpy()), max(1, round(counts[dim] ** 0.5)), k, recall)
              for dim, rows in sample.groupby("dim") if counts[dim] >= BLOCK_ROWS // 4}
    blocks = {dim: blocks_of(n, BLOCK_ROWS) for dim, n in counts.items()}
    query_blocks = blocks_of(queries.count(), BLOCK_ROWS)
    sent = index.sparkSession.sparkContext.broadcast(fitted)                   # of the size of the square root of the data

    @F.pandas_udf("int")
    def cluster_of(vec: pd.Series, dim: pd.Series) -> pd.Series:
        out = np.zeros(len(vec), dtype=np.int32)
        for d in set(dim) & set(sent.value):
            rows = np.flatnonzero(dim == d)
            out[rows] = (np.stack(vec.to_numpy()[rows]) @ sent.value[d].centroids.T).argmax(axis=1)
        return pd.Series(out)

    def looks(dim: int, asked: np.ndarray) -> np.ndarray | None:
        clusters = sent.value.get(dim)
        if clusters is None:
            return None
        near = asked @ clusters.centroids.T
        return near >= np.partition(near, -clusters.probes, axis=1)[:, -clusters.probes, None]

    of_dim = F.create_map(*[F.lit(x) for item in blocks.items() for x in item]) if blocks else F.create_map().cast("map<int,int>")
    members = index.withColumn("cluster", cluster_of("vec", "dim"))
    # Clusters are dealt to blocks; one cluster may fill more than a block and is cut then.
    size = Window.partitionBy("dim", "cluster")
    members = (members.withColumn("cut", F.ceil(F.count(F.lit(1)).over(size) / BLOCK_ROWS))
               .withColumn("block", F.pmod(F.col("cluster") + F.pmod(F.xxhash64("id"), F.col("cut")), of_dim[F.col("dim")]).cast("int")))
    return best_of_blocks(in_blocks(queries, query_blocks), members.drop("cut"), k, query_blocks,
                          sum(blocks.values()), looks)
