"""Document quality from raw bytes, by a small convolutional network.

A text is cut into overlapping chunks that cover it to the last byte. Learned
filters slide over the bytes of each chunk, the strongest response of every
filter is kept, a hidden layer turns these into the chunk's logit, and the mean
logit of a document becomes its probability. Training takes a bounded sample of
labelled documents; scoring runs on every document in its Spark partition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

CHUNK, STRIDE = 256, 224    # bytes of a chunk, and from one chunk to the next
WIDTH, STEP = 8, 4          # bytes that a filter sees, and between its places
FILTERS, HIDDEN, CODE = 48, 24, 8
TRAIN_DOCS = 2500           # labelled documents of each class fetched for training at most
TRAIN_CHUNKS = 6            # chunks of a document used in training at most, evenly spread
TRAIN_STEPS = 3000
SCORE_CHUNKS = 64          # chunks scored at once, which bounds the memory of a task


class Network(NamedTuple):
    codes: np.ndarray    # (256, CODE) learned code of each byte
    kernel: np.ndarray   # (WIDTH * CODE, FILTERS)
    bias: np.ndarray
    inner: np.ndarray    # (FILTERS, HIDDEN)
    inner_bias: np.ndarray
    outer: np.ndarray    # (HIDDEN,)
    outer_bias: np.ndarray


def chunks_of(text: str | None) -> np.ndarray:
    """Rows of ``CHUNK`` bytes that cover the text; a text shorter than one is padded with zeros."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)))[None]
    starts = np.append(np.arange(0, len(data) - CHUNK, STRIDE), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


def _places(chunks: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STEP]


def _coded(net: Network, chunks: np.ndarray) -> np.ndarray:
    """The byte codes under the filter at each of its places, one row for each place."""
    return net.codes.take(_places(chunks), axis=0).reshape(-1, WIDTH * CODE)


def _logits(net: Network, chunks: np.ndarray) -> np.ndarray:
    seen = _coded(net, chunks) @ net.kernel
    peaks = np.maximum(seen.reshape(len(chunks), -1, FILTERS).max(axis=1) + net.bias, 0)
    return np.maximum(peaks @ net.inner + net.inner_bias, 0) @ net.outer + net.outer_bias[0]


def train_network(texts: list[str | None], labels: list[int], seed: int = 5) -> Network:
    """Fit by Adam on chunks of equal total weight for both classes.

    With one class only, or no text at all, every score leans to that class or to 0.5.
    """
    rng = np.random.default_rng(seed)
    rows, target = [], []
    for text, label in zip(texts, labels):
        chunks = chunks_of(text)
        rows.append(chunks[np.unique(np.linspace(0, len(chunks) - 1, TRAIN_CHUNKS).astype(int))])
        target += [label] * len(rows[-1])
    draw = lambda *shape: (rng.normal(size=shape) * (2 / shape[0]) ** 0.5).astype(np.float32)
    net = Network(rng.normal(size=(256, CODE)).astype(np.float32) * 0.5, draw(WIDTH * CODE, FILTERS),
                  np.zeros(FILTERS, np.float32), draw(FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32),
                  draw(HIDDEN), np.zeros(1, np.float32))
    if not rows:
        return net._replace(outer=net.outer * 0)
    data, target = np.concatenate(rows), np.array(target, dtype=np.float32)
    sides = [s for s in (np.flatnonzero(target == 0), np.flatnonzero(target == 1)) if len(s)]
    m, v = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    for step in range(1, TRAIN_STEPS + 1):
        at = np.concatenate([rng.choice(s, 32) for s in sides])
        places, n = _places(data[at]), np.arange(len(at))
        coded = _coded(net, data[at])
        seen = (coded @ net.kernel).reshape(len(at), -1, FILTERS)
        top = seen.argmax(axis=1)                                   # (rows, FILTERS)
        peaks = np.take_along_axis(seen, top[:, None], axis=1)[:, 0] + net.bias
        live = np.maximum(peaks, 0)
        hidden = live @ net.inner + net.inner_bias
        logit = np.maximum(hidden, 0) @ net.outer + net.outer_bias[0]
        d_logit = (1 / (1 + np.exp(-logit)) - target[at]) / len(at)
        d_hidden = d_logit[:, None] * net.outer * (hidden > 0)
        d_peaks = d_hidden @ net.inner.T * (peaks > 0)
        won = coded.reshape(len(at), -1, WIDTH * CODE)[n[:, None], top]                                # (rows, FILTERS, WIDTH * CODE)
        d_coded = d_peaks[..., None] * net.kernel.T
        d_codes = np.zeros_like(net.codes)
        np.add.at(d_codes, places[n[:, None], top].reshape(-1), d_coded.reshape(-1, CODE))
        slopes = (d_codes, np.einsum("nf,nfk->kf", d_peaks, won), d_peaks.sum(0), live.T @ d_hidden,
                  d_hidden.sum(0), np.maximum(hidden, 0).T @ d_logit, d_logit.sum(keepdims=True))
        rate = 0.004 * (1 - step / (TRAIN_STEPS + 1))
        for p, g, a, b in zip(net, slopes, m, v):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            p -= (rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return net


def score_texts(net: Network, texts: pd.Series) -> np.ndarray:
    """Probability of label 1 for each text, from all of its chunks."""
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
    waiting, owners, held = [], [], 0

    def flush():
        logits = _logits(net, np.concatenate(waiting))
        np.add.at(sums, np.concatenate(owners), logits)

    for i, text in enumerate(texts):
        chunks = chunks_of(text)
        counts[i] = len(chunks)
        for at in range(0, len(chunks), SCORE_CHUNKS):
            part = chunks[at:at + SCORE_CHUNKS]
            waiting.append(part)
            owners.append(np.full(len(part), i))
            held += len(part)
            if held >= SCORE_CHUNKS:
                flush()
                waiting, owners, held = [], [], 0
    if waiting:
        flush()
    return 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1), -30, 30)))


def held_out(id_col: str) -> Column:
    """The fifth of all documents that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> Network:
    """Train on at most ``TRAIN_DOCS`` labelled documents of each class, held-out ones excepted.

    The sample is the same on every run: the documents that come first by a hash
    of the id. Labels other than 0 and 1, null ids and documents without a label
    are passed over.
    """
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
             .filter(~held_out("_id") & F.col("_id").isNotNull()))
    order = [F.xxhash64("_id"), F.col("_id"), F.col("_label")]
    chosen = [known.filter(F.col("_label") == k).orderBy(*order).limit(TRAIN_DOCS) for k in (0, 1)]
    sample = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
              .join(F.broadcast(chosen[0].union(chosen[1])), "_id")
              .orderBy(*order, "_text").limit(2 * TRAIN_DOCS).select("_text", "_label").collect())
    return train_network([r[0] for r in sample], [r[1] for r in sample])


def with_quality(docs: DataFrame, net: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a document deserves label 1; null texts score as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(sent.value, texts))

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    net = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, net).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
