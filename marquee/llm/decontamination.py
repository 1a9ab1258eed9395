"""Documents that contain benchmark items, verbatim or reworded.

Texts are read as overlapping passages of words with TF-IDF weights over the
benchmark's vocabulary. A passage that carries too little of that vocabulary to
be similar to any item is set aside by an exact bound; the others span a latent
space found by a distributed randomised singular value decomposition, in which
the items themselves take part as heavy rows so that none of them is lost to
the reduction. Long items are searched by passages of their own. Passages whose cosine with an item is high enough are compared
with it word by word: the longest common subsequence must cover most of the
item, and where it covers less, the answer has to be there too.

Large benchmarks are taken in blocks of items, each with its own space, so the
memory of a task does not depend on the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import Words, hash_words
from marquee.sources.tables import read_table

PASSAGE, STEP = 32, 16   # words of a passage, and from one to the next
WHOLE = 2 * PASSAGE      # words up to which an item is searched as one passage
BLOCK_ITEMS = 256        # items, or passages of long items, that share a latent space, on average
EXTRA_RANK = 32          # dimensions beyond one for each of them
ITEM_WEIGHT = 1000       # weight of an item over that of all passages; at most a thousandth of its square norm is lost
BLOCK_PASSAGES = 128     # passages multiplied at once; so few stay in the processor's cache
MIN_WORDS = 8            # shorter items say too little to be recognised
MIN_COSINE = 0.4
SURE, LIKELY = 0.8, 0.6  # share of the item in common order: enough alone, or with the answer


class Items(NamedTuple):
    ids: list[int]
    words: list[np.ndarray]    # word hashes of each item
    answers: list[np.ndarray]
    vocabulary: np.ndarray     # sorted distinct hashes


def _items(rows: list) -> Items | None:
    rows = [r for r in rows if r[0] is not None]
    split = lambda texts: (lambda w: [w.hashes[a:b] for a, b in zip(w.first[:-1], w.first[1:])])(
        hash_words(pa.array(texts, pa.string())))
    found = [(r[0], w, a if len(a) else w[-max(4, len(w) // 4):])
             for r, w, a in zip(rows, split([r[1] for r in rows]), split([r[2] for r in rows]))
             if len(w) >= MIN_WORDS]
    if not found:
        return None
    ids, words, answers = map(list, zip(*found))
    return Items(ids, words, answers, np.unique(np.concatenate(words)))


def _terms(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Position of each word in the vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def _document_counts(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Number of documents that hold each word of the vocabulary."""
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sent.value), dtype=np.int64)
        for batch in batches:
            words = hash_words(batch.column(1))
            terms = _terms(sent.value, words.hashes)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))[terms >= 0]
            pairs = np.unique(row * len(counts) + terms[terms >= 0])
            counts += np.bincount(pairs % len(counts), minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["term", "n"])

    out = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in texts.mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of every passage; together they cover each text."""
    size = np.diff(words.first)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - PASSAGE) // STEP)), 0)
    row = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    ends = words.first[row + 1]
    start = np.maximum(words.first[row], np.minimum(words.first[row] + nth * STEP, ends - PASSAGE))
    return row, start, np.minimum(start + PASSAGE, ends)


class Passages(NamedTuple):
    """Passages that can reach ``MIN_COSINE`` with some item, and their vocabulary words."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    norm: np.ndarray
    terms: np.ndarray    # of all passages, one after the other
    first: np.ndarray    # where each passage's terms begin

    def times(self, weighted: np.ndarray, a: int, b: int) -> np.ndarray:
        """TF-IDF rows ``a`` to ``b`` times a matrix whose rows carry the idf already."""
        at = self.first[a:b + 1]
        return np.add.reduceat(weighted[self.terms[at[0]:at[-1]]], at[:-1] - at[0], axis=0)


def _passages(words: Words, vocabulary: np.ndarray, idf: np.ndarray) -> Passages:
    terms = _terms(vocabulary, words.hashes)
    reach = np.concatenate([[0], np.cumsum(np.where(terms >= 0, idf[terms] ** 2, 0), dtype=np.float64)])
    missing = np.concatenate([[0], np.cumsum(terms < 0)])
    row, start, end = _windows(words)
    inside = reach[end] - reach[start]
    # By Cauchy and Schwarz, a cosine is at most the root of the vocabulary's share of the weight.
    norm = inside + float(np.mean(idf)) ** 2 * (missing[end] - missing[start])
    near = np.flatnonzero((inside > 0) & (inside >= MIN_COSINE ** 2 * norm))
    row, start, end, norm = row[near], start[near], end[near], norm[near] ** 0.5
    size = end - start
    own = terms[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
    known = np.concatenate([[0], np.cumsum(own >= 0)])
    return Passages(row, start, end, norm, own[own >= 0], known[np.concatenate([[0], np.cumsum(size)])])


def _spread(texts: DataFrame, items: Items, idf: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, int]:
    """``A.T @ A @ start`` for the unit passages ``A`` of all texts, added up in a tree of tasks, and their number."""
    sent = texts.sparkSession.sparkContext.broadcast((items.vocabulary, idf, start * idf[:, None]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, weighted = sent.value
        total, count = np.zeros(weighted.shape, dtype=np.float32), 0
        for batch in batches:
            found = _passages(hash_words(batch.column(1)), vocabulary, weights)
            count += len(found.row)
            for a in range(0, len(found.row), BLOCK_PASSAGES):
                b = min(a + BLOCK_PASSAGES, len(found.row))
                at = found.first[a:b + 1]
                terms = found.terms[at[0]:at[-1]]
                order = np.argsort(terms, kind="stable")
                own, first = np.unique(terms[order], return_index=True)
                product = found.times(weighted, a, b) / found.norm[a:b, None] ** 2
                total[own] += np.add.reduceat(product[np.repeat(np.arange(b - a), np.diff(at))[order]], first, axis=0)
        if count:
            part = np.append(total * weights[:, None], np.float32(count)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["part"])

    parts = texts.mapInArrow(run, "part binary").rdd.map(lambda r: np.frombuffer(r["part"], dtype=np.float32))
    none = np.zeros(1, dtype=np.float32)
    total = np.zeros(start.size + 1) + parts.treeAggregate(none, np.add, np.add, depth=3)
    return total[:-1].reshape(start.shape), int(total[-1])


def latent_space(texts: DataFrame, items: Items, idf: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Right singular vectors (terms x rank) of the TF-IDF matrix of the unit passages of ``texts``.

    ``rows`` are the items' own unit vectors; each outweighs all passages together. They
    take part as they are, so random directions are needed for the passages only, and
    one pass over the texts gives both the passages' directions and their weights.
    """
    start = np.random.default_rng(3).normal(size=(len(idf), min(len(idf), EXTRA_RANK))).astype(np.float32)
    spread, count = _spread(texts, items, idf, start)
    values, turn = np.linalg.eigh(start.T @ spread)
    sure = values > max(values[-1], 0) * 1e-6
    passages = spread @ turn[:, sure] / values[sure] ** 0.5  # times its transpose, nearly A.T @ A
    weight = ITEM_WEIGHT * max(count, 1)
    space, values, _ = np.linalg.svd(np.hstack([weight ** 0.5 * rows.T, passages]), full_matrices=False)
    return space[:, values > values[0] * 1e-6].astype(np.float32)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _pieces(words: np.ndarray) -> list[np.ndarray]:
    """An item as it is searched: whole, or in passages as long as those of the texts."""
    if len(words) <= WHOLE:
        return [words]
    return [words[k:k + PASSAGE] for k in (*range(0, len(words) - PASSAGE, STEP), len(words) - PASSAGE)]


def _leaks(texts: DataFrame, items: Items) -> DataFrame:
    n_docs = texts.count()
    idf = np.log1p(n_docs / np.maximum(_document_counts(texts, items.vocabulary), 1)).astype(np.float32)
    pieces = [_pieces(words) for words in items.words]
    first = np.cumsum([0, *map(len, pieces[:-1])])
    rows = np.zeros((sum(map(len, pieces)), len(idf)), dtype=np.float32)
    for i, words in enumerate(piece for own in pieces for piece in own):
        np.add.at(rows[i], _terms(items.vocabulary, words), 1)
    rows *= idf
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    space = latent_space(texts, items, idf, rows)
    # Each word's share in the cosine with each item, both seen in the latent space.
    shares = (space * idf[:, None]) @ (rows @ space).T
    sent = texts.sparkSession.sparkContext.broadcast((idf, shares, first, items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, shares, first, known = sent.value
        for batch in batches:
            ids = batch.column(0)
            words = hash_words(batch.column(1))
            near = _passages(words, known.vocabulary, weights)
            found = []
            for a in range(0, len(near.row), BLOCK_PASSAGES):
                b = min(a + BLOCK_PASSAGES, len(near.row))
                cosines = near.times(shares, a, b) / near.norm[a:b, None]
                if len(first) < cosines.shape[1]:
                    cosines = np.maximum.reduceat(cosines, first, axis=1)
                for p, i in np.argwhere(cosines >= MIN_COSINE):
                    item, answer, row = known.words[i], known.answers[i], near.row[a + p]
                    text = words.hashes[max(words.first[row], near.start[a + p] - len(item)):
                                        min(words.first[row + 1], near.end[a + p] + len(item))]
                    share = common_words(item, text) / len(item)
                    if share >= SURE or share >= LIKELY and common_words(answer, text) >= 0.8 * len(answer):
                        found.append((ids[int(row)].as_py(), known.ids[i], float(cosines[p, i]), share))
            columns = zip(*found) if found else ((), (), (), ())
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["id", "item_id", "cosine", "share"])

    return texts.mapInArrow(run, "id bigint, item_id bigint, cosine double, share double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text",
                    answer_col: str | None = None) -> DataFrame:
    """``(<id_col>, item_id, cosine, share)``: one row for each document and item that it contains.

    ``share`` is the part of the item's words found in their order. Without an
    ``answer_col`` (or where it is blank) the last quarter of the item counts as its
    answer. Items of fewer than ``MIN_WORDS`` words match nothing, and so do null or
    empty texts and documents without an id. Repeated rows give one result row.
    Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col))
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col).cast("bigint"), F.col(item_text_col), answer)
    size = F.size(F.split(F.col(item_text_col), r"\s+"))
    pieces = F.when(size > WHOLE, F.ceil((size - PASSAGE) / STEP) + 1).otherwise(1)
    blocks = 1 + (benchmark.agg(F.sum(pieces)).first()[0] or 0) // BLOCK_ITEMS
    found = spark.createDataFrame([], "id bigint, item_id bigint, cosine double, share double")
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64(F.col(item_col)), F.lit(blocks)) == block).collect()
        known = _items(part)
        if known:
            found = found.union(_leaks(texts, known))
    return (found.groupBy(F.col("id").alias(id_col), "item_id")
            .agg(F.max("cosine").alias("cosine"), F.max("share").alias("share")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    return docs.join(benchmark_leaks(docs, benchmark, id_col, **columns).select(id_col).distinct(), id_col, "left_anti")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the items."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
