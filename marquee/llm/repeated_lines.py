"""Reversible removal of lines that many documents repeat.

The index keeps an exact table of which documents hold which long line, with
reference counts, and cuckoo filters over the lines that reached the repeat
limit, sharded by line key. Documents can be inserted and deleted; a line whose
count falls below the limit leaves its filter and is kept again from then on.
The filters only spare lookups: the exact counts decide every line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import WORD_BREAKS
from marquee.session import checkpoint_root
from marquee.sources.tables import read_table

SHARD_KEYS = 200_000            # keys of one filter on average
FILTER_BYTES = 64 << 20         # filters sent to every executor at most; beyond it only the exact table is asked
SLOTS = 4                       # fingerprints of a bucket
KICKS = 500                     # moves before a filter is rebuilt at twice the size
_KEY = "k1 bigint, k2 bigint"


def _line_keys(text: str | None, min_chars: int) -> list[tuple[str, bytes | None]]:
    """Every line with the digest of its key, or None for a line too short to count."""
    out = []
    for line in (text or "").split("\n"):
        key = line.encode().strip(WORD_BREAKS).lower()  # bytes.lower() changes A-Z only
        long = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        out.append((line, xxhash.xxh3_128_digest(key) if long else None))
    return out


# --- cuckoo filters: an array of buckets with SLOTS 16-bit fingerprints, 0 for free

def _prints(keys: np.ndarray) -> np.ndarray:
    return ((keys.view(np.uint64) >> np.uint64(40)) & np.uint64(0xFFFF) | np.uint64(1)).astype(np.uint16)


def _first(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys.view(np.uint64) & np.uint64(buckets - 1)).astype(np.int64)


def _other(bucket, prints, buckets: int):
    """The second bucket of a fingerprint; the same formula leads back."""
    return bucket ^ (np.asarray(prints, dtype=np.int64) * 0x5BD1E995 & (buckets - 1))


def filter_of(keys: np.ndarray, room: int = 0) -> np.ndarray:
    """A filter that holds ``keys``, with buckets for at least ``room`` keys."""
    buckets = 1 << max(2, int(max(len(keys), room) / SLOTS / 0.8)).bit_length()
    table = np.zeros((buckets, SLOTS), dtype=np.uint16)
    for bucket, mark in zip(_first(keys, buckets).tolist(), _prints(keys).tolist()):
        if not _put(table, bucket, mark):
            return filter_of(keys, 2 * max(len(keys), room))
    return table


def _put(table: np.ndarray, bucket: int, mark: int) -> bool:
    for kick in range(KICKS):
        for at in (bucket, int(_other(bucket, mark, len(table)))):
            free = np.flatnonzero(table[at] == 0)
            if len(free):
                table[at, free[0]] = mark
                return True
        slot = (kick * 7 + mark) % SLOTS
        mark, table[at, slot] = int(table[at, slot]), mark
        bucket = int(_other(at, mark, len(table)))
    return False


def _take(table: np.ndarray, bucket: int, mark: int) -> None:
    for at in (bucket, int(_other(bucket, mark, len(table)))):
        held = np.flatnonzero(table[at] == mark)
        if len(held):
            table[at, held[0]] = 0
            return


def maybe_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter certainly lacks."""
    marks, first = _prints(keys), _first(keys, len(table))
    second = _other(first, marks, len(table))
    return ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(axis=1)


@dataclass(frozen=True)
class LineIndex:
    """``holders``: (k1, k2, id) of every long line; ``repeats``: (k1, k2, n, last) of
    those at the limit; ``filters``: (shard, cells), cuckoo filters over ``repeats``."""

    holders: DataFrame
    repeats: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int


def _holders(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {k for _, k in _line_keys(text.as_py(), min_chars) if k}
                keys += own
                ids += [i] * len(own)
            pairs = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(ids, pa.int64())], ["k1", "k2", "id"])

    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint"), text_col)
    return rows.mapInArrow(run, f"{_KEY}, id bigint")


def _repeats(holders: DataFrame, min_docs: int) -> DataFrame:
    return (holders.groupBy("k1", "k2")
            .agg(F.countDistinct("id").alias("n"), F.max("id").alias("last")).filter(F.col("n") >= min_docs))


def _shard(shards: int) -> Column:
    return F.pmod(F.col("k2"), F.lit(shards))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 40, min_docs: int = 5) -> LineIndex:
    """Index the lines of ``docs`` whose key has ``min_chars`` code points or more.

    Documents without an id are not counted. An empty table gives an empty index.
    """
    checkpoint_root(docs.sparkSession)
    holders = _holders(docs, id_col, text_col, min_chars)
    repeats = _repeats(holders, min_docs).checkpoint()
    shards = 1 + repeats.count() // SHARD_KEYS

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        table = filter_of(rows["k1"].to_numpy(np.int64))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "cells": [table.tobytes()]})

    filters = (repeats.select("k1", _shard(shards).alias("shard")).groupBy("shard")
               .applyInPandas(build, "shard bigint, cells binary").checkpoint())
    return LineIndex(holders, repeats, filters, shards, min_chars, min_docs)


def _changed(index: LineIndex, holders: DataFrame, touched: DataFrame) -> LineIndex:
    """The index over ``holders``; counts and filters change for the ``touched`` keys only."""
    holders = holders.checkpoint()
    new = _repeats(holders.join(touched, ["k1", "k2"], "left_semi"), index.min_docs).checkpoint()
    old = index.repeats.join(touched, ["k1", "k2"], "left_semi")
    repeats = index.repeats.join(touched, ["k1", "k2"], "left_anti").unionByName(new).checkpoint()
    key = ["k1", "k2"]
    moves = (new.join(old, key, "left_anti").select("k1", _shard(index.shards).alias("shard"), F.lit(True).alias("add"))
             .union(old.join(new, key, "left_anti").select("k1", _shard(index.shards), F.lit(False))))

    def update(cells: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
        shard = (moved if len(moved) else cells)["shard"].iloc[0]
        table = (np.frombuffer(cells["cells"].iloc[0], dtype=np.uint16).reshape(-1, SLOTS).copy()
                 if len(cells) else filter_of(np.zeros(0, np.int64)))
        keys = moved["k1"].to_numpy(np.int64)
        add = moved["add"].to_numpy(bool)
        for bucket, mark in zip(_first(keys[~add], len(table)).tolist(), _prints(keys[~add]).tolist()):
            _take(table, bucket, mark)
        full = not all(_put(table, bucket, mark) for bucket, mark in
                       zip(_first(keys[add], len(table)).tolist(), _prints(keys[add]).tolist()))
        return pd.DataFrame({"shard": [shard], "cells": [None if full else table.tobytes()]})

    filters = (index.filters.groupBy("shard").cogroup(moves.groupBy("shard"))
               .applyInPandas(update, "shard bigint, cells binary").checkpoint())
    full = filters.filter("cells is null")
    if not full.isEmpty():  # out of room: build these shards anew from the exact table
        def build(rows: pd.DataFrame) -> pd.DataFrame:
            table = filter_of(rows["k1"].to_numpy(np.int64), 2 * len(rows))
            return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "cells": [table.tobytes()]})

        again = (repeats.select("k1", _shard(index.shards).alias("shard")).join(full.select("shard"), "shard")
                 .groupBy("shard").applyInPandas(build, "shard bigint, cells binary"))
        filters = filters.filter("cells is not null").union(again).checkpoint()
    return replace(index, holders=holders, repeats=repeats, filters=filters)


def insert_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index with ``docs`` added. A document that it holds already adds nothing twice."""
    new = _holders(docs, id_col, text_col, index.min_chars).checkpoint()
    return _changed(index, index.holders.union(new).distinct(), new.select("k1", "k2").distinct())


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents whose ids are the only column of ``ids``."""
    ids = ids.toDF("id").distinct()
    gone = index.holders.join(ids, "id", "left_semi").select("k1", "k2").distinct().checkpoint()
    return _changed(index, index.holders.join(ids, "id", "left_anti"), gone)


def _maybe_repeated(index: LineIndex, holders: DataFrame) -> DataFrame:
    """Without most rows of ``holders`` whose line is no repeat, when the filters are small enough to send out."""
    size = index.filters.agg(F.coalesce(F.sum(F.length("cells")), F.lit(0))).first()[0]
    if size > FILTER_BYTES:
        return holders
    tables = {r.shard: bytes(r.cells) for r in index.filters.collect()}
    sent, shards = holders.sparkSession.sparkContext.broadcast(tables), index.shards

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {k: np.frombuffer(v, dtype=np.uint16).reshape(-1, SLOTS) for k, v in sent.value.items()}
        for batch in batches:
            keys = batch.column(0).to_numpy()
            shard = batch.column(1).to_numpy() % shards
            found = np.zeros(len(keys), dtype=bool)
            for k, table in filters.items():
                at = np.flatnonzero(shard == k)
                found[at] = maybe_in(table, keys[at])
            yield batch.filter(pa.array(found))

    return holders.mapInArrow(run, holders.schema)


def drop_repeated_lines(index: LineIndex, docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, plus ``n_lines`` and ``n_dropped``.

    A line goes if its key is held by ``min_docs`` documents or more and this is
    not the one with the largest id. A null or empty text is one empty line and
    comes back empty. Documents without an id keep all lines. Other columns pass
    through unchanged; ``n_lines`` and ``n_dropped`` replace columns of these names.
    """
    rows = _maybe_repeated(index, _holders(docs, id_col, text_col, index.min_chars))
    marks = (rows.join(index.repeats, ["k1", "k2"]).filter(F.col("id") < F.col("last"))
             .groupBy("id").agg(F.collect_set(F.struct("k1", "k2")).alias("marks")))
    docs = docs.drop("n_lines", "n_dropped")
    # The caller's columns travel as one, so their names cannot clash with those used here.
    marked = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(marks, "id", "left")
    min_chars = index.min_chars

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, marks):
            if own is None or not len(own):
                out.append((text or "", (text or "").count("\n") + 1, 0))
                continue
            drop = {np.array([m["k1"], m["k2"]], dtype=np.int64).tobytes() for m in own}
            lines = _line_keys(text, min_chars)
            kept = [line for line, key in lines if key not in drop]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    result = marked.select("row", cut("text", "marks").alias("cut"))
    return result.select(*(F.col("cut.text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns),
                         "cut.n_lines", "cut.n_dropped")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line removal leaves of every document, as a digest of the kept text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(build_index(docs), docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
