"""Document fingerprints from terms of middling rarity.

A fingerprint ignores words that most documents share and words that hardly any
other has. Of the distinct terms in between it hashes many fixed random subsets
of the lexicon, thin and dense ones, each to one value. Small edits change few of
these, so the share of equal values tells how alike two documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import hash_words, scramble

CELLS = 1 << 18                       # terms are counted by this many hash cells
MIN_SHARE, MAX_SHARE = 0.001, 0.2     # share of documents that hold a term of the lexicon
DENSITIES = (1 / 8, 1 / 32, 1 / 128, 1 / 512)
SUBSETS = 16                          # lexicon subsets of each density

_SEEDS = np.random.default_rng(19).integers(1, 2**63, len(DENSITIES) * SUBSETS, dtype=np.uint64)
_LIMITS = np.repeat(np.array(DENSITIES) * 2**64, SUBSETS).astype(np.uint64)


def build_lexicon(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """For each hash cell, whether its terms lie in the band, from counts over all of ``docs``.

    The result has a fixed size. An empty table gives an empty lexicon.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS + 1, dtype=np.int64)  # the last one counts documents
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                words = hash_words(batch.column(0).slice(at, 1000))
                row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                seen = np.unique(row * CELLS + (words.hashes % np.uint64(CELLS)).astype(np.int64))
                counts[:-1] += np.bincount(seen % CELLS, minlength=CELLS)
            counts[-1] += batch.num_rows
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["cell", "n"])

    sums = docs.select(text_col).mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    sums = sums.toPandas()  # a row for each cell at most
    counts = np.zeros(CELLS + 1, dtype=np.int64)
    counts[sums["cell"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    share = counts[:-1] / max(counts[-1], 1)
    return (share >= MIN_SHARE) & (share <= MAX_SHARE)


def fingerprint_texts(texts: pd.Series, lexicon: np.ndarray) -> list[str]:
    """Eight hexadecimal digits for each subset; zeros where a subset has none of the text's terms."""
    out = []
    for at in range(0, len(texts), 1000):
        words = hash_words(pa.array(texts.iloc[at:at + 1000], pa.string()))
        kept = lexicon[(words.hashes % np.uint64(CELLS)).astype(np.int64)]
        for a, b in zip(words.first[:-1], words.first[1:]):
            terms = np.unique(words.hashes[a:b][kept[a:b]])
            # Without a term in the band, all terms stand for the text in every subset.
            whole = len(terms) == 0
            terms = np.unique(words.hashes[a:b]) if whole else terms
            marks = scramble(terms[:, None] ^ _SEEDS)
            chosen = np.where(whole | (marks < _LIMITS), marks, np.uint64(0))
            out.append(chosen.sum(axis=0, dtype=np.uint64).astype(">u4").tobytes().hex())
    return out


def with_fingerprint(docs: DataFrame, lexicon: np.ndarray, text_col: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` with a fingerprint column. Equal texts get equal ones; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprint_texts(texts, sent.value))

    return docs.withColumn(name, of(F.col(text_col)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal values among the subsets that one of both texts has terms in; 1 for equal fingerprints."""
    at = F.sequence(F.lit(0), F.lit(len(_SEEDS) - 1))
    part = lambda x, i: F.substring(x, i * 8 + 1, F.lit(8))
    used = F.filter(at, lambda i: (part(a, i) != "00000000") | (part(b, i) != "00000000"))
    same = F.filter(used, lambda i: part(a, i) == part(b, i))
    return F.when(a == b, 1.0).otherwise(F.size(same) / F.greatest(F.size(used), F.lit(1)))
