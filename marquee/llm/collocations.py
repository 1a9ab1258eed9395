"""Phrases whose words stand together more often than chance has it, by relational mining.

The relation of occurrences is kept on disk, sorted by piece of text and position. A
relation of longer phrases comes from merging it with itself at adjacent positions:
where two frequent phrases of k words begin one word apart, one of k + 1 words begins.
Occurrences are then grouped and counted, and only those of frequent groups are kept
before the next length.

The relation is cut into slices, each one row that holds many documents of one
language: an array of phrase numbers in their order, with a 0 wherever a piece ends or
no frequent phrase begins. Slices count their own phrases first, so a group has at most
one row for each slice, however common it is. Relations are bucketed by slice, so that a
merge sends out the frequent phrases only and leaves the occurrences where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.words import utf8_bytes
from marquee.session import scratch_path
from marquee.sources.tables import read_table

MIN_COUNT = 100
LONGEST = 5
SLICE_BYTES = 1 << 24     # text in a slice; a longer document has one of its own
NO_LANGUAGE = "und"

_PIECE_BREAK = np.zeros(256, dtype=bool)
_PIECE_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD_BREAK = _PIECE_BREAK.copy()
_WORD_BREAK[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

WORD_SLICES = "slice bigint, lang string, total bigint, phrases array<int>, words array<string>, counts array<int>"
PHRASE_SLICES = ("slice bigint, phrases array<int>, ids array<bigint>, firsts array<int>, seconds array<int>, "
                 "counts array<int>")


def _listed(values) -> pa.Array:
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _int32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int32)


def word_occurrences(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Word numbers of all texts in order, from 1, with a 0 after each piece; and the distinct words."""
    data, offsets = utf8_bytes(texts)
    inside = ~_WORD_BREAK[data]
    inside = np.concatenate([[False], inside, [False]])
    edge = inside[1:] != inside[:-1]
    rows = np.unique(offsets[1:-1])
    glued = rows[inside[rows] & inside[rows + 1]]     # texts that touch without a break
    starts = np.sort(np.concatenate([np.flatnonzero(edge & inside[1:]), glued]))
    ends = np.sort(np.concatenate([np.flatnonzero(edge & inside[:-1]), glued]))
    offsets_of_words = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = _LOWER[data[inside[1:-1]]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets_of_words), pa.py_buffer(letters))
    coded = words.dictionary_encode()
    breaks = np.sort(np.concatenate([np.flatnonzero(_PIECE_BREAK[data]), rows]))
    piece = np.searchsorted(breaks, starts, side="right")
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(piece[1:] != piece[:-1])])[:len(starts)]
    out = np.zeros(place[-1] + 1 if len(place) else 0, dtype=np.int32)
    out[place] = coded.indices.to_numpy() + 1
    return out, coded.dictionary.cast(pa.string())


def _word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word occurrences of one task's documents, in slices of one language each."""
    from pyspark import TaskContext
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def slices():
        nonlocal number
        table = pa.Table.from_batches(held).combine_chunks()
        for lang in table["lang"].unique().to_pylist():
            texts = table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks()
            texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
            part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
            for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
                phrases, words = word_occurrences(texts.slice(at[0], len(at)))
                counts = np.bincount(phrases, minlength=len(words) + 1)[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([lang]), pa.array([int(counts.sum())]), _listed(phrases), _listed(words),
                     _listed(_int32(counts))], ["slice", "lang", "total", "phrases", "words", "counts"])
                number += 1

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SLICE_BYTES:
            yield from slices()
            held, size = [], 0
    if held:
        yield from slices()


def _extend(occurrences: pa.Table, frequent: pa.Table) -> pa.Table:
    """Merge a slice with itself at adjacent positions, after dropping phrases that are not frequent."""
    phrases = occurrences["phrases"].combine_chunks().flatten().to_numpy()
    number = np.zeros(phrases.max(initial=0) + 1, dtype=np.int64)
    number[frequent["phrase"].to_numpy()] = np.arange(1, len(frequent) + 1)
    kept = number[phrases]
    meet = (kept[:-1] > 0) & (kept[1:] > 0)
    pairs, which, counts = np.unique(kept[:-1][meet] << 32 | kept[1:][meet], return_inverse=True, return_counts=True)
    longer = np.zeros(len(meet), dtype=np.int32)
    longer[meet] = which + 1
    longer = longer[(longer > 0) | np.append(False, longer[:-1] > 0)]  # one 0 between two runs is enough
    return pa.table([occurrences["slice"][:1], _listed(longer), _listed(frequent["id"].combine_chunks()),
                     _listed(_int32(pairs >> 32)), _listed(_int32(pairs & 0xFFFFFFFF)), _listed(_int32(counts))],
                    names=["slice", "phrases", "ids", "firsts", "seconds", "counts"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases that each slice counted, one row for each, named by their first and last words but one."""
    for batch in batches:
        for i in range(len(batch)):
            ids, firsts, seconds, counts = (batch[c][i].values.to_numpy() for c in ("ids", "firsts", "seconds", "counts"))
            rows = pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), batch["slice"][i].as_py())), pa.array(np.arange(1, len(counts) + 1, dtype=np.int32)),
                 pa.array(ids[firsts - 1]), pa.array(ids[seconds - 1]), pa.array(counts)],
                ["slice", "phrase", "first", "second", "count"])
            yield from (rows.slice(at, 1 << 16) for at in range(0, len(rows), 1 << 16))


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "phrases")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _bucketed(df: DataFrame) -> tuple[str, DataFrame]:
    """Name and rows of a table of slices, one bucket for each task that will merge them."""
    spark, name = df.sparkSession, f"occurrences_{uuid.uuid4().hex}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "slice").option("compression", "zstd")
     .option("path", scratch_path(spark, "occurrences")).saveAsTable(name))
    return name, spark.table(name)


def _frequent(groups: DataFrame, key: list[str], min_count: int) -> DataFrame:
    """The rows of groups that reach ``min_count`` over all slices, with that count as ``n`` and an id."""
    total = F.sum("count").over(Window.partitionBy(*key))
    return _stored(groups.withColumn("n", total).filter(F.col("n") >= min_count).drop("count")
                   .withColumn("id", F.xxhash64(*key)))


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                     longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with ``min_count`` occurrences or more, and the words of each language.

    The first table has ``(lang, phrase, size, n, id, first, second)``: the words joined by
    spaces, their number, the occurrences, and for phrases of two words or more the ids of
    the phrases without the last and without the first word. The second has ``(lang, total)``.

    Only A-Z are lower-cased. A piece ends at ``.,;:!?`` or a line break, a word at a space or
    tab as well; phrases lie within a piece, and occurrences may overlap. Null texts are
    empty, null languages ``und``. Phrases are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    table, slices = _bucketed(texts.mapInArrow(_word_slices, WORD_SLICES))
    totals = _stored(slices.groupBy("lang").agg(F.sum("total").alias("total")))
    words = slices.select("slice", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "slice", "lang", (F.col("at") + 1).alias("phrase"), F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    found = _frequent(words, ["lang", "word"], min_count)
    named = _stored(found.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n", "id",
                                 F.lit(None).cast("bigint").alias("first"), F.lit(None).cast("bigint").alias("second"))
                    .distinct())
    levels = [named]
    for size in range(2, longest + 1):
        before = table
        table, slices = _bucketed(slices.select("slice", "phrases").groupBy("slice")
                                  .cogroup(found.select("slice", "phrase", "id").groupBy("slice"))
                                  .applyInArrow(_extend, PHRASE_SLICES))
        docs.sparkSession.sql(f"drop table {before}")     # its files stay, as it has a path of its own
        groups = slices.drop("phrases").mapInArrow(_groups, "slice bigint, phrase int, first bigint, second bigint, count int")
        found = _frequent(groups, ["first", "second"], min_count)
        head = named.select("lang", F.col("phrase").alias("head"), F.col("id").alias("first"))
        tail = named.select(F.substring_index("phrase", " ", -1).alias("tail"), F.col("id").alias("second"))
        named = _stored(found.select("first", "second", "n", "id").distinct().join(head, "first").join(tail, "second")
                        .select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), F.lit(size).alias("size"),
                                "n", "id", "first", "second"))
        levels.append(named)
    docs.sparkSession.sql(f"drop table {table}")
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out, totals


def collocations(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``(lang, phrase, a, l, r, n, score)``, from :func:`frequent_phrases`.

    ``a`` counts the phrase, ``l`` and ``r`` the parts before and after a cut, ``n`` all words of
    the language. ``score`` is ``1000 * a * n / (l * r)``, rounded down, at the cut where it is
    lowest, the earliest of equal ones. A phrase that never occurs outside one longer
    phrase of the table is left out.
    """
    longer = phrases.filter("size > 1")
    inside = (longer.select(F.col("first").alias("id"), "n").union(longer.select("second", "n"))
              .groupBy("id").agg(F.max("n").alias("within")))
    free = longer.join(inside, "id", "left").filter("within is null or within < n")
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = (cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)"))
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
            .join(totals.withColumnRenamed("total", "n"), "lang"))
    exact = lambda c: f"cast({c} as decimal(18, 0))"
    score = F.expr(f"({exact('a')} * {exact('n')} * 1000) div ({exact('l')} * {exact('r')})")
    return (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("x"))
            .select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score"))


def best_collocations(docs: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then the phrase itself."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(*frequent_phrases(docs)).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stand out in the documents of each language."""
    return best_collocations(read_table(spark, data_dir, "documents"))
