"""Passages that repeat across documents, wherever they begin and end.

Every run of ``min_run`` words that stands earlier too is a repeat; runs that overlap
or touch are taken out as one passage, so its ends are exact to the word. Whole lines
and paragraphs can count whatever their number of words. The first copy by document
and position stays. Offsets refer to the original text.

Not every run is sent around: a first pass over the texts counts only the least hash
of short word groups within each run, which equal runs share, and notes in a table of
bits which hashes occur twice. The second pass sends the runs whose bit is set, those
in a row with one least hash together, so all copies of a run meet after one shuffle. A
crowded table lets more runs through, but never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.words import Words, hash_words, scramble, utf8_bytes
from marquee.sources.tables import read_table

MIN_RUN = 25      # words of a run that is taken out
MIN_LINE = 40     # characters of a line or paragraph that is taken out whole
GROUP = 12        # words of a group whose hash can stand for a run
TABLE_BITS = 28   # the table of repeated hashes has 2 ** TABLE_BITS bits (32 MB)
ROWS = 500        # texts hashed at once, which bounds the memory of a task
TOGETHER = 64     # runs sent as one row at most

LINE, PARAGRAPH = 1 << 30, 1 << 31  # marks of a position where a whole line or paragraph begins
_SPACES = "[\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
_BASE, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case with plain spaces, in as many code points."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, _SPACES, " "))


def _runs(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` places mean nothing."""
    out, done, power, width = np.zeros_like(h), 0, h, 1
    while done < size:
        if size & width:
            out = scramble(out * _BASE + np.roll(power, -done)) if done else power
            done += width
        power, width = scramble(power * _OTHER + np.roll(power, -width)), 2 * width
    return out


def _least(h: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` values from each place on."""
    width = 1
    while 2 * width <= size:
        h, width = np.minimum(h, np.roll(h, -width)), 2 * width
    return np.minimum(h, np.roll(h, width - size))


def _starts(words: Words, breaks: int) -> np.ndarray:
    """First words of the parts of all texts that lie between ``breaks`` line breaks or more."""
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    new = np.ones(len(words.starts), dtype=bool)
    new[1:] = lines[words.starts[1:]] - lines[words.ends[:-1]] >= breaks
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(new)


def _parts(words: Words, min_line: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(mark, first words, hashes)`` of the lines, then of the paragraphs of several lines, that are long enough."""
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    lines = _starts(words, 1)
    for mark, starts in ((LINE, lines), (PARAGRAPH, _starts(words, 2))):
        if not len(starts):
            return
        ends = np.append(starts[1:], len(words.starts))
        place = np.arange(len(words.starts)) - np.repeat(starts, ends - starts)
        keys = np.add.reduceat(scramble(words.hashes + (place.astype(np.uint64) + np.uint64(1)) * _OTHER), starts)
        long = chars[words.ends[ends - 1]] - chars[words.starts[starts]] >= min_line
        if mark == PARAGRAPH:
            long &= np.searchsorted(lines, ends) - np.searchsorted(lines, starts) > 1
        yield mark, starts[long], scramble(keys[long] + np.uint64(mark))


def _places(words: Words) -> np.ndarray:
    """Position of every word in its text, below 31 bits that tell texts of one id apart."""
    sizes = np.diff(words.first)
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], sizes)
    total = np.concatenate([[np.uint64(0)], np.cumsum(scramble(words.hashes + place.view(np.uint64) * _OTHER))])
    text = scramble(total[words.first[1:]] - total[words.first[:-1]]) >> np.uint64(33)
    return np.repeat(text.view(np.int64) << 32, sizes) + place


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - TABLE_BITS)).view(np.int64)


def _grouped(words: Words, min_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of word groups, the least of them in each run, and the words where a run begins."""
    size = min(GROUP, min_run)
    groups = _runs(words.hashes, size)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))
    return groups, _least(groups, min_run - size + 1), np.flatnonzero(left >= min_run)


def _repeated_slots(rows: DataFrame, min_run: int, min_line: int | None) -> np.ndarray:
    """Bits of the hashes that occur twice or more, in 64-bit words."""
    window = min_run - min(GROUP, min_run) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                words = hash_words(_plain(batch.column(1).slice(at, ROWS)))
                _, least, begin = _grouped(words, min_run)
                # Neighbouring runs share their least group; once is enough, unless it is another group of equal words.
                same = np.diff(begin, prepend=-2) == 1
                same &= least[begin] == least[begin - 1]
                again = (begin >= window) & (least[begin] == least[begin - window])
                found = [_slots(least[begin[~same | again]])]
                if min_line is not None:
                    found += [_slots(keys) for _, _, keys in _parts(words, min_line)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["slot"])

    twice = rows.mapInArrow(run, "slot bigint").groupBy("slot").agg(F.count("*").alias("n")).filter("n > 1")
    bits = (twice.groupBy(F.expr("shiftright(slot, 6)").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow())
    table = np.zeros(1 << TABLE_BITS - 6, dtype=np.int64)
    table[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    return table


def _stretches(words: Words, begin: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Where in ``begin`` a stretch of neighbouring runs with one least hash starts."""
    new = np.diff(begin, prepend=-2) != 1
    new[1:] |= least[1:] != least[:-1]
    new |= np.isin(begin, words.first)
    starts = np.flatnonzero(new)
    nth = np.arange(len(begin)) - np.repeat(starts, np.diff(np.append(starts, len(begin))))
    return np.flatnonzero(nth % TOGETHER == 0)


def _units(rows: DataFrame, min_run: int, min_line: int | None) -> DataFrame:
    """``(id, at, k, keys)``: every run, line and paragraph that may be repeated.

    A row has neighbouring runs with one least hash ``k``: the place of the first, and the hash of each.
    """
    sent = rows.sparkSession.sparkContext.broadcast(_repeated_slots(rows, min_run, min_line))

    def repeated(keys: np.ndarray) -> np.ndarray:
        slots = _slots(keys)
        return sent.value[slots >> 6] >> (slots & 63) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                words = hash_words(_plain(batch.column(1).slice(at, ROWS)))
                ids = np.repeat(batch.column(0).slice(at, ROWS).to_numpy(), np.diff(words.first))
                places = _places(words)
                _, least, begin = _grouped(words, min_run)
                begin = begin[repeated(least[begin])]
                first = _stretches(words, begin, least[begin])
                found = [(ids[begin[first]], places[begin[first]], least[begin[first]],
                          np.diff(np.append(first, len(begin))), _runs(words.hashes, min_run)[begin])]
                for mark, starts, keys in _parts(words, min_line) if min_line is not None else ():
                    near = repeated(keys)
                    starts, keys = starts[near], keys[near]
                    found.append((ids[starts], places[starts] + mark, keys, np.ones(len(keys), dtype=np.int64),
                                  scramble(keys ^ words.hashes[starts])))
                ids, places, least, sizes, keys = map(np.concatenate, zip(*found))
                cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(places), pa.array(least.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys.view(np.int64)))], ["id", "at", "k", "keys"])

    return rows.mapInArrow(run, "id bigint, at bigint, k bigint, keys array<bigint>")


def _spans(min_run: int):
    """Joins the copies of each text into passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts, copies = _plain(part.column(1)), part.column(2)
                words = hash_words(texts)
                data = copies.flatten()
                places, first_ids = (data.field(k).to_numpy() for k in range(2))
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(copies).to_numpy())
                begin = words.first[row] + (places & LINE - 1)
                own = begin < words.first[row + 1]
                own[own] = _places(words)[begin[own]] >> 32 == places[own] >> 32
                begin, places, first_ids = begin[own], places[own], first_ids[own]
                ends = begin + min_run
                for mark, breaks in ((LINE, 1), (PARAGRAPH, 2)):
                    whole, starts = places & mark > 0, np.append(_starts(words, breaks), len(words.starts))
                    ends[whole] = starts[np.searchsorted(starts, begin[whole], side="right")]
                size = len(words.starts)
                inside = np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(ends, minlength=size + 1)) > 0
                edge = np.zeros(size + 1, dtype=bool)  # True where a text begins
                edge[words.first] = True
                before = np.concatenate([[False], inside[:-1]])
                start = np.flatnonzero(inside & (edge | ~before))
                end = np.flatnonzero(before & (edge | ~inside))
                order = np.lexsort((first_ids, begin))
                first_ids = first_ids[order][np.searchsorted(begin[order], start)]
                bytes_, offsets = utf8_bytes(texts)
                chars = np.concatenate([[0], np.cumsum((bytes_ & 0xC0) != 0x80)])
                row = np.searchsorted(words.first, start, side="right") - 1
                zero = chars[offsets[row]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(chars[words.starts[start]] - zero), pa.array(chars[words.ends[end - 1]] - zero),
                     pa.array(first_ids)], ["start", "end", "first_id"])
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(cuts), spans)],
                    ["id", "text", "spans"])
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_run: int = MIN_RUN, min_line: int | None = None) -> DataFrame:
    """``(<id_col>, spans, kept_text)`` of the documents that repeat an earlier passage.

    ``spans`` is an array of ``(start, end, first_id)``: what to take out, in code
    points, and the document that keeps its beginning. Passages have ``min_run`` words
    or more; with ``min_line``, repeated whole lines and paragraphs of so many characters
    go too. Documents go by id. Null and empty texts, and documents without an id, repeat
    nothing; rows that repeat an id give rows of their own. Other columns are not read.
    """
    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"),
                                                         F.col(text_col).alias("text"))
    # Equal runs have equal least hashes, so they are together already when the rows become runs.
    runs = (_units(rows, min_run, min_line).repartition("k").select("id", "at", "k", F.posexplode("keys").alias("nth", "key"))
            .select("id", (F.col("at") + F.col("nth")).alias("at"), "k", "key"))
    runs = runs.withColumn("first", F.min(F.struct("id", "at")).over(Window.partitionBy("k", "key")))
    # A run that overlaps its own first copy, as in a word said over and over, is no second copy.
    apart = F.when(F.col("at").bitwiseAND(LINE | PARAGRAPH) == 0, F.lit(min_run)).otherwise(F.lit(1))
    other = (F.col("id") != F.col("first.id")) | (F.col("at") >= F.col("first.at") + apart)
    copies = (runs.filter(other)
              .groupBy("id").agg(F.collect_list(F.struct("at", F.col("first.id").alias("first_id"))).alias("copies")))
    spans = rows.join(copies, "id").mapInArrow(
        _spans(min_run), "id bigint, text string, spans array<struct<start: bigint, end: bigint, first_id: bigint>>")
    spans = spans.filter(F.size("spans") > 0)
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("spans", lambda s: s["end"]))
    starts = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.length("text").cast("bigint")))
    kept = F.array_join(F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda x: F.substring(
        F.col("text"), (x["a"] + 1).cast("int"), (x["b"] - x["a"]).cast("int"))), "")
    return spans.select(F.col("id").alias(id_col), "spans", kept.alias("kept_text"))


def documents_with_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a passage or a whole line of an earlier one, with what is left of it."""
    return repeated_passages(read_table(spark, data_dir, "documents"), min_line=MIN_LINE)
